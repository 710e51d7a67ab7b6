"""Parse JSON and CSV response bodies into records with a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.parsing import parse_as_type
from panelwright.functions.text import literal, literals
from panelwright.sources.json_text import BODY_OBJECTS, parse_json_objects, scalar

_CSV_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
_CSV_RECORD_PATTERN = (
    rf"(?=[^\r\n\x{{FEFF}}]){_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+"
)


@dataclass(frozen=True)
class Field:
    """A target column, its SQL type, and the vendor's field name if it differs."""

    column: str
    type: str = "string"
    sent_as: str | None = None

    @property
    def source(self) -> str:
        return self.sent_as or self.column

    def typed(self, struct_expr: str) -> str:
        return f"{parse_as_type(f'{struct_expr}.{self.column}', self.type)} AS {self.column}"


def filter_by_data_type(payloads: DataFrame, *data_types: str) -> DataFrame:
    """Filter payloads to the given data types."""
    return payloads.filter(f"data_type IN ({literals(data_types)})")


def parse_json_structs(array_expr: str, fields: Sequence[Field]) -> str:
    """Build a SQL expression that parses an array of JSON values into structs of strings. Non-objects become null."""
    return _maps_to_structs(parse_json_objects(array_expr), fields)


def json_entries_expr(fields: Sequence[Field]) -> str:
    """Build a SQL expression that parses ``body`` into structs of strings, or null if it is not a valid JSON array."""
    return _maps_to_structs(BODY_OBJECTS, fields)


def explode_typed_entries(
    df: DataFrame, entries_expr: str, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``entries_expr`` into one row per element, with a zero-based ``entry_no`` and typed fields."""
    exploded_df = df.selectExpr(
        *keep_cols, f"posexplode({entries_expr}) AS (entry_no, entry)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (entry)", *(field.typed("entry") for field in fields)
    )


def read_json_records(
    payloads: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse JSON array bodies into one row per element. ``arrival`` and ``entry_no`` give the ingestion order."""
    return explode_typed_entries(
        payloads, json_entries_expr(fields), fields, ["arrival", *keep_cols]
    )


def read_csv_records(
    payloads: DataFrame,
    fields: Sequence[Field],
    keep_cols: Sequence[str] = (),
    heading: Callable[[str], str] = str,
) -> DataFrame:
    """Parse CSV bodies into one row per record. ``arrival`` and ``entry_no`` give the ingestion order.

    Columns are matched by header name, so their order may vary between files. Quoted cells may contain commas,
    doubled quotes and line breaks. Empty cells and missing columns become null. ``heading`` normalizes each
    header cell before matching.
    """
    files_df = payloads.selectExpr(
        "arrival",
        *keep_cols,
        f"regexp_extract_all(body, r'{_CSV_RECORD_PATTERN}', 0) AS _lines",
    )
    files_df = files_df.selectExpr(
        "*",
        f"transform({_split_csv_line('get(_lines, 0)')}, name -> {heading('name')}) AS _header",
    )
    files_df = files_df.selectExpr(
        "*",
        *(
            f"int(array_position(_header, {literal(field.source)})) - 1 AS _at_{field.column}"
            for field in fields
        ),
    )
    struct_fields = ", ".join(
        f"nullif(get(cells, _at_{field.column}), '') AS {field.column}"
        for field in fields
    )
    lines_expr = f"transform(slice(_lines, 2, greatest(size(_lines), 0)), line -> {_split_csv_line('line')})"
    metadata_cols = [name for name in files_df.columns if not name.startswith("_")]
    return explode_typed_entries(
        files_df,
        f"transform({lines_expr}, cells -> struct({struct_fields}))",
        fields,
        metadata_cols,
    )


def read_csv_file(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Like :func:`read_csv_records`, but read one file of any size in parallel. Multiline cells are not supported."""
    raw_df = spark.read.csv(path, header=True, escape='"')
    source_exprs = {
        field: f"`{field.source}`" if field.source in raw_df.columns else "string(NULL)"
        for field in fields
    }
    entries_df = raw_df.selectExpr(
        "_metadata.file_block_start AS arrival",
        "monotonically_increasing_id() AS entry_no",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        f"struct({', '.join(f'{expr} AS {field.column}' for field, expr in source_exprs.items())}) AS entry",
    )
    return entries_df.selectExpr(
        "* EXCEPT (entry)", *(field.typed("entry") for field in fields)
    )


def _maps_to_structs(maps_expr: str, fields: Sequence[Field]) -> str:
    struct_fields = ", ".join(
        f"{scalar(f'sent[{literal(field.source)}]')} AS {field.column}"
        for field in fields
    )
    return f"transform({maps_expr}, sent -> IF(sent IS NULL, NULL, struct({struct_fields})))"


def _split_csv_line(line_expr: str) -> str:
    raw_cells = (
        f"regexp_extract_all(concat(',', {line_expr}), r',({_CSV_CELL_PATTERN})', 1)"
    )
    unquoted_cell = """IF(cell LIKE '"%"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""IF(contains({line_expr}, '"'), transform({raw_cells}, cell -> {unquoted_cell}), split({line_expr}, ','))"""
