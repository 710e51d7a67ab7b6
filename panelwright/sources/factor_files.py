"""Readers for published factor data: zipped Fama-French files, q-factor files and the TED spread."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright import tables
from panelwright.conventions import INGESTION_ORDER
from panelwright.functions.frames import union_all
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.functions.parsing import parse_date, parse_number
from panelwright.functions.text import literals, strip_whitespace
from panelwright.sources.records import Field, read_csv_records, filter_by_data_type

FACTOR_FILE_TYPES = ("factor_archive", "q_factors", "ted_spread")

# Factor names in a Fama-French file, keyed by the number of value columns.
FACTOR_LAYOUTS = {
    1: ("umd",),
    2: ("umd", "rf"),
    4: ("mkt_rf", "smb", "hml", "rf"),
    6: ("mkt_rf", "smb", "hml", "rmw", "cma", "rf"),
}
Q_FACTORS = ("mkt", "me", "ia", "roe", "eg")
# Sentinel values the publishers use for missing data.
MISSING_VALUE_CODES = (-99.99, -999.0)

_VALUE_COLUMNS = (*INGESTION_ORDER, *tables.FACTORS.columns)


def read_factor_values(payloads: DataFrame) -> DataFrame:
    """Read the values from all factor files with their ingestion order. Keys are not deduplicated."""
    return union_all(
        parse(payloads)
        for parse in (
            _parse_archive_values,
            _parse_q_factor_values,
            _parse_ted_spread_values,
        )
    )


def read_factor_archives(payloads: DataFrame) -> DataFrame:
    """Read each archive's main data block in long format, with one row per file, date and factor."""
    values_df = deduplicate_by_key(
        _parse_archive_values(payloads),
        ["arrival", "date", "factor_name"],
        ["entry_no"],
    )
    return values_df.selectExpr("arrival", *tables.FACTORS.columns)


def _unzip_archive(archive_col: str) -> Column:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def extract_first_csv(content: bytes | None) -> str | None:
        try:
            with zipfile.ZipFile(io.BytesIO(content or b"")) as zip_file:
                name = next(
                    (
                        name
                        for name in zip_file.namelist()
                        if name.endswith((".csv", ".CSV"))
                    ),
                    None,
                )
                return name and zip_file.read(name).decode("utf-8-sig", "replace")
        except (
            zipfile.BadZipFile,
            zlib.error,
            lzma.LZMAError,
            EOFError,
            OSError,
            RuntimeError,
            ValueError,
        ):
            return None

    @F.arrow_udf("string")
    def unzip(archives: pa.Array) -> pa.Array:
        return pa.array(map(extract_first_csv, archives.to_pylist()), pa.string())

    return unzip(archive_col)


def _extract_data_blocks(payloads: DataFrame) -> DataFrame:
    """Extract each archive's data block and header, both split into cells.

    The block is the first contiguous run of lines that start with a digit. The header is the preceding line.
    """
    df = filter_by_data_type(payloads, "factor_archive").select(
        "arrival", "source_key", _unzip_archive("archive").alias("text")
    )
    df = df.selectExpr(
        "arrival",
        "source_key",
        rf"transform(split(text, '\n'), x -> {strip_whitespace('x')}) AS lines",
    )
    df = df.selectExpr(
        "*",
        "array_append(transform(lines, line -> line RLIKE '^[0-9]'), false) AS is_data",
    )
    df = df.selectExpr(
        "*", "int(nullif(array_position(is_data, true), 0)) AS first_line"
    )
    block_length = (
        "int(array_position(slice(is_data, first_line, size(is_data)), false)) - 1"
    )
    return df.selectExpr(
        "arrival",
        "split(source_key, '/') AS key_parts",
        "split(get(lines, first_line - 2), ',') AS header",
        f"transform(slice(lines, first_line, {block_length}), line -> split(line, ',')) AS block",
    )


def _parse_archive_values(payloads: DataFrame) -> DataFrame:
    layout_cases = " ".join(
        f"WHEN {width} THEN array({literals(names)})"
        for width, names in FACTOR_LAYOUTS.items()
    )
    header_names = f"transform(slice(header, 2, width), name -> translate(lower({strip_whitespace('name')}), '- ', '__'))"
    blocks_df = _extract_data_blocks(payloads).selectExpr(
        "*", "array_max(transform(block, cells -> size(cells))) - 1 AS width"
    )
    blocks_df = blocks_df.selectExpr(
        "arrival",
        "block",
        *(
            f"get(key_parts, {index}) AS {name}"
            for index, name in enumerate(("region", "model", "frequency"))
        ),
        f"CASE width {layout_cases} ELSE {header_names} END AS names",
    )
    date_digits = (
        f"concat({strip_whitespace('cells[0]')}, IF(frequency = 'daily', '', '01'))"
    )
    iso_date = rf"regexp_replace(regexp_extract({date_digits}, r'^\d{{8}}$', 0), '(....)(..)(..)', '$1-$2-$3')"
    factor_cells = f"transform(names, (name, n) -> struct(name AS factor_name, {strip_whitespace('get(cells, n + 1)')} AS cell))"
    parsed_lines = f"transform(block, cells -> struct({parse_date(iso_date)} AS date, {factor_cells} AS cells))"
    # Filter before exploding and drop the file-level arrays. A later filter on a file-level column would
    # re-evaluate all the steps above.
    lines_df = blocks_df.filter("frequency IS NOT NULL").selectExpr(
        "* EXCEPT (block, names)", f"posexplode({parsed_lines}) AS (line_no, line)"
    )
    values_df = lines_df.selectExpr(
        "*", "posexplode(line.cells) AS (column_no, sent)"
    ).selectExpr(
        "*",
        "line.date",
        "line_no * size(line.cells) + column_no AS entry_no",
        "sent.factor_name",
        f"{parse_number('sent.cell')} AS percent",
    )
    return _percent_to_fraction(values_df)


def _parse_q_factor_values(payloads: DataFrame) -> DataFrame:
    def normalize_header(name: str) -> str:
        return f"regexp_replace(lower({strip_whitespace(name)}), '^r_', '')"

    fields = (
        Field("year", "int"),
        Field("month", "int"),
        *(Field(name, "double") for name in Q_FACTORS),
    )
    stack_args = ", ".join(f"'q_{name}', {name}" for name in Q_FACTORS)
    values_df = read_csv_records(
        filter_by_data_type(payloads, "q_factors"), fields, heading=normalize_header
    ).selectExpr(
        *INGESTION_ORDER,
        "IF(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12, make_date(year, month, 1), NULL) AS date",
        *_monthly_us_label_exprs("Q"),
        f"stack({len(Q_FACTORS)}, {stack_args}) AS (factor_name, percent)",
    )
    return _percent_to_fraction(values_df)


def _parse_ted_spread_values(payloads: DataFrame) -> DataFrame:
    """Parse the TED spread. Values stay in percent because the spread is a level, not a return."""
    fields = (Field("date", "date", "DATE"), Field("value", "double", "TEDRATE"))
    ted_df = read_csv_records(
        filter_by_data_type(payloads, "ted_spread"), fields
    ).filter("date IS NOT NULL AND value IS NOT NULL")
    return ted_df.selectExpr(
        "*", *_monthly_us_label_exprs("Spread"), "'ted' AS factor_name"
    )


def _monthly_us_label_exprs(model: str) -> tuple[str, ...]:
    return "'monthly' AS frequency", "'US' AS region", f"'{model}' AS model"


def _percent_to_fraction(values_df: DataFrame) -> DataFrame:
    missing_codes = ", ".join(f"{code}D" for code in MISSING_VALUE_CODES)
    valid_df = values_df.filter(
        f"date IS NOT NULL AND percent NOT IN ({missing_codes})"
    )
    return valid_df.selectExpr("*", "percent / 100 AS value").selectExpr(
        *_VALUE_COLUMNS
    )
