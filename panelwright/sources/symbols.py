"""Readers for the exchange registry and each exchange's active and delisted symbol lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.sources.records import Field, json_entries_expr, filter_by_data_type

SYMBOL_LIST_TYPES = ("symbols_active", "symbols_delisted")
SYMBOL_FIELDS = (
    Field("ticker", sent_as="Code"),
    Field("name", sent_as="Name"),
    Field("country_domicile", sent_as="Country"),
    Field("currency", sent_as="Currency"),
    Field("vendor_type", sent_as="Type"),
    Field("isin", sent_as="Isin"),
)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the exchange registry from a Parquet file or a JSON array of objects, using the exchange table's schema."""
    reader = spark.read.schema(tables.EXCHANGES.schema)
    exchanges_df = (
        reader.json(path, multiLine=True, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )
    return exchanges_df.filter("exchange_code IS NOT NULL").dropDuplicates(
        ["exchange_code"]
    )


def read_symbol_lists(payloads: DataFrame) -> DataFrame:
    """Return one row per symbol list entry, keeping the raw values.

    A page without entries yields one row with a null ticker, where ``is_readable`` distinguishes an empty list
    from a failed response.
    """
    pages_df = filter_by_data_type(payloads, *SYMBOL_LIST_TYPES).selectExpr(
        "arrival",
        "exchange_code",
        "data_type = 'symbols_active' AS is_active",
        f"{json_entries_expr(SYMBOL_FIELDS)} AS entries",
    )
    entries_df = pages_df.selectExpr(
        "* EXCEPT (entries)",
        "entries IS NOT NULL AS is_readable",
        "posexplode_outer(entries) AS (entry_no, entry)",
    )
    return entries_df.selectExpr("* EXCEPT (entry)", "entry.*")
