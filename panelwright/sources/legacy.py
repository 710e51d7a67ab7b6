"""Readers for the legacy CSV export of the US market: universe, prices, splits and dividends."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwright.conventions import asset_class_expr, asset_id_expr
from panelwright.files import HadoopDirectory
from panelwright.functions.frames import create_single_row_df
from panelwright.functions.text import literal
from panelwright.sources.market_data import DATE_FIELD
from panelwright.sources.records import (
    Field,
    read_csv_file,
    read_csv_records,
    filter_by_data_type,
)

EXCHANGE = "US"
_EXCHANGE_LITERAL = literal(EXCHANGE)

# Reads one dataset of the export, returning the given fields, the ingestion order columns and ``fetched_at``.
ExportReader = Callable[[str, Sequence[Field]], DataFrame]


def make_payload_export_reader(payloads: DataFrame) -> ExportReader:
    """Create a reader for an export stored in the payload table as any number of small files."""
    return lambda dataset, fields: read_csv_records(
        filter_by_data_type(payloads, f"legacy_{dataset}"), fields, ["fetched_at"]
    )


def make_folder_export_reader(
    spark: SparkSession, location: str, otherwise: ExportReader
) -> ExportReader:
    """Create a reader for one large ``<dataset>.csv`` per dataset, falling back to ``otherwise`` for missing files."""
    folder = HadoopDirectory(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {location}.")

    def read_dataset(dataset: str, fields: Sequence[Field]) -> DataFrame:
        file_name = f"{dataset}.csv"
        return (
            read_csv_file(spark, folder.path(file_name), fields)
            if folder.exists(file_name)
            else otherwise(dataset, fields)
        )

    return read_dataset


def build_legacy_exchange(spark: SparkSession) -> DataFrame:
    """Build the registry row for the only exchange in the export."""
    return create_single_row_df(
        spark,
        f"{_EXCHANGE_LITERAL} AS exchange_code",
        "'United States' AS exchange_name",
        "'US' AS country_iso2",
        "'North America' AS region",
        "'USD' AS default_currency",
        "1 AS tier",
        "'US' AS factor_region",
        "false AS is_blacklisted",
    )


def read_universe(export: ExportReader, as_of: date) -> DataFrame:
    """Read the instruments, with ``first_seen`` and ``last_seen`` set to ``as_of``. Rows without a ticker get a null ID."""
    fields = (
        Field("ticker", sent_as="Code"),
        Field("vendor_type", sent_as="Type"),
        Field("is_delisted"),
        Field("isin", sent_as="Isin"),
        Field("name", sent_as="Name"),
        Field("currency", sent_as="Currency"),
        Field("country_domicile", sent_as="home_category"),
        Field("ticker_api"),
    )
    return export("universe", fields).selectExpr(
        "* EXCEPT (is_delisted)",
        f"{_EXCHANGE_LITERAL} AS exchange_code",
        f"{asset_class_expr('vendor_type')} AS asset_class",
        f"{asset_id_expr('exchange_code', 'ticker', 'asset_class')} AS asset_id",
        "lower(is_delisted) IS DISTINCT FROM 'true' AS is_active",
        f"DATE '{as_of}' AS first_seen",
        f"DATE '{as_of}' AS last_seen",
    )


def read_prices(export: ExportReader) -> DataFrame:
    """Read the export's price bars, which have no open, high or low."""
    fields = (
        Field("close", "double"),
        Field("adjusted_close", "double"),
        Field("volume", "bigint"),
    )
    bars_df = _read_facts(export, "prices", fields)
    return bars_df.selectExpr(
        "*", f"{_EXCHANGE_LITERAL} AS exchange_code", "fetched_at AS downloaded_at"
    )


def read_splits(export: ExportReader) -> DataFrame:
    """Read the export's splits, keeping the ratio as a raw string."""
    return _read_facts(export, "splits", (Field("split_ratio"),))


def read_dividends(export: ExportReader) -> DataFrame:
    """Read the export's dividends, which have only the split-adjusted amount."""
    date_fields = (
        Field(name, "date")
        for name in ("declaration_date", "record_date", "payment_date")
    )
    return _read_facts(
        export, "dividends", (Field("value", "double"), Field("currency"), *date_fields)
    )


def _read_facts(
    export: ExportReader, dataset: str, fields: Sequence[Field]
) -> DataFrame:
    """Read a fact dataset and add ``asset_id``. The files have no instrument type, so tickers are assumed to be equities."""
    asset_id = asset_id_expr(_EXCHANGE_LITERAL, "ticker", literal("equity"))
    return export(dataset, (Field("ticker"), DATE_FIELD, *fields)).selectExpr(
        "*", f"{asset_id} AS asset_id"
    )
