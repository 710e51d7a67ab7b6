"""Parsers for JSON arrays of dated records: price bars, corporate actions, FX rates, macro indicators and index members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import INGESTION_ORDER
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.functions.parsing import parse_date, parse_number
from panelwright.settings import DateRange
from panelwright.sources.json_text import BODY_ELEMENTS
from panelwright.sources.records import (
    Field,
    json_entries_expr,
    read_json_records,
    filter_by_data_type,
    explode_typed_entries,
)

DATE_FIELD = Field("date", "date")
BAR_FIELDS = (
    DATE_FIELD,
    *(Field(name, "double") for name in tables.PRICE_FIELDS),
    Field("volume", "bigint"),
)
RESPONSE_METADATA_COLUMNS = ("arrival", "data_type", "exchange_code", "source_key")

_BULK_FIELDS = (Field("ticker", sent_as="code"), *BAR_FIELDS)


@dataclass(frozen=True)
class HistoryFeed:
    """A feed in which each response contains the full history of one instrument."""

    data_type: str
    table: tables.Table
    fields: Sequence[Field]


PRICE_FEED = HistoryFeed("prices", tables.PRICES, BAR_FIELDS)
SPLIT_FEED = HistoryFeed(
    "splits", tables.SPLITS, (DATE_FIELD, Field("split_ratio", sent_as="split"))
)
DIVIDEND_FEED = HistoryFeed(
    "dividends",
    tables.DIVIDENDS,
    (
        DATE_FIELD,
        Field("value", "double"),
        Field("unadjusted_value", "double", "unadjustedValue"),
        Field("currency"),
        Field("declaration_date", "date", "declarationDate"),
        Field("record_date", "date", "recordDate"),
        Field("payment_date", "date", "paymentDate"),
        Field("period"),
    ),
)
HISTORY_TYPES = tuple(
    feed.data_type for feed in (PRICE_FEED, SPLIT_FEED, DIVIDEND_FEED)
)


def classify_responses(
    responses_df: DataFrame, fields: Sequence[Field] = (DATE_FIELD,)
) -> DataFrame:
    """Replace each history response's body with its ``entries``, ``status`` and ``record_count``.

    An empty price response is marked ``no_data`` and retried. An empty corporate action response is ``ok``.
    """
    parsed_df = responses_df.selectExpr(
        "* EXCEPT (body, archive)", f"{json_entries_expr(fields)} AS entries"
    )
    return parsed_df.selectExpr(
        "*",
        """CASE WHEN entries IS NULL THEN 'failed'
                WHEN size(entries) = 0 AND data_type = 'prices' THEN 'no_data'
                ELSE 'ok' END AS status""",
        f"coalesce(array_size(filter(entries.date, day -> {parse_date('day')} IS NOT NULL)), 0) AS record_count",
    )


def payload_load_log(payloads: DataFrame) -> DataFrame:
    """Build a load log row for every landed history response, whether or not it is due for loading."""
    return classify_responses(filter_by_data_type(payloads, *HISTORY_TYPES)).selectExpr(
        "arrival",
        "source_key AS asset_id",
        "exchange_code",
        "data_type",
        "status",
        "record_count",
    )


def find_failed_responses(payloads: DataFrame) -> DataFrame:
    """Return the metadata of payloads whose body is not a valid JSON array."""
    return payloads.filter(f"{BODY_ELEMENTS} IS NULL").selectExpr(
        *RESPONSE_METADATA_COLUMNS
    )


def parse_bulk_files(payloads: DataFrame) -> DataFrame:
    """Replace the body of each daily exchange bulk file with its parsed ``entries``, or null if parsing fails."""
    files_df = filter_by_data_type(payloads, "bulk_prices")
    return files_df.selectExpr(
        "* EXCEPT (body, archive)", f"{json_entries_expr(_BULK_FIELDS)} AS entries"
    )


def read_bulk_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_bulk_files` into per-ticker bars, dropping those without a date."""
    metadata_cols = ["arrival", "exchange_code", "fetched_at AS downloaded_at"]
    # The coalesce stops Spark from inferring and pushing down a filter, which would parse each body again.
    return explode_typed_entries(
        parsed_df, "coalesce(entries, array())", _BULK_FIELDS, metadata_cols
    ).filter("date IS NOT NULL")


def read_usd_rates(
    payloads: DataFrame, currencies_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Read daily FX bars in USD per currency unit, keeping the first record ingested per currency and date.

    Falls back to inverting the reverse pair only if a currency has no non-empty response for the direct pair.
    """
    bars_df = read_json_records(
        _get_fx_pair_responses(payloads, currencies_df),
        BAR_FIELDS,
        ["base_currency", "inverted"],
    )
    # Keep invalid and out-of-range entries as one null-date row per pair, since they still show that the pair is quoted.
    bars_df = bars_df.selectExpr(
        "* EXCEPT (date)", f"IF({date_range.covers('date')}, date, NULL) AS date"
    )
    daily_df = deduplicate_by_key(
        bars_df, ["base_currency", "inverted", "date"], INGESTION_ORDER
    )
    daily_df = daily_df.selectExpr(
        "*",
        "inverted = min(inverted) OVER (PARTITION BY base_currency) AS is_best_pair",
    )
    inverse_source_cols = {name: name for name in tables.PRICE_FIELDS} | {
        "high": "low",
        "low": "high",
    }
    price_exprs = (
        f"CASE WHEN NOT inverted THEN {name} WHEN {source} = 0 THEN 0 ELSE 1 / {source} END AS {name}"
        for name, source in inverse_source_cols.items()
    )
    return daily_df.filter("is_best_pair AND date IS NOT NULL").selectExpr(
        "date",
        "base_currency",
        "'USD' AS quote_currency",
        *price_exprs,
        "volume",
        "inverted",
        "arrival",
    )


def find_unquoted_currencies(
    payloads: DataFrame, currencies_df: DataFrame
) -> DataFrame:
    """Return the currencies with no non-empty response for either the direct or the reverse pair."""
    quoted_df = _get_fx_pair_responses(payloads, currencies_df).filter(
        f"array_size({BODY_ELEMENTS}) > 0"
    )
    return currencies_df.join(
        quoted_df.selectExpr("base_currency AS currency").distinct(),
        "currency",
        "left_anti",
    )


def _get_fx_pair_responses(payloads: DataFrame, currencies_df: DataFrame) -> DataFrame:
    pairs_df = currencies_df.selectExpr(
        "currency AS base_currency",
        "stack(2, concat(currency, '-USD'), false, concat('USD-', currency), true) AS (source_key, inverted)",
    )
    return filter_by_data_type(payloads, "fx").join(pairs_df, "source_key")


def read_macro(payloads: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Read macro indicator values for the given countries, keeping the first record ingested per key.

    The vendor capitalizes its field names in some responses but not in others.
    """
    names = ("date", "value", "period")
    fields = [
        *(Field(f"capital_{name}", sent_as=name.capitalize()) for name in names),
        *map(Field, names),
    ]
    date_expr, value_expr, period_expr = (
        f"coalesce(nullif(capital_{name}, ''), {name})" for name in names
    )
    responses_df = filter_by_data_type(payloads, "macro").filter(
        "contains(source_key, '/')"
    )
    responses_df = responses_df.selectExpr(
        "*",
        "substring_index(source_key, '/', 1) AS country_iso2",
        "get(split(source_key, '/', 2), 1) AS indicator",
    ).join(countries_df, "country_iso2", "left_semi")
    records_df = read_json_records(
        responses_df, fields, ["country_iso2", "indicator"]
    ).selectExpr(
        *INGESTION_ORDER,
        "country_iso2",
        "indicator",
        f"{parse_date(date_expr)} AS date",
        f"{period_expr} AS period",
        f"{parse_number(value_expr)} AS value",
    )
    return deduplicate_by_key(
        records_df.filter("date IS NOT NULL AND value IS NOT NULL"),
        tables.MACRO.key,
        INGESTION_ORDER,
    )


def read_index_membership_periods(payloads: DataFrame) -> DataFrame:
    """Read each instrument's index membership periods. A null ``end_date`` means the membership is still active."""
    fields = (Field("asset_id"), Field("start_date", "date"), Field("end_date", "date"))
    periods_df = read_json_records(
        filter_by_data_type(payloads, "index_members"),
        fields,
        ["source_key AS index_id"],
    )
    return periods_df.filter("start_date IS NOT NULL").selectExpr(
        "index_id", "asset_id", "start_date", "end_date"
    )
