"""Jobs that load time series not tied to an instrument: exchange rates, factors and macro indicators.

Each load is insert-only: existing keys are left unchanged, and the report's rows are the inserted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from panelwright import tables
from panelwright.conventions import INGESTION_ORDER, UNKNOWN_COUNTRY
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.operators.worklists import get_required_currencies
from panelwright.plans.report import Report, save_sections
from panelwright.session import checkpoint_reliably
from panelwright.settings import PRICE_RANGE, DateRange
from panelwright.sources import factor_files, market_data
from panelwright.sources.records import filter_by_data_type
from panelwright.store import Store


def load_fx_rates(store: Store, dates: DateRange = PRICE_RANGE) -> Report:
    """Load USD rates for the core currencies and for every currency that an instrument is quoted in."""
    payloads = store.read(tables.PAYLOADS)
    currencies = get_required_currencies(store.read(tables.ASSETS))
    inserted = store.insert_new(
        tables.FX,
        market_data.read_usd_rates(payloads, currencies, dates),
        keep=["inverted"],
    )
    details = {
        "Currencies with neither pair": market_data.find_unquoted_currencies(
            payloads, currencies
        )
    }
    return Report(
        "load_fx_rates",
        inserted.rows,
        {"added": inserted.counts["rows"]},
        save_sections(store, details),
    )


def load_factors(store: Store) -> Report:
    """Load the Fama-French archives, the q-factors and the TED spread."""
    files = filter_by_data_type(
        store.read(tables.PAYLOADS), *factor_files.FACTOR_FILE_TYPES
    )
    values = checkpoint_reliably(factor_files.read_factor_values(files))
    inserted = store.insert_new(
        tables.FACTORS, deduplicate_by_key(values, tables.FACTORS.key, INGESTION_ORDER)
    )
    unreadable_files = files.selectExpr("arrival", "data_type", "source_key").join(
        values, "arrival", "left_anti"
    )
    details = {"Unreadable files": unreadable_files}
    return Report(
        "load_factors",
        inserted.rows,
        {"added": inserted.counts["rows"]},
        save_sections(store, details),
    )


def load_macro(store: Store, countries: Sequence[str] | None = None) -> Report:
    """Load macro indicators for the given countries, by default all countries with a registered exchange."""
    if countries is None:
        country_codes = (
            store.read(tables.EXCHANGES)
            .filter(f"country_iso2 <> '{UNKNOWN_COUNTRY}'")
            .selectExpr("country_iso2")
        )
    else:
        country_codes = store.spark.createDataFrame(
            [(country,) for country in countries], "country_iso2 string"
        )
    payloads = filter_by_data_type(store.read(tables.PAYLOADS), "macro")
    inserted = store.insert_new(
        tables.MACRO, market_data.read_macro(payloads, country_codes)
    )
    details = {"Failed responses": market_data.find_failed_responses(payloads)}
    return Report(
        "load_macro",
        inserted.rows,
        {"added": inserted.counts["rows"]},
        save_sections(store, details),
    )
