"""Market data codes and naming conventions."""

from __future__ import annotations

from panelwright.functions.text import literal, literals

# Pseudo-exchanges: vendor categories that are not trading venues.
CURRENCY_EXCHANGES = ("FOREX", "CC")
UNLISTED_EXCHANGES = ("COMM", "BOND", "MONEY")
INDEX_EXCHANGE = "INDX"
GOVERNMENT_BOND_EXCHANGE = "GBOND"
BENCHMARK_EXCHANGES = (INDEX_EXCHANGE, GOVERNMENT_BOND_EXCHANGE)
# These publish one list of active symbols, without ISINs or domiciles.
CATALOGUE_EXCHANGES = (*CURRENCY_EXCHANGES, *BENCHMARK_EXCHANGES)
# These have no trading calendar and are excluded from the research panel.
NON_PANEL_EXCHANGES = (*CURRENCY_EXCHANGES, INDEX_EXCHANGE, *UNLISTED_EXCHANGES)
PSEUDO_EXCHANGES = (*NON_PANEL_EXCHANGES, GOVERNMENT_BOND_EXCHANGE)

# Vendor instrument types by asset class. Unlisted types map to "other".
VENDOR_TYPES = {
    "equity": ("Common Stock", "Preferred Stock"),
    "etf": ("ETF",),
    "fund": ("Fund", "FUND"),
    "bond": ("Bond", "BOND"),
    "index": ("Index", "INDEX"),
    "forex": ("Currency", "FOREX"),
    "crypto": ("Crypto", "CRYPTO"),
    "warrant": ("Warrant",),
    "right": ("Right",),
    "unit": ("Unit",),
    "structured": ("Structured Product", "Note"),
}
# Asset classes with corporate actions and company documents.
SHARE_CLASSES = ("equity", "etf")

# Minor-unit quote currencies, each worth 1/100 of its major currency.
MINOR_CURRENCIES = {"GBX": "GBP", "ILA": "ILS"}

# Currencies whose USD rates are kept whether or not an instrument is quoted in them.
CORE_CURRENCIES = tuple("""
    EUR GBP JPY CHF CAD AUD NZD SEK NOK DKK HKD SGD KRW TWD INR BRL ZAR MXN TRY PLN CZK HUF
    ILS SAR AED THB MYR IDR PHP CNY RUB CLP COP PEN ARS EGP NGN KES PKR BDT LKR VND QAR KWD
    """.split())

WORLD_REGION = "Global"
UNKNOWN_COUNTRY = "XX"

# Records are ordered by response arrival, then by position within the response.
INGESTION_ORDER = ("arrival", "entry_no")

# Per-instrument windows in time order. With at most one row per day, the calendar bounds the partition size.
ASSET_DATE_WINDOW = "PARTITION BY asset_id ORDER BY date"
ASSET_MONTH_WINDOW = "PARTITION BY asset_id ORDER BY month"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
MONTH_EXPR = "trunc(date, 'month') AS month"


def asset_class_expr(vendor_type: str) -> str:
    """Map a vendor type to its asset class by exact match."""
    cases = (
        f"WHEN {vendor_type} IN ({literals(types)}) THEN {literal(name)}"
        for name, types in VENDOR_TYPES.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'other' END"


def asset_id_expr(exchange: str, ticker: str, asset_class: str) -> str:
    """Build the canonical asset id. It includes the asset class because a ticker can exist in more than one."""
    return f"concat({exchange}, ':', {ticker}, ':', {asset_class})"


def major_currency(currency: str) -> str:
    """Map a quote currency to the major currency used for FX rates, such as GBX to GBP."""
    cases = (
        f"WHEN {literal(minor)} THEN {literal(major)}"
        for minor, major in MINOR_CURRENCIES.items()
    )
    return f"CASE {currency} {' '.join(cases)} ELSE {currency} END"


def units_per_major(currency: str) -> str:
    """Return the number of quote currency units per unit of the major currency."""
    return f"IF({currency} IN ({literals(MINOR_CURRENCIES)}), 100, 1)"
