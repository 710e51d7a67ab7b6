"""Names, keys and declared schemas of the store's tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from panelwright.sources.profile_fields import PROFILE_FIELDS


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` lists the columns used to match incoming rows to stored rows.

    Daily data is either partitioned ``by_month``, or ``bucketed`` and sorted by instrument. Updates rewrite the whole
    table or only the affected logical partitions, defined by ``parts``: low-cardinality string expressions, coarsest first.

    A derived table becomes stale when its ``inputs`` or the named ``settings`` change. With ``by_exchange``,
    staleness is tracked per exchange.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    by_month: bool = False
    bucketed: bool = False
    parts: tuple[str, ...] = ()
    inputs: tuple[Table, ...] = ()
    settings: tuple[str, ...] = ()
    by_exchange: bool = False

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


PRICE_FIELDS = ("open", "high", "low", "close", "adjusted_close")
BAR_KEY = ("asset_id", "date")
_BAR_SCHEMA = "open double, high double, low double, close double, adjusted_close double, volume bigint"
_MONTH_PARTITION_EXPRS = ("string(month)",)
_EXCHANGE_PARTITION_EXPRS = ("exchange_code",)
_EXCHANGE_MONTH_PARTITION_EXPRS = (
    "exchange_code",
    "concat_ws('/', exchange_code, string(year(date) * 100 + month(date)))",
)
_ID_PREFIX_PARTITION_EXPRS = ("substring_index(asset_id, ':', 1)",)

# Landing and staging: data received but not yet loaded.
PAYLOADS = Table(
    "landed_payload",
    ("arrival",),
    """arrival bigint, data_type string, exchange_code string, source_key string, fetched_at timestamp_ntz,
    vintage_id string, body string, archive binary""",
)
STAGED_PRICES = Table(
    "raw_price_staging",
    (),
    f"arrival bigint, asset_id string, date date, {_BAR_SCHEMA}, downloaded_at timestamp_ntz",
)

# Dimensions.
EXCHANGES = Table(
    "dim_exchange",
    ("exchange_code",),
    """exchange_code string, exchange_name string, country_iso2 string, region string, default_currency string,
    timezone string, tier int, factor_region string, is_blacklisted boolean, price_floor double,
    name_tokens array<string>, holidays array<date>, retired_currency string, retired_on date,
    retired_per_unit double""",
)
ASSETS = Table(
    "dim_asset",
    ("asset_id",),
    """asset_id string, ticker string, exchange_code string, isin string, name string, asset_class string,
    vendor_type string, currency string, country_domicile string, is_active boolean, ticker_api string,
    first_seen date, last_seen date, venue string, delist_date date, delist_reason string, realized_return double""",
)
SYMBOL_HISTORY = Table(
    "symbol_history",
    (),
    "asset_id string, valid_from date, isin string, name string, country_domicile string, currency string",
)
PROFILES = Table(
    "dim_asset_profile",
    ("asset_id",),
    ", ".join(
        [
            "asset_id string",
            *(f"{field.column} {field.type}" for field in PROFILE_FIELDS),
        ]
    ),
    parts=_ID_PREFIX_PARTITION_EXPRS,
)

# The raw layer: vendor data as first received.
PRICES = Table(
    "raw_price_daily",
    BAR_KEY,
    f"asset_id string, date date, exchange_code string, {_BAR_SCHEMA}, downloaded_at timestamp_ntz",
    by_month=True,
    parts=_MONTH_PARTITION_EXPRS,
    by_exchange=True,
)
SPLITS = Table("raw_split", BAR_KEY, "asset_id string, date date, split_ratio string")
DIVIDENDS = Table(
    "raw_dividend",
    ("asset_id", "date", "value"),
    """asset_id string, date date, value double, unadjusted_value double, currency string, declaration_date date,
    record_date date, payment_date date, period string""",
)
ACTION_NOTICES = Table(
    "raw_action_notice",
    (),
    """notice_id bigint, action_id bigint, asset_id string, ex_date date, kind string, status string,
    split_ratio string, announced_at timestamp_ntz""",
)
STATEMENTS = Table(
    "raw_fundamental",
    ("asset_id", "report_date", "period_type", "statement_type", "line_item"),
    """asset_id string, report_date date, period_type string, statement_type string, line_item string,
    filing_date date, currency_symbol string, value double""",
)
EARNINGS = Table(
    "raw_earnings",
    ("asset_id", "report_date"),
    """asset_id string, report_date date, eps_actual double, eps_estimate double, eps_difference double,
    surprise_pct double""",
)
SHARE_COUNTS = Table(
    "raw_shares_outstanding",
    ("asset_id", "date"),
    "asset_id string, date date, shares_mln double, shares_raw bigint",
)
INSIDER_TRADES = Table(
    "raw_insider_transaction",
    ("asset_id",),
    """asset_id string, date date, owner_name string, transaction_type string, shares bigint, value double,
    owner_title string, security_name string""",
    parts=_ID_PREFIX_PARTITION_EXPRS,
)
ETF_HOLDINGS = Table(
    "raw_etf_holding",
    ("asset_id",),
    """asset_id string, holding_code string, holding_name string, holding_isin string, weight_pct double,
    sector string, country string, asset_class string""",
    parts=_ID_PREFIX_PARTITION_EXPRS,
)
FX = Table(
    "raw_fx_daily",
    ("base_currency", "quote_currency", "date"),
    f"date date, base_currency string, quote_currency string, {_BAR_SCHEMA}",
)
FACTORS = Table(
    "factor_return",
    ("frequency", "region", "model", "factor_name", "date"),
    "date date, frequency string, region string, model string, factor_name string, value double",
)
MACRO = Table(
    "raw_macro_indicator",
    ("country_iso2", "indicator", "date"),
    "country_iso2 string, indicator string, date date, period string, value double",
)

# The cleaned layer.
CALENDAR = Table(
    "dim_calendar",
    ("exchange_code", "date"),
    "exchange_code string, date date, is_trading_day boolean",
    parts=_EXCHANGE_PARTITION_EXPRS,
    inputs=(PRICES, ASSETS),
    by_exchange=True,
)
CLEAN_PRICES = Table(
    "clean_price_daily",
    BAR_KEY,
    f"""asset_id string, date date, exchange_code string, {_BAR_SCHEMA}, daily_return double, log_return double,
    return_flag string""",
    bucketed=True,
    parts=_EXCHANGE_MONTH_PARTITION_EXPRS,
    inputs=(PRICES, ASSETS),
    settings=("screens",),
    by_exchange=True,
)
_BAR_INPUT_TABLES = (PRICES, ASSETS, CLEAN_PRICES)
CLEAN_FX = Table(
    "clean_fx_daily",
    FX.key,
    "date date, base_currency string, quote_currency string, rate double, log_return double",
    inputs=(FX,),
)
ROUTED_RATES = Table(
    "clean_usd_rate_daily",
    ("currency", "date"),
    "date date, currency string, usd_rate double, n_steps int, route string",
    inputs=(FX,),
)
_SERIES_KEY = ("asset_id", "period_type", "statement_type", "line_item")
STATEMENT_OBSERVATIONS = Table(
    "clean_fundamental_observation",
    _SERIES_KEY,
    f"""{STATEMENTS.schema}, usable_from date, fetched_at timestamp_ntz, vintage_id string, arrival bigint,
    report_no int, entry_no int""",
    inputs=(STATEMENTS, PAYLOADS),
    settings=("lags",),
)
STATEMENT_TIMELINE = Table(
    "clean_fundamental_timeline",
    (*_SERIES_KEY, "valid_from"),
    """asset_id string, period_type string, statement_type string, line_item string, valid_from date, valid_to date,
    report_date date, value double, arrival bigint, is_restatement boolean""",
    inputs=(STATEMENTS, PAYLOADS),
    settings=("lags",),
)
ASSET_SCREENS = Table(
    "clean_asset_screen",
    ("asset_id",),
    "asset_id string, type_ok boolean, matched_tokens string, is_reit boolean, is_common_equity boolean",
)
SCREENED_BARS = Table(
    "clean_screened_daily",
    BAR_KEY,
    "asset_id string, date date, daily_return double, screen_flags int, screened_return double",
)
TOTAL_RETURNS = Table(
    "clean_total_return_daily",
    BAR_KEY,
    "asset_id string, date date, close double, split_factor double, dividend double, return_pit double, tri double",
)
DAILY_LAYER = Table(
    "clean_point_in_time_daily",
    BAR_KEY,
    """asset_id string, date date, close double, is_priced boolean, previous_date date, return_pit double,
    return_vendor double, daily_return double, screen_flags int""",
    bucketed=True,
    inputs=(PRICES, ASSETS, EXCHANGES, SPLITS, DIVIDENDS),
    settings=("screens",),
    by_exchange=True,
)

# The panel layer.
PANEL = Table(
    "panel_monthly",
    ("asset_id", "month"),
    """asset_id string, month date, exchange_code string, asset_class string, currency string, return_local double,
    excess_return_local double, return_usd double, excess_return_usd double, return_eur double,
    excess_return_eur double, beta_local double, beta_local_ts double, sigma_i double, sigma_m double,
    rho_im double, beta_global double, median_price_local double, mean_volume double, trading_days int,
    turnover_ratio double, n_daily int, n_3day int, data_quality_flag string""",
    parts=_EXCHANGE_PARTITION_EXPRS,
    inputs=(*_BAR_INPUT_TABLES, EXCHANGES, FX, FACTORS),
    settings=("screens", "betas", "route_rates"),
    by_exchange=True,
)
DELISTING_RETURNS = Table(
    "panel_delisting",
    ("asset_id",),
    """asset_id string, delist_date date, delisting_return double, delisting_flag string, month date,
    return_pit double, adjusted_return double""",
    inputs=(*_BAR_INPUT_TABLES, SPLITS, DIVIDENDS),
    settings=("screens", "delisting"),
    by_exchange=True,
)
TAIL_FLAGS = Table(
    "panel_tail_flag",
    PANEL.key,
    "asset_id string, month date, return_local double, lower_limit double, upper_limit double, tail string",
)
_EQUITY_MONTH_SCHEMA = """asset_id string, month date, exchange_code string, return_pit double, return_usd double,
    mktcap_beg double, beta_local double, delisting_return double, delisting_flag string"""
EQUITY_PANEL = Table(
    "panel_equity",
    PANEL.key,
    f"{_EQUITY_MONTH_SCHEMA}, screen_flags int, in_clean_view boolean",
)
POINT_IN_TIME_PANEL = Table(
    "panel_point_in_time",
    PANEL.key,
    f"{_EQUITY_MONTH_SCHEMA}, mkt_rf double, mkt_rf_known double, screen_flags int, in_clean_view boolean",
)

# Entity resolution: permanent identifiers.
LISTINGS = Table(
    "dim_listing",
    ("listing_id",),
    """listing_id string, asset_id string, exchange_code string, ticker string, start_date date, end_date date,
    n_bars bigint, isin string, name string, country_domicile string, currency string""",
    inputs=(*_BAR_INPUT_TABLES, SYMBOL_HISTORY),
)
ENTITIES = Table(
    "dim_entity",
    ("listing_id",),
    "listing_id string, asset_id string, entity_id string, n_listings bigint, match_method string, confidence double",
    inputs=LISTINGS.inputs,
)
ENTITY_LINKS = Table(
    "dim_entity_link",
    ("listing_id", "linked_listing_id"),
    "listing_id string, linked_listing_id string, match_method string, confidence double",
)
NAME_LINKS = Table(
    "dim_name_link",
    ("from_listing_id", "to_listing_id"),
    """from_listing_id string, to_listing_id string, similarity double, gap_days int, match_method string,
    confidence double""",
)
LINKED_ENTITIES = Table(
    "dim_linked_entity",
    ("entity_id",),
    "entity_id string, linked_entity_id string, n_entities bigint, is_contested boolean",
)
COMPANIES = Table(
    "dim_company",
    ("entity_id",),
    "entity_id string, company_id string, n_entities bigint",
    inputs=LISTINGS.inputs,
)
ENTITY_PANEL = Table(
    "panel_entity",
    ("entity_id", "month"),
    """entity_id string, month date, company_id string, listing_id string, asset_id string, n_bars bigint,
    return_usd double, mktcap_beg double, delisting_return double""",
    inputs=(*LISTINGS.inputs, EXCHANGES, SPLITS, DIVIDENDS, STATEMENTS, FX),
    settings=("screens", "delisting", "lags", "route_rates"),
)
COMPANY_PANEL = Table(
    "panel_company",
    ("company_id", "month"),
    """company_id string, month date, n_entities bigint, n_valued bigint, lead_entity_id string, mktcap_beg double,
    return_usd double, book_equity_usd double, book_to_market double""",
)

# Operational metadata and audit tables.
LOAD_LOG = Table(
    "meta_download_log",
    (),
    """asset_id string, exchange_code string, data_type string, status string, record_count int,
    error_message string, completed_at timestamp_ntz""",
)
QUALITY_SCORES = Table(
    "meta_data_quality",
    ("asset_id", "dimension"),
    "asset_id string, dimension string, score double, detail string",
    parts=_ID_PREFIX_PARTITION_EXPRS,
    inputs=_BAR_INPUT_TABLES,
    settings=("screens", "as_of"),
    by_exchange=True,
)
MANIFEST = Table(
    "meta_manifest",
    ("arrival",),
    """arrival bigint, data_type string, source_key string, fetched_at timestamp_ntz, vintage_id string,
    response_sha256 string, n_bytes bigint, n_rows bigint""",
)
DIVERGENT_DAYS = Table(
    "meta_return_divergence",
    BAR_KEY,
    "asset_id string, date date, return_pit double, return_vendor double",
)
SPLIT_FINDINGS = Table(
    "meta_split_finding",
    BAR_KEY,
    """asset_id string, date date, diagnosis string, booked_date date, implied_ratio double, new_shares bigint,
    old_shares bigint""",
)
CLEANING_LEDGER = Table(
    "meta_cleaning_ledger",
    BAR_KEY,
    """asset_id string, date date, exchange_code string, rule string, outcome string, close double,
    adjusted_close double""",
)
HASH_TREE = Table(
    "meta_hash_tree",
    ("level", "exchange_code", "asset_id", "month"),
    """level int, exchange_code string, asset_id string, month date, n_rows bigint, first_date date, last_date date,
    digest_1 bigint, digest_2 bigint""",
    inputs=(CLEAN_PRICES,),
    by_exchange=True,
)
FINGERPRINTS = Table(
    "meta_fingerprint",
    ("exchange_code",),
    "exchange_code string, n_rows bigint, n_assets bigint, first_date date, last_date date, fingerprint string",
)
BUILD_DIFFERENCES = Table(
    "meta_build_difference",
    BAR_KEY,
    """asset_id string, date date, exchange_code string, change string, changed_columns string, old_return double,
    new_return double""",
)
GATE_EVIDENCE = Table(
    "meta_gate_evidence", (), "gate string, passed boolean, evidence string"
)
BUILD_DIGESTS = Table(
    "meta_build_digest",
    ("run_id", "subject"),
    "run_id string, vintage_id string, subject string, digest string",
)

# Maintained by the streaming jobs. The version tables record every bar received so that late arrivals can be ranked.
BULK_BAR_VERSIONS = Table(
    "stream_bulk_versions",
    BAR_KEY,
    f"arrival bigint, entry_no int, {PRICES.schema}",
    by_month=True,
)
# Considered fresh for exchanges whose cleaned layer still reflects these versions, i.e. no other job has overwritten it.
CLEANING_BAR_VERSIONS = Table(
    "stream_cleaning_versions",
    BAR_KEY,
    STAGED_PRICES.schema,
    by_month=True,
    inputs=(CLEAN_PRICES,),
    by_exchange=True,
)
MONTH_TO_DATE = Table(
    "panel_month_to_date",
    PANEL.key,
    """asset_id string, month date, first_date date, last_date date, trading_days int, return_local double,
    mean_volume double""",
    parts=_MONTH_PARTITION_EXPRS,
)
LOAD_PROGRESS = Table(
    "meta_load_progress",
    ("data_type", "window_start"),
    """data_type string, window_start timestamp_ntz, n_attempts bigint, n_ok bigint, n_failed bigint,
    n_no_data bigint, n_records bigint""",
)

# Source tables from which all derived tables are built.
SOURCE_TABLES = (
    EXCHANGES,
    ASSETS,
    SYMBOL_HISTORY,
    PRICES,
    STAGED_PRICES,
    SPLITS,
    DIVIDENDS,
    STATEMENTS,
    FX,
    FACTORS,
    LOAD_LOG,
    PAYLOADS,
)
ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
