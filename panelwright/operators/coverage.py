"""Data coverage reports for instruments, years, currencies, factors and load attempts.

Reports on daily bars pre-aggregate by instrument to keep the inputs to joins and distinct counts small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate, create_single_row_df, union_all
from panelwright.functions.ranking import get_top_n
from panelwright.functions.text import literal, literals
from panelwright.operators.universe import with_exchange, join_instruments
from panelwright.operators.worklists import get_currencies_in_use

# Regions that have their own column in the growth table.
MAJOR_REGIONS = {
    "north_america": "North America",
    "europe": "Europe",
    "asia_pacific": "Asia-Pacific",
}
LOAD_STATUSES = ("ok", "failed", "no_data")
STATUS_COUNTS = tuple(
    f"count_if(status = '{status}') AS n_{status}" for status in LOAD_STATUSES
)
# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_BITS = 14

_DATE_RANGE_AGGS = ("min(date) AS first_date", "max(date) AS last_date")


def count_table_rows(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS n_rows")
        for name, df in frames.items()
    )


def universe_summary(assets: DataFrame, top_n_exchanges: int = 20) -> DataFrame:
    """Count total, active and inactive instruments overall, by asset class and for the largest exchanges."""
    aggs = (
        "count(*) AS n_total",
        "count_if(is_active) AS n_active",
        "count_if(is_active IS NOT TRUE) AS n_inactive",
    )
    by_exchange = aggregate(assets, ["exchange_code AS label"], *aggs)
    scopes = {
        "all": assets.selectExpr("'all' AS label", *aggs),
        "asset_class": aggregate(
            assets, ["coalesce(asset_class, '(none)') AS label"], *aggs
        ),
        "exchange": get_top_n(by_exchange, top_n_exchanges, "n_total", "label").drop(
            "place"
        ),
    }
    return union_all(
        df.selectExpr(f"'{scope}' AS scope", "*") for scope, df in scopes.items()
    )


def survivorship_mix(assets: DataFrame) -> DataFrame:
    """Count active and delisted equities, ETFs and funds. A low delisted share indicates survivorship bias."""
    securities = assets.filter("asset_class IN ('equity', 'etf', 'fund')")
    aggs = (
        "count_if(is_active) AS n_active",
        "count_if(is_active IS NOT TRUE) AS n_delisted",
        "try_divide(count_if(is_active IS NOT TRUE), count(*)) AS delisted_share",
    )
    overall = securities.selectExpr("'(all)' AS asset_class", *aggs)
    return aggregate(securities, ["asset_class"], *aggs).unionByName(overall)


def currency_ranking(assets: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the most common quote currencies, without normalising the stored codes."""
    counts = aggregate(
        assets.filter("currency IS NOT NULL"), ["currency"], "count(*) AS n_assets"
    )
    return get_top_n(counts, top_n, "n_assets", "currency").selectExpr(
        "currency", "place", "n_assets"
    )


def load_coverage(load_log: DataFrame) -> DataFrame:
    """Count load attempts per feed, with success rates over all attempts and over ``ok`` or ``failed`` ones only."""
    counts = aggregate(
        load_log,
        ["coalesce(data_type, '(none)') AS data_type"],
        *STATUS_COUNTS,
        "count(*) AS n_total",
    )
    return counts.selectExpr(
        "*",
        "n_ok / n_total AS success_rate",
        "try_divide(n_ok, n_ok + n_failed) AS decided_success_rate",
    )


def fx_coverage(rates: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the count and date range of raw rates per currency, including currencies in use with no rates."""
    rate_stats = aggregate(
        rates,
        ["base_currency AS currency"],
        "count(*) AS n_rates",
        "count_if(quote_currency = 'USD') AS n_usd_rates",
        *_DATE_RANGE_AGGS,
    )
    return rate_stats.join(
        get_currencies_in_use(assets), "currency", "full"
    ).selectExpr(
        "currency",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_assets", "n_rates", "n_usd_rates")
        ),
        "first_date",
        "last_date",
        "n_rates IS NULL AS is_missing",
    )


def factor_coverage(factors: DataFrame) -> DataFrame:
    """Return the count and date range of stored factor values per region, model and frequency."""
    return aggregate(
        factors,
        ["region", "model", "frequency"],
        "count(*) AS n_rows",
        *_DATE_RANGE_AGGS,
    )


def compute_price_date_ranges(prices: DataFrame) -> DataFrame:
    """Return the count and date range of raw bars per instrument."""
    return aggregate(prices, ["asset_id"], "count(*) AS n_bars", *_DATE_RANGE_AGGS)


def exchange_ranking(
    prices: DataFrame, assets: DataFrame, exchanges: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the registered exchanges with the most raw bars."""
    totals = aggregate(
        join_instruments(compute_price_date_ranges(prices), assets, "exchange_code"),
        ["exchange_code"],
        "count(*) AS n_assets",
        "sum(n_bars) AS n_observations",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )
    exchange_stats = exchanges.selectExpr(
        "exchange_code", "exchange_name", "region"
    ).join(totals, "exchange_code")
    top_exchanges = get_top_n(exchange_stats, top_n, "n_observations", "exchange_code")
    return top_exchanges.selectExpr("exchange_code", "* EXCEPT (exchange_code)")


def universe_growth(
    prices: DataFrame, assets: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Count the instruments with a bar in each year, with one column per region."""
    asset_years = prices.selectExpr("asset_id", "year(date) AS year").distinct()
    assets_with_region = with_exchange(assets, exchanges, "region").filter(
        "region IS NOT NULL"
    )
    return aggregate(
        join_instruments(asset_years, assets_with_region, "region"),
        ["year"],
        *(
            f"count_if(region = {literal(region)}) AS {column}"
            for column, region in MAJOR_REGIONS.items()
        ),
        f"count_if(region NOT IN ({literals(MAJOR_REGIONS.values())})) AS other",
    )


def exit_years(prices: DataFrame) -> DataFrame:
    """Count instruments by the year of their last bar."""
    return aggregate(
        compute_price_date_ranges(prices),
        ["year(last_date) AS last_year"],
        "count(*) AS n_assets",
    )


def history_depth(
    prices: DataFrame, year_bins: int = 40, bar_bins: int = 50
) -> DataFrame:
    """Compute histograms and medians of history length, measured in year boundaries crossed and in bars.

    Both measures are integers bounded by the calendar, so the exact median needs only a frequency table.
    """
    lengths = compute_price_date_ranges(prices).selectExpr(
        "stack(2, 'years', bigint(year(last_date) - year(first_date)), 'bars', n_bars) AS (measure, length)"
    )
    num_bins = f"IF(measure = 'years', {year_bins:d}, {bar_bins:d})"
    measures = create_single_row_df(
        prices.sparkSession, "explode(array('years', 'bars')) AS measure"
    )
    empty_bins = measures.selectExpr(
        "measure", f"explode(sequence(0, {num_bins} - 1)) AS empty_bin", "0L AS n"
    )
    frequencies = aggregate(lengths, ["measure", "length"], "count(*) AS n")
    measure_window = "OVER (PARTITION BY measure)"
    with_stats = frequencies.unionByName(
        empty_bins, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"{num_bins} AS bins",
        f"min(length) {measure_window} AS shortest",
        f"max(length) {measure_window} - min(length) {measure_window} AS spread",
        f"percentile(length, 0.5, n) {measure_window} AS median_value",
    )
    bin_index = "coalesce(empty_bin, int(least((length - shortest) * bins div greatest(spread, 1), bins - 1)))"
    group_cols = ["measure", "bins", "shortest", "spread", "median_value"]
    return aggregate(
        with_stats, [*group_cols, f"{bin_index} AS bin"], "sum(n) AS n_assets"
    ).selectExpr(
        "measure",
        "bin",
        "shortest + bin * spread / bins AS lower_edge",
        "shortest + (bin + 1) * spread / bins AS upper_edge",
        "n_assets",
        "median_value",
    )


def monthly_breadth(monthly_returns: DataFrame) -> DataFrame:
    """Count instruments per month and flag the peak month, breaking ties by the earliest."""
    counts = aggregate(monthly_returns, ["month"], "count(*) AS n_assets")
    peak_month = counts.selectExpr("min_by(month, struct(-n_assets, month))").scalar()
    return counts.withColumn("peak", peak_month).selectExpr(
        "month", "n_assets", "month = peak AS is_peak"
    )


def estimate_instrument_counts(prices: DataFrame) -> DataFrame:
    """Count bars and estimate distinct instruments per exchange and year, with totals labelled ``(all)``.

    One HyperLogLog sketch is built per exchange and year. Totals merge those sketches instead of recounting.
    """
    asset_years = aggregate(
        prices,
        ["asset_id", "exchange_code", "year(date) AS year"],
        "count(*) AS n_bars",
    )
    sketches = aggregate(
        asset_years,
        ["coalesce(exchange_code, '(none)') AS exchange", "year"],
        "sum(n_bars) AS n_bars",
        f"hll_sketch_agg(xxhash64(asset_id), {SKETCH_BITS}) AS sketch",
    )
    with_totals = sketches.selectExpr(
        "*", "explode(array(exchange, '(all)')) AS exchange_code"
    ).selectExpr("*", "explode(array(lpad(year, 4, '0'), '(all)')) AS period")
    return aggregate(
        with_totals,
        ["exchange_code", "period"],
        "sum(n_bars) AS n_bars",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS n_assets",
    )
