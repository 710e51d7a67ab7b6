"""Data lineage from results to immutable inputs: digests, vintages, revisions and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate
from panelwright.functions.keyed import KeyedBatch, deduplicate_by_key
from panelwright.sources.json_text import BODY_DOCUMENT, BODY_ELEMENTS
from panelwright.sources.market_data import HISTORY_TYPES
from panelwright.sources.records import filter_by_data_type

_HASH_INPUT_SQL = ", ".join(
    f"{name}, {name} IS NULL" for name in tables.CLEAN_PRICES.columns
)
# Order-independent aggregates of cleaned bars: row count, date range, and the XOR of each of two independent
# 64-bit row hashes. Spark's hash skips nulls, so a null indicator for each column is hashed as well.
BAR_DIGESTS = (
    "count(*) AS n_rows",
    "min(date) AS first_date",
    "max(date) AS last_date",
    *(
        f"bit_xor(xxhash64({seed}, {_HASH_INPUT_SQL})) AS digest_{seed}"
        for seed in (1, 2)
    ),
)
# Aggregates that roll up BAR_DIGESTS to a coarser grain.
MERGED_DIGESTS = (
    "sum(n_rows) AS n_rows",
    "min(first_date) AS first_date",
    "max(last_date) AS last_date",
    *(f"bit_xor(digest_{seed}) AS digest_{seed}" for seed in (1, 2)),
)


def build_payload_manifest(payloads: DataFrame) -> DataFrame:
    """Return the digest, size and record count of every response, including failed responses."""
    metadata_cols = ("arrival", "data_type", "source_key", "fetched_at", "vintage_id")
    contents = payloads.selectExpr(
        *metadata_cols, "coalesce(binary(body), archive) AS content", "body"
    )
    return contents.selectExpr(
        *metadata_cols,
        "sha2(content, 256) AS response_sha256",
        "bigint(length(content)) AS n_bytes",
        f"bigint(IF({BODY_DOCUMENT} IS NULL, array_size({BODY_ELEMENTS}), 1)) AS n_rows",
    )


def build_vintage_snapshot(payloads: DataFrame) -> DataFrame:
    """Return the latest valid response for each instrument and feed as of every download vintage."""
    feed_keys = ["data_type", "source_key"]
    is_valid = f"IF(data_type = 'fundamentals', {BODY_DOCUMENT} IS NOT NULL, {BODY_ELEMENTS} IS NOT NULL)"
    valid_payloads = filter_by_data_type(
        payloads, *HISTORY_TYPES, "fundamentals"
    ).filter(is_valid)
    latest_per_vintage = aggregate(
        valid_payloads.selectExpr(
            *feed_keys,
            "vintage_id",
            "struct(arrival, vintage_id, sha2(body, 256) AS response_sha256) AS response",
        ),
        [*feed_keys, "vintage_id AS since"],
        "max(response) AS latest",
    )
    feed_window = "OVER (PARTITION BY data_type, source_key ORDER BY since)"
    intervals = latest_per_vintage.selectExpr(
        "*",
        f"max(latest) {feed_window} AS pinned",
        f"lead(since) {feed_window} AS until",
    )
    intervals = intervals.selectExpr(
        "*", f"lag(pinned.response_sha256) {feed_window} AS digest_before"
    )
    vintage_ids = payloads.selectExpr("collect_set(vintage_id)").scalar()
    vintages_in_interval = "filter(campaigns, campaign -> campaign >= since AND (until IS NULL OR campaign < until))"
    snapshots = intervals.withColumn("campaigns", vintage_ids).selectExpr(
        "*", f"explode({vintages_in_interval}) AS as_of_vintage"
    )
    return snapshots.selectExpr(
        "as_of_vintage",
        *feed_keys,
        "pinned.*",
        "(as_of_vintage = since AND pinned.response_sha256 <> digest_before) IS TRUE AS is_revised",
    )


def find_vendor_revisions(prices: DataFrame, staged: DataFrame) -> DataFrame:
    """Find stored values that differ from the latest download of the same bar. A merge would ignore these changes."""
    fields = (*tables.PRICE_FIELDS, "volume")
    latest = deduplicate_by_key(staged, tables.BAR_KEY, ["-arrival"])
    staged_batch = KeyedBatch(
        latest.selectExpr(
            *tables.BAR_KEY, "arrival", f"struct({', '.join(fields)}) AS sent"
        ),
        tables.BAR_KEY,
    )
    stack_args = ", ".join(
        f"'{name}', double({name}), double(sent.{name}), {name} <=> sent.{name}"
        for name in fields
    )
    comparison = (
        staged_batch.narrow(prices)
        .join(staged_batch.rows, list(tables.BAR_KEY))
        .selectExpr(
            *tables.BAR_KEY,
            f"stack({len(fields)}, {stack_args}) AS (field, stored_value, staged_value, agrees)",
            "arrival",
        )
    )
    return comparison.filter("NOT agrees").drop("agrees")


def apply_price_revisions(prices: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the stored bars with the latest download of each bar upserted, without writing to the table."""
    bar_cols = (*tables.BAR_KEY, *tables.PRICE_FIELDS, "volume")
    latest = KeyedBatch(
        deduplicate_by_key(staged, tables.BAR_KEY, ["-arrival"]).select(*bar_cols),
        tables.BAR_KEY,
    )
    return latest.without(prices.select(*bar_cols)).unionByName(latest.rows)


def compute_fingerprints(cleaned_bars: DataFrame) -> DataFrame:
    """Compute a digest of each exchange's cleaned bars, independent of row order and file layout."""
    return merge_instrument_digests(
        aggregate(cleaned_bars, ["asset_id", "exchange_code"], *BAR_DIGESTS)
    )


def merge_instrument_digests(instrument_digests: DataFrame) -> DataFrame:
    """Merge per-instrument :data:`BAR_DIGESTS` into exchange fingerprints (see :func:`compute_fingerprints`)."""
    hex_exprs = (
        f"lpad(hex({column}), 16, '0')" for column in ("n_rows", "digest_1", "digest_2")
    )
    merged = aggregate(
        instrument_digests, ["exchange_code"], "count(*) AS n_assets", *MERGED_DIGESTS
    )
    fingerprints = merged.selectExpr(
        "*", f"lower(concat({', '.join(hex_exprs)})) AS fingerprint"
    )
    return fingerprints.selectExpr(*tables.FINGERPRINTS.columns)


def compute_build_digests(manifest: DataFrame, cleaned_bars: DataFrame) -> DataFrame:
    """Return the ``(subject, digest)`` rows that identify a build: one for all responses and one per exchange."""
    digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(arrival, data_type, source_key, response_sha256))))"
    output_digests = compute_fingerprints(cleaned_bars).selectExpr(
        "concat('cleaned/', exchange_code) AS subject", "fingerprint AS digest"
    )
    return manifest.selectExpr(
        "'responses' AS subject", f"{digest_expr} AS digest"
    ).unionByName(output_digests)
