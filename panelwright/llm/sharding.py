"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

Each record hashes to one of thousands of slots, and a small map assigns each slot to a shard. Rebalancing updates
that map, so only records in reassigned slots move. Records are processed entirely with built-in SQL functions.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.files import HadoopDirectory
from panelwright.functions.frames import aggregate
from panelwright.functions.ranking import with_group_rank
from panelwright.session import checkpoint_reliably

VIRTUAL_SLOTS = 4096
# Record size is the UTF-8 byte length of the text plus one separator byte.
SIZE_BYTES_SQL = "bigint(coalesce(octet_length(text), 0)) + 1"

_TEXT_HASH = "xxhash64(coalesce(text, ''))"
# Salt a text only if its duplicates exceed the first fraction of a shard and salting cuts excess bytes by the second.
_HOT_KEY_MIN_SHARE = 0.1
_MIN_SKEW_REDUCTION = 0.05


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    Records are assigned to slots by text hash, so identical texts share a shard. A hash is listed in ``scattered``
    only if it is a hot key whose duplicates skew the shard sizes. Its records are then salted with the document id to
    spread them across all slots, while other texts in the same slot are unaffected.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots that were assigned to a different shard in ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of_slot)
            if shard != previous.shard_of_slot[slot]
        ]


class SlotMapHistory:
    """Immutable slot map versions, stored as JSON files in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = HadoopDirectory(spark, folder)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version, defaulting to the latest, or return None if there is no latest version."""
        version = version or self._folder.latest(_slot_map_filename)
        return (
            SlotMap(**json.loads(self._folder.read_text(_slot_map_filename(version))))
            if version
            else None
        )

    def rebalance(
        self,
        documents: DataFrame,
        num_shards: int,
        slots: int = VIRTUAL_SLOTS,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Rebalance the latest map into ``num_shards`` shards of similar byte size and save it as the next version.

        Slots move off a shard only if it exceeds the target size by more than ``tolerance``. The number of ``slots``
        is fixed by the first version. Hot keys are recomputed on every run: for each shard that remains overloaded,
        the text with the most total bytes is salted if it exceeds a tenth of the target size and salting reduces
        skew. Only one row per slot is collected to the driver.
        """
        latest_map = self.load() or SlotMap(0, 0, [-1] * slots, [])
        slots = len(latest_map.shard_of_slot)
        if not 1 <= num_shards <= slots:
            raise ValueError(f"The number of shards must be between 1 and {slots}.")

        def build_candidate(
            salted_hashes: list[int], slot_sizes: Counter[int]
        ) -> tuple[SlotMap, Counter[int]]:
            slot_map = SlotMap(
                latest_map.version + 1,
                num_shards,
                _rebalance_slots(latest_map, slot_sizes, num_shards, tolerance),
                salted_hashes,
            )
            return slot_map, _compute_excess_bytes(slot_map, slot_sizes, tolerance)

        unsalted_sizes = _collect_slot_sizes(documents, slots, [])
        best_map, excess = build_candidate([], unsalted_sizes)
        while excess and (
            hot_hashes := _find_hot_text_hashes(
                documents,
                best_map,
                excess,
                _HOT_KEY_MIN_SHARE * unsalted_sizes.total() / num_shards,
            )
        ):
            salted_hashes = sorted([*best_map.scattered, *hot_hashes])
            candidate_map, candidate_excess = build_candidate(
                salted_hashes, _collect_slot_sizes(documents, slots, salted_hashes)
            )
            if candidate_excess.total() > (1 - _MIN_SKEW_REDUCTION) * excess.total():
                break
            best_map, excess = candidate_map, candidate_excess
        self._folder.publish_text(
            _slot_map_filename(best_map.version), json.dumps(asdict(best_map))
        )
        return best_map


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns, without a shuffle.

    Rows with a null text or id are assigned like any other, and duplicate rows go to the same shard.
    """
    with_slot_df = documents.withColumn(
        "virtual_slot",
        F.expr(_slot_expr(len(slot_map.shard_of_slot), slot_map.scattered)),
    )
    shard_lookup = F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    return with_slot_df.withColumn("shard", F.get(shard_lookup, F.col("virtual_slot")))


def build_shard_index(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Build an index of each row's id, ``size``, ``text_crc32``, slot, shard and ``position`` within the shard.

    Positions are zero-based and ordered by id (nulls last), checksum and size. Duplicates get consecutive positions.
    """
    index_df = assign_shards(documents, slot_map).selectExpr(
        "doc_id",
        f"{SIZE_BYTES_SQL} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "virtual_slot",
        "shard",
    )
    ranked_df = with_group_rank(
        checkpoint_reliably(index_df),
        ["shard"],
        [F.asc_nulls_last("doc_id"), "text_crc32", "size"],
    )
    return ranked_df.selectExpr(*index_df.columns, "rank - 1 AS position")


def write_shards(documents: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are written by multiple tasks."""
    sharded_df = assign_shards(documents, slot_map)
    sharded_df.repartitionByRange("shard", "virtual_slot", "doc_id").write.partitionBy(
        "shard"
    ).parquet(folder)


def _slot_map_filename(version: int) -> str:
    return f"slot-map-{version:06d}.json"


def _slot_expr(slots: int, salted_hashes: Sequence[int]) -> str:
    salted_key = "xxhash64(coalesce(text, ''), bigint(doc_id))"
    key = (
        f"IF({_TEXT_HASH} IN ({_format_long_literals(salted_hashes)}), {salted_key}, {_TEXT_HASH})"
        if salted_hashes
        else _TEXT_HASH
    )
    return f"int(pmod({key}, {slots}))"


def _format_long_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def _collect_slot_sizes(
    documents: DataFrame, slots: int, salted_hashes: Sequence[int]
) -> Counter[int]:
    return Counter(
        dict(
            aggregate(
                documents, [_slot_expr(slots, salted_hashes)], f"sum({SIZE_BYTES_SQL})"
            ).collect()
        )
    )


def _compute_excess_bytes(
    slot_map: SlotMap, slot_sizes: Counter[int], tolerance: float
) -> Counter[int]:
    """Return the number of bytes by which each overloaded shard exceeds the target size plus tolerance."""
    excess = Counter(
        dict.fromkeys(
            range(slot_map.shards),
            -slot_sizes.total() / slot_map.shards * (1 + tolerance),
        )
    )
    for slot, size in slot_sizes.items():
        excess[slot_map.shard_of_slot[slot]] += size
    return +excess


def _find_hot_text_hashes(
    documents: DataFrame, slot_map: SlotMap, shard_ids: Iterable[int], min_bytes: float
) -> list[int]:
    """Return each given shard's largest unsalted text hash by total bytes, among texts shared by multiple ids."""
    shard_docs_df = assign_shards(documents.select("doc_id", "text"), slot_map).filter(
        f"shard IN ({_format_long_literals(shard_ids)})"
    )
    text_stats_df = aggregate(
        shard_docs_df,
        ["shard", f"{_TEXT_HASH} AS hash"],
        f"sum({SIZE_BYTES_SQL}) AS bytes",
        "min(doc_id) < max(doc_id) AS is_shared",
    )
    candidates_df = text_stats_df.filter(f"is_shared AND bytes > {min_bytes}D").filter(
        ~F.col("hash").isin(slot_map.scattered)
    )
    return [
        hot_hash
        for _, hot_hash in aggregate(
            candidates_df, ["shard"], "max(struct(bytes, hash)).hash"
        ).collect()
    ]


def _rebalance_slots(
    previous: SlotMap, slot_sizes: Counter[int], num_shards: int, tolerance: float
) -> list[int]:
    """Reassign slots from removed and overloaded shards to the least-loaded shard, largest slot first."""
    slots = range(len(previous.shard_of_slot))
    assignments = {
        slot: shard
        for slot, shard in enumerate(previous.shard_of_slot)
        if 0 <= shard < num_shards
    }
    shard_sizes = Counter()
    for slot, shard in assignments.items():
        shard_sizes[shard] += slot_sizes[slot]
    target_size = slot_sizes.total() / num_shards
    overloaded = {
        shard
        for shard in shard_sizes
        if shard_sizes[shard] > target_size * (1 + tolerance)
    }
    largest_first = sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot))
    for slot in largest_first:
        if (
            assignments.get(slot) in overloaded
            and shard_sizes[assignments[slot]] - slot_sizes[slot] >= target_size
        ):
            shard_sizes[assignments.pop(slot)] -= slot_sizes[slot]
    assignments |= _assign_to_lightest_shards(
        {slot: slot_sizes[slot] for slot in largest_first if slot not in assignments},
        shard_sizes,
        num_shards,
    )
    # Balance empty slots by slot count so that future records are also distributed evenly.
    assignments |= _assign_to_lightest_shards(
        {slot: 1 for slot in slots if slot not in assignments},
        Counter(assignments.values()),
        num_shards,
    )
    return [assignments[slot] for slot in slots]


def _assign_to_lightest_shards(
    slot_weights: dict[int, int], shard_loads: Counter[int], num_shards: int
) -> dict[int, int]:
    load_heap = [(shard_loads[shard], shard) for shard in range(num_shards)]
    heapify(load_heap)
    assignments = {}
    for slot, weight in slot_weights.items():
        load, assignments[slot] = load_heap[0]
        heapreplace(load_heap, (load + weight, assignments[slot]))
    return assignments
