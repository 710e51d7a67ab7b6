"""Freshness checks that compare a stored derived table against its current inputs and settings."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from hashlib import sha256

from panelwright.settings import Settings
from panelwright.store import ALL_EXCHANGES, Store
from panelwright.tables import Table


def compute_input_digests(
    store: Store,
    table: Table,
    settings: Settings,
    exchanges: Collection[str] | None = None,
) -> dict[str, str]:
    """Return a digest per exchange of the settings the table depends on and its inputs' latest change markers."""
    input_changes = [store.version(source).changes for source in table.inputs]
    setting_values = [getattr(settings, name) for name in table.settings]

    def compute_digest(markers: list) -> str:
        return sha256(repr((setting_values, markers)).encode()).hexdigest()[:24]

    if not table.by_exchange:
        return {
            ALL_EXCHANGES: compute_digest(
                [sorted(markers.items()) for markers in input_changes]
            )
        }
    codes = {ALL_EXCHANGES}.union(*input_changes) if exchanges is None else exchanges
    return {
        code: compute_digest(
            [markers.get(code, markers.get(ALL_EXCHANGES)) for markers in input_changes]
        )
        for code in codes
    }


def find_stale_exchanges(
    store: Store,
    table: Table,
    settings: Settings = Settings(),
    exchanges: Sequence[str] | None = None,
) -> Sequence[str] | None:
    """Return the ``exchanges`` for which the table needs a rebuild. None means all, as argument or result."""
    stored_digests = store.version(table).built_from
    if not any(stored_digests.values()):
        return exchanges
    current_digests = compute_input_digests(store, table, settings, exchanges)
    if exchanges is None:
        current_digests = (
            dict.fromkeys(stored_digests, current_digests[ALL_EXCHANGES])
            | current_digests
        )
    stale = sorted(
        code
        for code, digest in current_digests.items()
        if stored_digests.get(code, stored_digests.get(ALL_EXCHANGES)) != digest
    )
    return exchanges if ALL_EXCHANGES in stale else stale


def is_current(
    store: Store,
    table: Table,
    settings: Settings = Settings(),
    exchanges: Sequence[str] | None = None,
) -> bool:
    """Return whether the table is up to date with its inputs and ``settings`` for ``exchanges`` (all if None)."""
    stale = find_stale_exchanges(store, table, settings, exchanges)
    return stale is not None and not stale
