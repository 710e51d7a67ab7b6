"""Threshold and window settings. The defaults come from the literature and are not tuned on any data."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range accepted by a loader."""

    first: date
    last: date

    def covers(self, column: str) -> str:
        return f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"


SAMPLE_END = date(2025, 12, 31)
PRICE_RANGE = DateRange(date(1985, 1, 1), SAMPLE_END)
ACTION_RANGE = DateRange(date(1970, 1, 1), SAMPLE_END)


@dataclass(frozen=True)
class ScreenSettings:
    """Thresholds for flagging suspect prices and returns (Ince and Porter 2006)."""

    sentinel_price: float = 99_000.0
    extreme_return: float = 2.0
    reversal_jump: float = 3.0
    reversal_net: float = 0.5
    stale_run: int = 5
    thin_month_days: int = 10

    def __post_init__(self) -> None:
        if self.stale_run < 2:
            raise ValueError("A stale run needs at least two equal closes.")


@dataclass(frozen=True)
class BetaSettings:
    """Rolling beta parameters, following Frazzini and Pedersen (2014). Window sizes are in rows, not days."""

    vol_window: int = 252
    vol_min_obs: int = 120
    corr_window: int = 1260
    corr_min_obs: int = 750
    shrinkage_weight: float = 0.6
    beta_prior: float = 1.0

    def __post_init__(self) -> None:
        if not (
            2 <= self.vol_min_obs <= self.vol_window
            and 2 <= self.corr_min_obs <= self.corr_window
        ):
            raise ValueError(
                "A minimum count must be at least 2 and must fit its window."
            )


@dataclass(frozen=True)
class DelistingSettings:
    """Imputed delisting returns for failed firms without a final payout (Shumway 1997; Shumway and Warther 1999)."""

    exchange_return: float = -0.30
    dealer_return: float = -0.55
    dealer_venues: tuple[str, ...] = ("NASDAQ", "OTC")


@dataclass(frozen=True)
class PublicationLags:
    """Lags, in months, before a value is treated as publicly available."""

    quarterly: int = 3
    yearly: int = 6
    factors: int = 1


@dataclass(frozen=True)
class QualityGateSettings:
    """Data quality thresholds a build must meet before it is published."""

    min_completeness_pct: int = 90
    min_monthly_assets: int = 10
    vendor_correlation: float = 0.999
    vendor_tolerance: float = 0.01
    extract_tolerance: float = 0.001
    cross_rate_tolerance: float = 0.001
    factor_correlation: float = 0.95


@dataclass(frozen=True)
class SplitSettings:
    """Thresholds for detecting jumps in rebuilt vs. vendor returns, pairing offsetting jumps and matching ratios."""

    jump: float = 1.04
    pairing_days: int = 30
    pairing_tolerance: float = 0.01
    ratio_tolerance: float = 0.001
    largest_ratio: float = 10_000.0

    def __post_init__(self) -> None:
        if not 1e-12 <= self.ratio_tolerance < 1:
            raise ValueError(
                "The tolerance of a ratio must be at least 1e-12 and below 1."
            )


@dataclass(frozen=True)
class LinkSettings:
    """Match and confidence thresholds for linking successive listings by name. A similarity of 0.5 qualifies."""

    min_similarity: float = 0.499999999
    gap_days: int = 90
    best_name_confidence: float = 0.95
    trusted_confidence: float = 0.6

    def __post_init__(self) -> None:
        if (
            self.min_similarity < 0
            or self.gap_days < 1
            or not 0 < self.best_name_confidence < 1
        ):
            raise ValueError(
                "Links need a similarity of 0 or more, a gap of a day or more, and a confidence below 1."
            )


@dataclass(frozen=True)
class IdentityCase:
    """A known case of ticker_reuse, ticker_change, share_classes or cross_listing. ``name`` defaults to ``kind``."""

    kind: str
    instruments: tuple[str, ...]
    name: str | None = None


@dataclass(frozen=True)
class Anchors:
    """Known market events and identity cases used to validate a build's event dates and entity resolution."""

    split_asset: str
    split_date: date
    split_factor: float
    region: str = "US"
    crash_month: date = date(2020, 3, 1)
    crash_return: float = -0.1335
    crash_tolerance: float = 0.01
    identity_cases: tuple[IdentityCase, ...] = ()


@dataclass(frozen=True)
class Settings:
    """Top-level build configuration. ``as_of`` replaces the current date so that results are reproducible.

    If ``route_rates`` is enabled, currencies without a direct USD quote are converted via intermediate currencies.
    """

    as_of: date = SAMPLE_END
    route_rates: bool = False
    screens: ScreenSettings = ScreenSettings()
    betas: BetaSettings = BetaSettings()
    delisting: DelistingSettings = DelistingSettings()
    lags: PublicationLags = PublicationLags()
    gates: QualityGateSettings = QualityGateSettings()
    splits: SplitSettings = SplitSettings()
    links: LinkSettings = LinkSettings()


def load_settings(path: str) -> Settings:
    """Apply TOML overrides to the defaults, one table per settings group (e.g. ``[betas]``, ``vol_window = 126``)."""
    with open(path, "rb") as file:
        overrides = tomllib.load(file)
    defaults = Settings()
    groups = {
        name: replace(getattr(defaults, name), **v)
        for name, v in overrides.items()
        if isinstance(v, dict)
    }
    return replace(defaults, **(overrides | groups))
