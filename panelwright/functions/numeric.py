"""SQL expressions over doubles that represent missing values as null, never NaN."""

from __future__ import annotations

MIN_CORRELATION_PAIRS = 3
# Denominators grow at least as fast as the Fibonacci numbers, so this many terms cover double precision.
_FRACTION_TERMS = 40


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def is_positive(value: str) -> str:
    """Check whether ``value`` is finite and greater than 0."""
    return f"({value} > 0 AND {value} < double('inf'))"


def compound_returns(first_return: str, second_return: str) -> str:
    """Compound the returns of two consecutive periods."""
    return f"((1 + {first_return}) * (1 + {second_return}) - 1)"


def median_of_sorted(sorted_array: str, size: str) -> str:
    """Return the median of the first ``size`` elements of a sorted array, or null if there are none."""
    return f"(get({sorted_array}, int(({size} - 1) div 2)) + get({sorted_array}, int({size} div 2))) / 2"


def correlation(x: str, y: str, over: str = "") -> str:
    """Return the Pearson correlation of non-null pairs, or null if there are too few or either series is constant.

    The built-in ``corr`` raises on a constant series, which stale prices produce. Pass ``over`` to use
    this as a window function.
    """
    operands = (f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})")
    both_vary = " AND ".join(
        f"min({operand}) {over} < max({operand}) {over}" for operand in operands
    )
    stddev_product = " * ".join(f"stddev_pop({operand}) {over}" for operand in operands)
    return f"""
        CASE WHEN count({operands[0]}) {over} >= {MIN_CORRELATION_PAIRS} AND {both_vary}
        THEN try_divide(covar_pop({x}, {y}) {over}, {stddev_product}) END"""


def weighted_mean(value: str, weight: str, condition: str = "true") -> str:
    """Return the weighted mean over rows matching ``condition``, or null if there are none."""
    return f"try_divide(sum(IF({condition}, {value} * {weight}, NULL)), sum(IF({condition}, {weight}, NULL)))"


def simplest_fraction(low: str, high: str) -> str:
    """Find the fraction with the smallest ``numerator`` and ``denominator`` between two positive numbers.

    Both bounds are expanded into continued fractions together. The first integer between them is the final term.
    """
    initial_state = f"""struct({low} AS low, {high} AS high, 1L AS numerator, 0L AS denominator, 0L AS last_numerator,
        1L AS last_denominator, false AS is_done)"""
    is_last_term = "ceil(state.low) <= state.high"
    term = f"IF({is_last_term}, ceil(state.low), floor(state.low))"
    next_state = f"""struct(
        try_divide(1, state.high - floor(state.low)) AS low, try_divide(1, state.low - floor(state.low)) AS high,
        {term} * state.numerator + state.last_numerator AS numerator,
        {term} * state.denominator + state.last_denominator AS denominator,
        state.numerator AS last_numerator, state.denominator AS last_denominator, {is_last_term} AS is_done)"""
    return f"""reduce(sequence(1, {_FRACTION_TERMS}), {initial_state}, (state, n) -> IF(state.is_done, state, {next_state}),
        state -> struct(state.numerator, state.denominator))"""
