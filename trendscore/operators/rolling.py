"""Rolling and cumulative window measures for use with ``Histories.add``.

Windows are row-based, not time-based. A window includes the current row unless ``prior`` is set. Full
windows are required: the result is null if there are fewer than ``n`` rows or any value in the window is null.

Spark recomputes a sliding frame for every row, so a plain frame costs O(n) per row. These measures
build long windows from cumulative sums and partial aggregates over short spans instead.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    sqrt,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, IntegralType

from trendscore.functions.arithmetic import (
    above_mean,
    sum_columns,
    column,
    relative_deviation,
)
from trendscore.operators.histories import POSITION, Histories, WindowLayout, Measure

# Number of spans merged in each pass of the rolling min/max.
_SPANS_PER_PASS = 4
# Total decay factor across one block of an exponentially weighted sum.
_MIN_BLOCK_DECAY = 1e-100


def lagged(value: Column | str, offset: int = 1) -> Measure:
    """Return the value lagged by ``offset`` rows. A negative offset acts as a lead."""
    return Measure(
        lambda layout: F.lag(value, offset).over(layout.window),
        max(offset, 0),
        max(-offset, 0),
    )


def change(value: str) -> Measure:
    """Compute the difference from the previous row."""
    return lagged(value).then(lambda previous: col(value) - previous)


def pct_change(value: str) -> Measure:
    """Compute the fractional change from the previous row, forward-filling nulls first."""
    return Measure(
        lambda layout: relative_deviation(
            "_tmp_known", F.lag("_tmp_known").over(layout.window)
        ),
        lookback=1,
        prepare=lambda histories: histories.accumulate(latest={"_tmp_known": value}),
    )


def running_sum(value: Column | str) -> Measure:
    """Compute the cumulative sum. A null value yields null for that row without resetting the sum."""
    return Measure(
        lambda _: when(column(value).isNotNull(), col("_tmp_sum")),
        prepare=lambda histories: histories.accumulate(sums={"_tmp_sum": value}),
    )


def totals(value: str, window_sizes: Sequence[int], *, prior: bool = False) -> Measure:
    """Return an array of rolling sums, one for each of ``window_sizes``.

    Decimal and integer columns use the difference of two cumulative sums, which is exact and costs the same
    for any window size. Doubles would accumulate rounding error that way, so they are summed in spans.
    """
    lookback = max(_lookback_rows(n, prior) for n in window_sizes)
    span = _choose_span_size(math.gcd(*window_sizes))

    def with_partial_sums(layout: WindowLayout) -> WindowLayout:
        cumulative_frame = layout.before if prior else layout.so_far
        frame = (
            cumulative_frame
            if _is_exact_numeric(layout, value)
            else _rolling_window(layout, span, prior)
        )
        return layout.add(
            _tmp_sum=F.sum(value).over(frame),
            _tmp_count=_running_count(value, layout, prior),
        )

    def compute_window_sums(layout: WindowLayout) -> Column:
        if _is_exact_numeric(layout, value):
            sums = [
                _rolling_sum_from_cumulative("_tmp_sum", layout, n)
                for n in window_sizes
            ]
        else:
            sums = [
                sum_columns(_lag_columns("_tmp_sum", layout, range(0, n, span)))
                for n in window_sizes
            ]
        return array(
            *[
                when(_is_window_full(layout, n), window_sum)
                for n, window_sum in zip(window_sizes, sums)
            ]
        )

    return Measure(
        compute_window_sums,
        lookback,
        prepare=lambda histories: histories.slide(with_partial_sums),
    )


def total(value: str, n: int, *, prior: bool = False) -> Measure:
    """Compute the rolling sum over ``n`` rows."""
    return totals(value, [n], prior=prior).then(lambda sums: sums[0])


def mean(value: str, n: int, *, prior: bool = False) -> Measure:
    """Compute the rolling mean over ``n`` rows as a double."""
    return total(value, n, prior=prior).then(
        lambda window_sum: window_sum.cast("double") / n
    )


def above_prior_mean(value: str, n: int) -> Measure:
    """Check whether the value is strictly above the mean of the preceding ``n`` rows."""
    return total(value, n, prior=True).then(
        lambda window_sum: above_mean(value, window_sum, n)
    )


def covariances(n: int, *, prior: bool = False, **pairs: tuple[str, str]) -> Measure:
    """Return a struct with the population covariance of each named pair of double columns over ``n`` rows.

    Spans are pooled as in Chan, Golub and LeVeque (1979): within-span covariance plus the covariance of the
    span means. Unlike sums of squares, this avoids catastrophic cancellation and is exactly 0 for constant values.
    """
    span = _choose_span_size(n)
    values = list(dict.fromkeys(value for pair in pairs.values() for value in pair))
    offsets = range(0, n, span)
    delta_cols = {
        value: [f"_tmp_shift_{value}_{offset}" for offset in offsets]
        for value in values
    }

    def with_span_stats(layout: WindowLayout) -> WindowLayout:
        frame = _rolling_window(layout, span, prior)
        means = {f"_tmp_mean_{value}": avg(value).over(frame) for value in values}
        span_covs = {
            f"_tmp_within_{label}": covar_pop(*pair).over(frame)
            for label, pair in pairs.items()
        }
        layout = layout.add(
            **means,
            **span_covs,
            _tmp_count=_running_count(sum_columns(map(col, values)), layout, prior),
        )
        stats = {
            name: sum_columns(_lag_columns(name, layout, offsets)) for name in span_covs
        }
        for value, name in zip(values, means):
            stats |= zip(
                delta_cols[value],
                [
                    span_mean - col(name)
                    for span_mean in _lag_columns(name, layout, offsets)
                ],
            )
        return layout.add(**stats, _tmp_full=_is_window_full(layout, n))

    def pool_covariance(label: str, a: str, b: str) -> Column:
        products = " + ".join(
            f"`{x}` * `{y}`" for x, y in zip(delta_cols[a], delta_cols[b])
        )
        sum_a, sum_b = (
            " + ".join(f"`{delta}`" for delta in delta_cols[value]) for value in (a, b)
        )
        between_term = f"{products} - ({sum_a}) * ({sum_b}) / {len(offsets)}"
        return expr(
            f"if(_tmp_full, (_tmp_within_{label} + ({between_term})) / {len(offsets)}, NULL)"
        ).alias(label)

    result = struct(*[pool_covariance(label, *pair) for label, pair in pairs.items()])
    return Measure(
        lambda _: result,
        prepare=lambda histories: histories.slide(
            with_span_stats, _lookback_rows(n, prior)
        ),
    )


def std(value: str, n: int, *, prior: bool = False) -> Measure:
    """Compute the rolling sample standard deviation over ``n`` rows; exactly 0 for constant values."""
    if n < 2:
        raise ValueError(f"a sample deviation needs at least two rows, got {n}")
    pop_var = covariances(n, prior=prior, variance=("_tmp_double", "_tmp_double"))
    return pop_var.given(_tmp_double=col(value).cast("double")).then(
        lambda x: sqrt(x["variance"] * n / (n - 1))
    )


def extremes(value: str, n: int, *, prior: bool = False) -> Measure:
    """Return a struct with the rolling maximum (``high``) and minimum (``low``) over ``n`` rows.

    Each pass merges a few adjacent spans into a longer one, so 250 rows take four passes and a dozen
    comparisons per row.
    """
    reducers = {"_tmp_high": greatest, "_tmp_low": least}

    def with_min_max(layout: WindowLayout) -> WindowLayout:
        first_pass, *later_passes = _span_offsets_per_pass(n, prior)
        lags = {
            f"_tmp_row_{index}": lag
            for index, lag in enumerate(_lag_columns(value, layout, first_pass))
        }
        layout = layout.add(**lags, _tmp_count=_running_count(value, layout, prior))
        layout = layout.add(**{name: func(*lags) for name, func in reducers.items()})
        for offsets in later_passes:
            layout = layout.add(
                **{
                    name: func(*_lag_columns(name, layout, offsets))
                    for name, func in reducers.items()
                }
            )
        return layout.add(_tmp_full=_is_window_full(layout, n))

    result = struct(
        *[
            when(col("_tmp_full"), col(f"_tmp_{name}")).alias(name)
            for name in ("high", "low")
        ]
    )
    return Measure(
        lambda _: result,
        prepare=lambda histories: histories.slide(
            with_min_max, _lookback_rows(n, prior)
        ),
    )


def ewm_ratio(
    numerator: Column, weight: Column, decay: float, min_weighted_rows: int = 1
) -> Measure:
    """Compute ``sum(numerator * decay^age) / sum(weight * decay^age)`` over the full history, with age in rows.

    Weights must be non-negative, and a row without weight must not contribute to the numerator. The ratio is null
    until ``min_weighted_rows`` rows have positive weight, and is carried forward over any number of rows without.

    Scaling rows by ``decay^-position`` turns both sums into plain cumulative sums. That would overflow
    on a long history, so the scale resets in each block, and each block carries over the sums of the last
    block with positive weight. Older contributions are below double precision by comparison.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    block_rows = math.ceil(math.log(_MIN_BLOCK_DECAY) / math.log(decay))
    offset = f"({POSITION} - 1) % {block_rows}"
    scale = expr(f"pow({decay!r}D, -({offset}))")
    block_totals = f"if({offset} = {block_rows - 1} AND _tmp_weights > 0, struct(_tmp_block, _tmp_parts, _tmp_weights), NULL)"
    carry_decay = f"pow({decay!r}D, nullif(_tmp_block - _tmp_closed._tmp_block, 0) * {block_rows})"
    ratio = expr(
        f"""CASE WHEN coalesce(_tmp_weighted_rows, 0) < {min_weighted_rows} THEN NULL
            WHEN _tmp_weights > 0 THEN (_tmp_parts + coalesce(_tmp_closed._tmp_parts * {carry_decay}, 0))
                / (_tmp_weights + coalesce(_tmp_closed._tmp_weights * {carry_decay}, 0))
            ELSE _tmp_closed._tmp_parts / _tmp_closed._tmp_weights END"""
    )

    def with_block_sums(layout: WindowLayout) -> WindowLayout:
        layout = layout.add(
            _tmp_block=expr(f"({POSITION} - 1) div {block_rows}")
        ).sorted_by("_tmp_block", POSITION)
        block_frame = WindowLayout(
            layout.rows, (*layout.groups, "_tmp_block"), (POSITION,)
        ).so_far
        numerator_sum, weight_sum = (
            F.sum(value * scale).over(block_frame) for value in (numerator, weight)
        )
        return layout.add(_tmp_parts=numerator_sum, _tmp_weights=weight_sum)

    def with_last_completed_block(histories: Histories) -> Histories:
        accumulated = histories.slide(with_block_sums, block_rows - 1).accumulate(
            sums={"_tmp_weighted_rows": (weight > 0).cast("int")},
            latest={"_tmp_closed": expr(block_totals)},
        )
        return accumulated.slide(lambda layout: layout.sorted_by(POSITION))

    return Measure(lambda _: ratio, prepare=with_last_completed_block)


def ewm_mean(
    value: Column | str, period: int, *, min_observations: int | None = None
) -> Measure:
    """Compute the exponentially weighted mean, with weight ``(1 - 1 / period)^i`` at lag ``i``.

    Null rows still count toward the decay of earlier values. The result is null until there are
    ``min_observations`` non-null values, which defaults to ``period``.
    """
    is_observed = column(value).isNotNull().cast("int")
    min_count = period if min_observations is None else min_observations
    return ewm_ratio(column(value), is_observed, 1 - 1 / period, min_count)


def run_lengths(**states: Column | str) -> Measure:
    """Return a struct with each state's current run length (consecutive equal values, compared null-safely)."""
    position = col(POSITION).cast("bigint")
    current = struct(*[column(state).alias(label) for label, state in states.items()])
    run_starts = {
        f"_tmp_start_{label}": when(
            (position == 1) | ~current[label].eqNullSafe(col("_tmp_before")[label]),
            position,
        )
        for label in states
    }
    lengths = struct(
        *[
            (position - col(start) + 1).alias(label)
            for label, start in zip(states, run_starts)
        ]
    )
    runs = Measure(
        lambda _: lengths,
        prepare=lambda histories: histories.accumulate(latest=run_starts),
    )
    return runs.given(_tmp_before=lagged(current))


def rank_with_ties(*rank_cols: Column | str) -> Measure:
    """Rank rows like SQL ``RANK``: consecutive rows with equal ``rank_cols`` share a rank."""
    return run_lengths(tie=struct(*rank_cols)).then(
        lambda run: col(POSITION) - run["tie"] + 1
    )


def _rolling_window(layout: WindowLayout, n: int, prior: bool) -> WindowSpec:
    return layout.window.rowsBetween(-_lookback_rows(n, prior), -1 if prior else 0)


def _lag_columns(
    name: str, layout: WindowLayout, offsets: Iterable[int]
) -> list[Column]:
    value = col(name)
    return [
        F.lag(value, offset).over(layout.window) if offset else value
        for offset in offsets
    ]


def _running_count(value: Column | str, layout: WindowLayout, prior: bool) -> Column:
    return count(value).over(layout.before if prior else layout.so_far)


def _rolling_sum_from_cumulative(
    cumulative_col: str, layout: WindowLayout, n: int
) -> Column:
    return col(cumulative_col) - zeroifnull(
        F.lag(cumulative_col, n).over(layout.window)
    )


def _is_window_full(layout: WindowLayout, n: int) -> Column:
    return _rolling_sum_from_cumulative("_tmp_count", layout, n) == n


def _choose_span_size(n: int) -> int:
    """Return the smallest divisor of ``n`` that is at least ``sqrt(n)``."""
    return next((span for span in range(1, n) if n % span == 0 and span * span >= n), n)


def _is_exact_numeric(layout: WindowLayout, value: str) -> bool:
    return isinstance(layout.rows.schema[value].dataType, (DecimalType, IntegralType))


def _lookback_rows(n: int, prior: bool) -> int:
    if n < 1:
        raise ValueError(f"a window needs at least one row, got {n}")
    return n if prior else n - 1


def _span_offsets_per_pass(n: int, prior: bool) -> list[list[int]]:
    """Return, for each pass, the lag offsets at which the previous pass's spans end. Spans may overlap."""
    passes, span = [], 1
    while span < n or not passes:
        next_span = min(n, span * _SPANS_PER_PASS)
        passes.append([0, *range(span, next_span - span, span), next_span - span])
        span = next_span
    passes[0] = [offset + prior for offset in passes[0]]
    return passes
