"""The 0-100 health score.

Five components each compare a date with recent history. Two come from the summary total:
momentum and relative volatility. Three come from the detail rows: the uptrend ratio, breadth and
activity. Each is normalized to points by its rolling percentile rank, and the score is the mean of the
non-null points. Higher volatility raises the score. RSI is reported alongside the score but does not affect it.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from trendscore.functions.arithmetic import round_percent, row_mean
from trendscore.operators import indicators, percentiles, rolling, tallies
from trendscore.operators.histories import Histories
from trendscore.operators.panels import PanelSpec, SeriesSpec
from trendscore.operators.skew import find_hot_keys

COMPONENTS = ("momentum", "volatility", "uptrend", "breadth", "activity")
POINT_COLUMNS = tuple(f"{component}_points" for component in COMPONENTS)
SCORE_COLUMN = "health_score"
# Midpoint of the 0-100 scale, representing a neutral component.
NEUTRAL_POINTS = 50.0


@dataclass(frozen=True)
class ScoreWindows:
    """Window sizes for the health score, in rows."""

    trend: int = indicators.TREND_ROWS
    volatility: int = indicators.VOLATILITY_ROWS
    smoothing: int = indicators.SMOOTHING_ROWS
    activity: int = indicators.ACTIVITY_ROWS
    breadth: int = indicators.BREADTH_ROWS
    baseline: int = indicators.BASELINE_ROWS
    rsi: int = indicators.RSI_PERIOD
    rank: int = indicators.RANK_ROWS

    @property
    def rows_for_all_components(self) -> int:
        """Minimum number of rows a gap-free series needs for all five components to have points."""
        max_warmup = max(
            self.trend,
            self.volatility + self.smoothing,
            self.activity,
            self.breadth + 1,
            self.baseline + 1,
        )
        return max_warmup + self.rank - 1


DEFAULT_WINDOWS = ScoreWindows()


def health_score(
    details: DataFrame,
    panel: PanelSpec,
    summary: DataFrame,
    series: SeriesSpec,
    windows: ScoreWindows = DEFAULT_WINDOWS,
    *,
    with_rsi: bool = False,
) -> DataFrame:
    """Add the raw ``COMPONENTS``, their ``POINT_COLUMNS`` and ``health_score`` to each summary row.

    ``details`` holds the valid rows for all dates; rows that predate the summary warm up the indices.
    """
    counts = tallies.aggregate_detail_counts(details, panel, [windows.baseline])
    return compute_score_from_counts(
        counts, panel, summary, series, windows, with_rsi=with_rsi
    )


def compute_score_from_counts(
    counts: DataFrame,
    panel: PanelSpec,
    summary: DataFrame,
    series: SeriesSpec,
    windows: ScoreWindows = DEFAULT_WINDOWS,
    *,
    with_rsi: bool = False,
) -> DataFrame:
    """Compute ``health_score`` from the precomputed output of ``aggregate_detail_counts``."""
    key_mapping = dict(zip([*panel.by, panel.time], series.key, strict=True))
    detail_components = compute_detail_components(
        counts, panel, windows
    ).withColumnsRenamed(key_mapping)
    joined = summary.join(detail_components, series.key, "left")
    histories = Histories.of(
        joined, series.by, [series.time], find_hot_keys(summary, series.by)
    ).add(
        momentum=indicators.momentum(series.total, windows.trend),
        volatility=indicators.relative_volatility(
            series.total, windows.volatility, windows.smoothing
        ),
    )
    if with_rsi:
        histories = histories.add(rsi=indicators.rsi(series.total, windows.rsi))
    return percentile_normalize(histories, COMPONENTS, windows.rank).withColumn(
        SCORE_COLUMN, composite_score(POINT_COLUMNS)
    )


def compute_detail_components(
    counts: DataFrame,
    panel: PanelSpec,
    windows: ScoreWindows = DEFAULT_WINDOWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute ``uptrend``, ``breadth`` and ``activity`` per date, passing through the ``keep`` columns.

    Each component's window covers only the dates on which it has input.
    """
    uptrend = tallies.uptrend_ratio(windows.baseline).alias("uptrend")
    net = when(tallies.has_comparison(), tallies.net_advances()).alias("net")
    return (
        tallies.to_date_histories(
            counts.select(*panel.by, panel.time, "n_rows", uptrend, net, *keep), panel
        )
        .add(activity=rolling.mean("n_rows", windows.activity))
        .add_among(col("net").isNotNull(), breadth=rolling.mean("net", windows.breadth))
        .rows()
        .select(*panel.by, panel.time, "uptrend", "breadth", "activity", *keep)
    )


def percentile_normalize(
    histories: Histories, value_cols: Iterable[str], n: int = indicators.RANK_ROWS
) -> DataFrame:
    """Add ``<name>_points`` for each column: its percentile rank over the last ``n`` rows, in whole points (0-100)."""
    value_cols = list(value_cols)
    ranked = histories.add(_ranks=percentiles.pct_ranks(value_cols, n)).rows()
    point_cols = {
        f"{name}_points": round_percent(col("_ranks")[name]) for name in value_cols
    }
    return ranked.withColumns(point_cols).drop("_ranks")


def composite_score(point_cols: Iterable[Column | str]) -> Column:
    """Return the mean of the non-null points, rounded to a whole number, or null if all are null."""
    return round_percent(row_mean(point_cols) / 100)
