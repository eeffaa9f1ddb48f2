"""Score diagnostics: change attribution, source discrepancies, regime detection and sensitivity analysis."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    element_at,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from trendscore.functions.arithmetic import count_non_null, safe_divide
from trendscore.functions.times import TimeLike
from trendscore.operators import rolling
from trendscore.operators.histories import POSITION
from trendscore.operators.score import (
    COMPONENTS,
    NEUTRAL_POINTS,
    POINT_COLUMNS,
    SCORE_COLUMN,
    DEFAULT_WINDOWS,
    ScoreWindows,
    composite_score,
    compute_score_from_counts,
)
from trendscore.operators.skew import materialize_if_large
from trendscore.operators.tallies import aggregate_detail_counts
from trendscore.plans.health import scores
from trendscore.plans.inputs import HOSPITAL, HOSPITAL_FACTS, STORES, SUMMARY_SINCE
from trendscore.sources.scratch import materialize_to_scratch

WINDOW_VARIANTS = {
    "short_windows": ScoreWindows(
        trend=60, volatility=25, smoothing=60, activity=25, breadth=12, baseline=10
    ),
    "long_windows": ScoreWindows(
        trend=250, volatility=100, smoothing=250, activity=100, breadth=50, baseline=40
    ),
    "short_rank": replace(DEFAULT_WINDOWS, rank=250),
}


def score_change_attribution(
    spark: SparkSession, location: str, **options
) -> DataFrame:
    """Attribute each store's score change since its previous date to the components, as ``<component>_effect``.

    The effects sum to the change before rounding. A component that becomes available or null also has an effect.
    ``coverage_changed`` flags those dates, on which the score can jump with no change in the business.
    """
    store_scores = scores(spark, STORES, location, **options).select(
        "storeid", "saledate", SCORE_COLUMN, *POINT_COLUMNS
    )
    with_previous = (
        STORES.series.histories(materialize_if_large(store_scores))
        .add(before=rolling.lagged(struct(SCORE_COLUMN, *POINT_COLUMNS)))
        .rows()
    )
    return with_previous.filter(
        col(SCORE_COLUMN).isNotNull() & col("before")[SCORE_COLUMN].isNotNull()
    ).select(
        "storeid",
        "saledate",
        SCORE_COLUMN,
        *_attribute_score_change(col("before"), struct(SCORE_COLUMN, *POINT_COLUMNS)),
    )


def hospital_score_gap(spark: SparkSession, location: str, **options) -> DataFrame:
    """Compare the hospital scores from the staging and fact tables, and attribute the difference to the components.

    Returns one row per date with both scores. Effects are as in ``score_change_attribution``, from staging to facts.
    """
    staging_scores, fact_scores = (
        scores(spark, business, location, **options).select(
            col(business.series.time).alias("treatment_date"),
            struct(SCORE_COLUMN, *POINT_COLUMNS).alias(name),
        )
        for business, name in ((HOSPITAL, "staged"), (HOSPITAL_FACTS, "facts"))
    )
    comparison = staging_scores.join(fact_scores, "treatment_date").select(
        "treatment_date",
        col("staged")[SCORE_COLUMN].alias("staged_score"),
        col("facts")[SCORE_COLUMN].alias("fact_score"),
        *_attribute_score_change(col("staged"), col("facts")),
    )
    return comparison.dropna(subset="score_change")


def _attribute_score_change(before: Column, after: Column) -> list[Column]:
    """Decompose the change between two score-and-points structs into component contributions relative to neutral."""

    def compute_contributions(score_struct: Column) -> list[Column]:
        n_components = count_non_null(score_struct[name] for name in POINT_COLUMNS)
        return [
            zeroifnull(safe_divide(score_struct[name] - NEUTRAL_POINTS, n_components))
            for name in POINT_COLUMNS
        ]

    missing_before, missing_after = (
        array(*[points[name].isNull() for name in POINT_COLUMNS])
        for points in (before, after)
    )
    return [
        rint(after[SCORE_COLUMN] - before[SCORE_COLUMN]).alias("score_change"),
        *[
            (new - old).alias(f"{name}_effect")
            for name, old, new in zip(
                COMPONENTS, compute_contributions(before), compute_contributions(after)
            )
        ],
        (missing_before != missing_after).alias("coverage_changed"),
    ]


def score_regime_spells(
    spark: SparkSession, location: str, *, low: int = 30, high: int = 70, **options
) -> DataFrame:
    """Find each store's runs of consecutive scores <= ``low`` or >= ``high``. See ``find_regime_spells``."""
    store_scores = scores(spark, STORES, location, **options).select(
        "storeid", "saledate", SCORE_COLUMN, *POINT_COLUMNS
    )
    return find_regime_spells(materialize_if_large(store_scores), low, high)


def find_regime_spells(store_scores: DataFrame, low: int, high: int) -> DataFrame:
    """Return one row per spell (a run of low or high store scores). A null score ends a spell; a date gap does not.

    ``depth`` is how many points the most extreme score went beyond the threshold. ``main_component`` is
    the component with the lowest mean points over a low spell, or the highest over a high spell. Ties are
    broken by the order of ``COMPONENTS``.
    """
    if low >= high:
        raise ValueError(f"low must be below high, got {low} and {high}")
    # Scores are integers up to floating-point error. Round so the error cannot affect thresholds or ties.
    rounded_scores = store_scores.withColumns(
        {name: rint(name) for name in (SCORE_COLUMN, *POINT_COLUMNS)}
    )
    labelled_scores = rounded_scores.withColumn(
        "regime",
        when(col(SCORE_COLUMN) <= low, "low").when(col(SCORE_COLUMN) >= high, "high"),
    )
    spell_id = rolling.run_lengths(regime="regime").then(
        lambda run: col(POSITION) - run["regime"]
    )
    spell_rows = (
        STORES.series.histories(labelled_scores)
        .add(spell=spell_id)
        .rows()
        .dropna(subset="regime")
    )
    is_low = col("regime") == "low"
    spells = spell_rows.groupBy("storeid", "regime", "spell").agg(
        F.min("saledate").alias("spell_start"),
        F.max("saledate").alias("spell_end"),
        count("*").alias("n_dates"),
        avg(SCORE_COLUMN).alias("mean_score"),
        F.max(
            when(is_low, low - col(SCORE_COLUMN)).otherwise(col(SCORE_COLUMN) - high)
        ).alias("depth"),
        array(*[avg(name) for name in POINT_COLUMNS]).alias("means"),
    )
    main_points = when(is_low, array_min("means")).otherwise(array_max("means"))
    main_component = element_at(
        lit(list(COMPONENTS)), array_position("means", main_points).cast("int")
    )
    return spells.withColumns(
        {"main_component": main_component, "main_points": main_points}
    ).drop("spell", "means")


def score_sensitivity(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    windows: ScoreWindows = DEFAULT_WINDOWS,
    variants: Mapping[str, ScoreWindows] = WINDOW_VARIANTS,
) -> DataFrame:
    """Measure how store scores and ranks change with different window lengths or with one component excluded.

    Returns one row per variant; see ``compare_score_variants``. Sales are read and aggregated once for all variants.
    """
    baselines = sorted(
        {windows.baseline, *(variant.baseline for variant in variants.values())}
    )
    counts = materialize_to_scratch(
        aggregate_detail_counts(
            STORES.details(spark, location), STORES.panel, baselines
        )
    )
    summary = STORES.summary(spark, location, since)
    join_keys = STORES.series.key

    def compute_scores(lengths: ScoreWindows) -> DataFrame:
        return compute_score_from_counts(
            counts, STORES.panel, summary, STORES.series, lengths
        )

    leave_one_out = {
        f"without_{component}": composite_score(
            point_col for point_col in POINT_COLUMNS if point_col != excluded_col
        )
        for component, excluded_col in zip(COMPONENTS, POINT_COLUMNS)
    }
    standard_scores = (
        compute_scores(windows)
        .withColumns(leave_one_out)
        .select(*join_keys, SCORE_COLUMN, *leave_one_out)
    )
    variant_dfs = [
        compute_scores(lengths).select(*join_keys, col(SCORE_COLUMN).alias(name))
        for name, lengths in variants.items()
    ]
    wide_scores = reduce(
        lambda acc, df: acc.join(df, join_keys), variant_dfs, standard_scores
    )
    return compare_score_variants(
        wide_scores.unpivot(
            ["saledate", SCORE_COLUMN],
            [*variants, *leave_one_out],
            "variant",
            "variant_score",
        )
    )


def compare_score_variants(score_pairs: DataFrame) -> DataFrame:
    """Compare ``variant_score`` with the standard score per ``variant``, over the store days that have both.

    A store's rank (``place``) is 1 plus the number of these stores that score higher on the date. ``leaders_kept``
    is the share of top-ranked store days that still rank first. Scores are integers, so each date aggregates to at
    most 101 x 101 score pairs. Ranks are computed on those pairs, regardless of the number of stores.
    """
    pair_counts = (
        score_pairs.dropna(subset=[SCORE_COLUMN, "variant_score"])
        .groupBy(
            "variant",
            "saledate",
            rint(SCORE_COLUMN).alias("before"),
            rint("variant_score").alias("after"),
        )
        .agg(count("*").alias("stores"))
    )
    date_window = Window.partitionBy("variant", "saledate")
    for score_col in ("before", "after"):
        higher_scores_window = date_window.orderBy(desc(score_col)).rangeBetween(
            Window.unboundedPreceding, -1
        )
        pair_counts = pair_counts.withColumn(
            f"place_{score_col}",
            coalesce(F.sum("stores").over(higher_scores_window), lit(0)) + 1,
        )
    n_stores = col("stores")
    score_shift = col("after") - col("before")
    rank_shift = F.abs(col("place_after") - col("place_before"))
    n_top_ranked = when(col("place_before") == 1, n_stores)
    return pair_counts.groupBy("variant").agg(
        F.sum(n_stores).alias("n_scores"),
        safe_divide(F.sum(n_stores * score_shift), F.sum(n_stores)).alias("mean_shift"),
        safe_divide(F.sum(n_stores * F.abs(score_shift)), F.sum(n_stores)).alias(
            "mean_abs_shift"
        ),
        F.max(F.abs(score_shift)).alias("max_abs_shift"),
        safe_divide(F.sum(n_stores * rank_shift), F.sum(n_stores)).alias(
            "mean_place_shift"
        ),
        F.max(rank_shift).alias("max_place_shift"),
        safe_divide(
            F.sum(n_top_ranked * (col("place_after") == 1).cast("int")),
            F.sum(n_top_ranked),
        ).alias("leaders_kept"),
    )
