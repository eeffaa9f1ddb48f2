"""Store segmentation by weekly revenue profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    weekday,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from trendscore.functions.arithmetic import safe_divide
from trendscore.functions.times import TimeLike
from trendscore.plans.inputs import STORES, SUMMARY_SINCE
from trendscore.sources.scratch import checkpoint

WEEKDAYS = 7
# Clustering has converged when at most this fraction of the stores would be reassigned to another segment.
REASSIGNMENT_TOLERANCE = 0.002

Centres = list[list[float]]


def store_segments(
    spark: SparkSession,
    location: str,
    *,
    since: TimeLike = SUMMARY_SINCE,
    segments: int = 4,
    min_rows: int = 50
) -> DataFrame:
    """Run k-means on weekday revenue shares and return each store's segment and distance from its centroid.

    Segments are numbered in order of their smallest store id. No segment is empty, and there are fewer than
    ``segments`` only if there are fewer distinct profiles; MLlib's k-means guarantees neither.
    """
    revenue_df = STORES.summary(spark, location, since).filter(col("marketvalue") > 0)
    weekday_totals = [
        F.sum(when(weekday("saledate") == day, col("marketvalue")))
        for day in range(WEEKDAYS)
    ]
    # Divide in whole cents so that equal shares produce identical doubles regardless of store size.
    shares = [
        safe_divide(zeroifnull(total) * 100, F.sum("marketvalue") * 100)
        for total in weekday_totals
    ]
    profiles_df = revenue_df.groupBy("storeid").agg(
        count("*").alias("n_rows"), array(*shares).alias("profile")
    )
    stores_df = checkpoint(profiles_df.filter(col("n_rows") >= min_rows))

    centres = _seed_centres(stores_df, [], segments)
    if not centres:
        return stores_df.select(
            "storeid", "n_rows", lit(1).alias("segment"), lit(0.0).alias("distance")
        )
    clusters = _summarize_clusters(stores_df, centres, centres)
    while True:
        means = [cluster.mean for cluster in clusters]
        if len(means) < len(centres):
            centres = _seed_centres(stores_df, means, len(centres))
            clusters = _summarize_clusters(stores_df, centres, centres)
            continue
        new_clusters = _summarize_clusters(stores_df, means, centres)
        if sum(
            cluster.moved for cluster in new_clusters
        ) <= REASSIGNMENT_TOLERANCE * sum(cluster.size for cluster in new_clusters):
            break
        centres, clusters = means, new_clusters

    min_store_ids = sorted(cluster.first_store for cluster in clusters)
    segment_ids = lit(
        [min_store_ids.index(cluster.first_store) + 1 for cluster in clusters]
    )
    return stores_df.withColumn("nearest", _nearest_centre(centres)).select(
        "storeid",
        "n_rows",
        element_at(segment_ids, col("nearest")).alias("segment"),
        sqrt(element_at(_squared_distances(means), col("nearest"))).alias("distance"),
    )


def _seed_centres(stores_df: DataFrame, centres: Centres, num_centres: int) -> Centres:
    """Sample profiles as additional centres, weighted by squared distance to the nearest centre (k-means++)."""
    while len(centres) < num_centres:
        sampling_weight = (
            array_min(_squared_distances(centres)) if centres else lit(1.0)
        )
        uniform = (
            pmod(xxhash64("storeid", lit(len(centres))), lit(2**32)) + 0.5
        ) / 2**32
        sampled_store = (
            stores_df.filter(sampling_weight > 0)
            .orderBy(-log(uniform) / sampling_weight, "storeid")
            .first()
        )
        if sampled_store is None:
            break
        centres = [*centres, sampled_store.profile]
    return centres


def _summarize_clusters(
    stores_df: DataFrame, centres: Centres, prev_centres: Centres
) -> list:
    """Return one row per non-empty cluster, in order; ``moved`` counts stores reassigned to it since ``prev_centres``."""
    clusters_df = stores_df.groupBy(_nearest_centre(centres).alias("nearest")).agg(
        array(*[avg(col("profile")[day]) for day in range(WEEKDAYS)]).alias("mean"),
        count("*").alias("size"),
        count_if(_nearest_centre(prev_centres) != _nearest_centre(centres)).alias(
            "moved"
        ),
        F.min("storeid").alias("first_store"),
    )
    return sorted(clusters_df.collect())


def _squared_distances(centres: Centres) -> Column:
    def squared_distance(centre: Column) -> Column:
        diffs = zip_with("profile", centre, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(lit(centres), squared_distance)


def _nearest_centre(centres: Centres) -> Column:
    distances = _squared_distances(centres)
    return array_position(distances, array_min(distances)).cast("int")
