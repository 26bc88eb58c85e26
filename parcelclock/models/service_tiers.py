"""Cluster pincodes into service tiers by delivery difficulty."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from parcelclock.entities.shipments import (
    join_distinct_orders_and_shipments,
    has_multiple_delivery_attempts,
)
from parcelclock.functions.flags import flag
from parcelclock.functions.times import exact_seconds_between
from parcelclock.paths import materialize
from parcelclock.session import run_concurrently
from parcelclock.sources import Source, Tables, open_tables

_FEATURE_COLUMNS = ("mean_minutes", "reattempt_share")
_DELIVERY_TIME_COLUMNS = ("first_ofd_time", "latest_ofd_time", "delivered_time")
_NUM_KMEANS_RUNS = 4


def pincode_service_clusters(
    spark: SparkSession,
    source: Source,
    tiers: int = 4,
    min_deliveries: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster pincodes into tiers by last-mile time and reattempt rate; tier 1 is the fastest."""
    profiles = build_pincode_profiles(open_tables(spark, source))
    eligible_profiles = profiles.filter(col("deliveries") >= min_deliveries)
    return assign_tiers(materialize(eligible_profiles, "pincodes"), tiers, seed)


def build_pincode_profiles(tables: Tables) -> DataFrame:
    """Compute delivery count, mean last-mile minutes and reattempt rate per pincode.

    Last-mile time runs from the latest out-for-delivery event to delivery.
    """
    shipments = (
        tables["shipments"]
        .filter("delivered_time > latest_ofd_time AND first_ofd_time IS NOT NULL")
        .select("reference_id", "shipment_id", *_DELIVERY_TIME_COLUMNS)
    )
    order_pincodes = (
        tables["order_facts"].select("reference_id", "delivery_pincode").dropna()
    )
    total_seconds = F.sum(
        exact_seconds_between("latest_ofd_time", "delivered_time")
    ).cast("double")
    return (
        join_distinct_orders_and_shipments(order_pincodes, shipments)
        .drop("reference_id")
        .distinct()
        .groupBy("delivery_pincode")
        .agg(
            count("*").alias("deliveries"),
            (total_seconds / count("*") / 60).alias("mean_minutes"),
            avg(flag(has_multiple_delivery_attempts())).alias("reattempt_share"),
        )
    )


def assign_tiers(profiles: DataFrame, tiers: int, seed: int) -> DataFrame:
    """Add each profile's ``tier``, using the lowest-cost model from several k-means runs."""
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("tier", lit(1))
    standardised = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(k=tiers, seed=seed + seed_offset, maxIter=300, tol=0.0).fit(
            features_df
        )

    models = run_concurrently(
        profiles.sparkSession, [partial(fit_kmeans, n) for n in range(_NUM_KMEANS_RUNS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    tier_by_cluster = lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    tier = tier_by_cluster[col("prediction")].alias("tier")
    return best_model.transform(features_df).select(*profiles.columns, tier)
