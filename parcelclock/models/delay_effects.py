"""Estimate the separate effects of supplier and destination on delivery time."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    split,
)

from parcelclock.entities.shipments import compute_delivery_durations
from parcelclock.paths import materialize
from parcelclock.sources import Source, open_tables

_FACTORS = {"partner": "partner_id", "pincode": "delivery_pincode"}
_MAX_LEVELS = 2**31 - 1


def adjusted_delay_effects(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Estimate delivery-time multipliers for partners and pincodes, each controlling for the other.

    Effects are fitted by ridge regression on centred log seconds. Deliveries are pre-aggregated to
    one mean per (partner, pincode), weighted by delivery count. This gives the same solution from a
    table whose size does not grow with order volume.
    """
    deliveries = compute_delivery_durations(
        open_tables(spark, source), *_FACTORS.values()
    ).dropna()
    levels = array(
        *(concat_ws("=", lit(name), column) for name, column in _FACTORS.items())
    )
    group_means = (
        deliveries.groupBy(*_FACTORS.values())
        .agg(count("*").alias("weight"), avg(log("seconds")).alias("label"))
        .select(levels.alias("levels"), "weight", "label")
    )
    effects = fit_ridge_effects(materialize(group_means, "delay-cells"), penalty)
    name_and_value = split("level", "=", 2)
    return effects.select(
        name_and_value[0].alias("factor"),
        name_and_value[1].alias("factor_value"),
        "observations",
        exp("effect").alias("time_multiplier"),
    )


def fit_ridge_effects(group_means: DataFrame, penalty: float) -> DataFrame:
    """Fit each ``level``'s additive ``effect`` on the centred ``label``, weighted by ``weight``.

    The L2 penalty is applied as one pseudo-observation per level, shrinking its effect toward zero.
    Spark rescales ``regParam`` by the label standard deviation, which would change the objective.
    """
    levels = group_means.select(explode("levels").alias("level"), "weight").groupBy(
        "level"
    )
    levels = levels.agg(
        F.sum("weight").alias("observations"), array("level").alias("levels")
    )
    label_mean = group_means.selectExpr("sum(label * weight) / sum(weight)").first()[0]
    if label_mean is None:
        return levels.select("level", "observations", lit(0.0).alias("effect"))

    penalty_rows = levels.select(
        "levels", lit(penalty).alias("weight"), lit(0.0).alias("label")
    )
    train_df = group_means.withColumn("label", col("label") - label_mean).unionByName(
        penalty_rows
    )
    stages = [
        CountVectorizer(inputCol="levels", outputCol="features", vocabSize=_MAX_LEVELS),
        # Spark solves this in one pass for up to 4,096 levels and iteratively above that.
        LinearRegression(
            weightCol="weight", fitIntercept=False, maxIter=2_000, tol=1e-14
        ),
    ]
    effects = Pipeline(stages=stages).fit(train_df).transform(levels)
    return effects.select("level", "observations", col("prediction").alias("effect"))
