"""Predict, at placement time, the probability that an order breaches its delivery promise."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit, log, when

from parcelclock.entities.shipments import is_breached
from parcelclock.functions.flags import flag
from parcelclock.functions.times import minutes_between, working_minutes
from parcelclock.models.examples import (
    DEFAULT_TRAINING_END,
    MAX_ITERATIONS,
    get_delivered_orders,
    build_feature_hasher,
    build_placement_features,
)
from parcelclock.operators.unions import union_all
from parcelclock.paths import Folder, resolve_job_folder, materialize, workspace
from parcelclock.sources import Source, open_tables

# L2 penalty on the summed loss. It shrinks rare partners and pincodes toward the average, and its
# influence decreases as the training set grows.
_REG_PARAM = 4.0
_TYPICAL_SLACK_MINUTES = 600


def _build_features() -> dict[str, Column]:
    def log_scale(minutes: Column) -> Column:
        return log((greatest(minutes, lit(0)) + 1) / _TYPICAL_SLACK_MINUTES)

    has_timestamps = isnotnull("placed_at") & isnotnull("deadline")
    working_slack = when(
        has_timestamps, log_scale(working_minutes("placed_at", "deadline"))
    )
    return build_placement_features() | {
        "feature_slack": when(
            has_timestamps, log_scale(minutes_between("placed_at", "deadline"))
        ),
        "feature_working_slack": working_slack,
    }


@dataclass(frozen=True)
class BreachRiskModel:
    """Logistic regression on time to deadline and order features such as partner and destination."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "BreachRiskModel":
        """Fit the model on placed orders with a 0/1 ``breached`` label."""
        # Add one featureless example per class to keep the odds finite on single-class data.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            "int(id) AS breached"
        )
        features = _build_features()
        train_df = union_all([examples.withColumns(features), prior])
        regression = LogisticRegression(
            labelCol="breached",
            regParam=_REG_PARAM / train_df.count(),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        return cls(
            Pipeline(stages=[build_feature_hasher(features), regression]).fit(train_df)
        )

    @classmethod
    def load(cls, path: Folder) -> "BreachRiskModel":
        """Load a saved model from ``path``."""
        return cls(PipelineModel.load(str(path)))

    def save(self, path: Folder) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.pipeline.write().overwrite().save(str(path))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``breach_probability`` to placed orders."""
        scored = self.pipeline.transform(orders.withColumns(_build_features()))
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*orders.columns, probability.alias("breach_probability"))


def breach_risk_model(
    spark: SparkSession,
    source: Source,
    split_day: date = DEFAULT_TRAINING_END,
    folder: Folder | None = None,
) -> DataFrame:
    """Train and save a breach model on orders placed before ``split_day``, then score the rest."""
    orders = get_delivered_orders(open_tables(spark, source)).filter(
        isnotnull("deadline")
    )
    labelled = orders.withColumn("breached", flag(is_breached()))
    is_train = col("placed_at") < split_day
    with workspace(spark) as store:
        examples = store(labelled)
        model = BreachRiskModel.fit(examples.filter(is_train))
        model.save(resolve_job_folder(spark, "models", folder) / "breach_risk")
        scored = model.score(examples.filter(~is_train))
        return materialize(
            scored.select("order_id", "breached", "breach_probability"), "scores"
        )
