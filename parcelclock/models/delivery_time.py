"""Predict an order's typical (median) and promised (90th percentile) delivery time."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, pmod, xxhash64

from parcelclock.functions.times import (
    minutes_between,
    elapsed_minutes_for_work,
    working_minutes,
)
from parcelclock.models.examples import (
    DEFAULT_TRAINING_END,
    MAX_ITERATIONS,
    get_delivered_orders,
    build_feature_hasher,
    build_placement_features,
)
from parcelclock.operators.unions import union_all
from parcelclock.paths import (
    Folder,
    SharedPath,
    resolve_job_folder,
    materialize,
    workspace,
)
from parcelclock.sources import Source, open_tables

_REG_PARAM = 10.0
_CALIBRATION_SHARE = 0.2
# Added to working minutes before the log transform so that night-time deliveries are not outliers.
_SMOOTHING_MINUTES = 30
_PRIOR_WORKING_MINUTES = 240
_SHIFTS_FILE = "shifts.json"


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Linear regression on log working minutes, with predictions converted to elapsed time.

    Work stops overnight, so elapsed time jumps by ten hours when an order misses closing time.
    Working minutes avoid this discontinuity, and non-working hours are added back when scoring. The
    two shifts are residual quantiles from a held-out calibration set.
    """

    pipeline: PipelineModel
    typical_shift: float
    promise_shift: float

    @classmethod
    def fit(cls, examples: DataFrame, coverage: float = 0.9) -> "DeliveryTimeModel":
        """Fit on placed orders with a ``last_delivery``; ``coverage`` is the target on-time rate."""
        features = build_placement_features()
        work_minutes = working_minutes("placed_at", "last_delivery")
        labelled = examples.withColumns(features | {"label": _to_label(work_minutes)})
        is_holdout = pmod(xxhash64("order_id"), lit(100)) < _CALIBRATION_SHARE * 100

        # Add one featureless example so the model can predict even without any history.
        prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
            _to_label(lit(_PRIOR_WORKING_MINUTES)).alias("label")
        )
        train_df = union_all([labelled.filter(~is_holdout), prior])
        regression = LinearRegression(
            regParam=_REG_PARAM / train_df.count(),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        pipeline = Pipeline(stages=[build_feature_hasher(features), regression]).fit(
            train_df
        )

        residuals = pipeline.transform(labelled.filter(is_holdout)).selectExpr(
            "label - prediction AS error"
        )
        return cls(
            pipeline,
            *(residuals.approxQuantile("error", [0.5, coverage], 1e-4) or (0.0, 0.0)),
        )

    @classmethod
    def load(cls, path: Folder) -> "DeliveryTimeModel":
        """Load a saved model from ``path``."""
        shifts = (SharedPath(SparkSession.active(), path) / _SHIFTS_FILE).read_text()
        return cls(PipelineModel.load(str(path)), **json.loads(shifts))

    def save(self, path: Folder) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.pipeline.write().overwrite().save(str(path))
        shifts = {
            "typical_shift": self.typical_shift,
            "promise_shift": self.promise_shift,
        }
        (SharedPath(SparkSession.active(), path) / _SHIFTS_FILE).write_text(
            json.dumps(shifts)
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``typical_minutes`` and ``promise_minutes`` to placed orders."""

        def predict_minutes(shift: float) -> Column:
            work_minutes = greatest(
                exp(col("prediction") + shift) - _SMOOTHING_MINUTES, lit(1)
            )
            return coalesce(
                elapsed_minutes_for_work("placed_at", work_minutes), work_minutes
            )

        return self.pipeline.transform(
            orders.withColumns(build_placement_features())
        ).select(
            *orders.columns,
            predict_minutes(self.typical_shift).alias("typical_minutes"),
            predict_minutes(max(self.typical_shift, self.promise_shift)).alias(
                "promise_minutes"
            ),
        )


def _to_label(work_minutes: Column) -> Column:
    return log(work_minutes + _SMOOTHING_MINUTES)


def delivery_time_model(
    spark: SparkSession,
    source: Source,
    split_day: date = DEFAULT_TRAINING_END,
    folder: Folder | None = None,
) -> DataFrame:
    """Train and save a delivery-time model on orders placed before ``split_day``, then score the rest."""
    orders = get_delivered_orders(open_tables(spark, source)).withColumn(
        "actual_minutes", minutes_between("placed_at", "last_delivery")
    )
    is_train = col("placed_at") < split_day
    with workspace(spark) as store:
        examples = store(orders.filter("actual_minutes > 0"))
        model = DeliveryTimeModel.fit(examples.filter(is_train))
        model.save(resolve_job_folder(spark, "models", folder) / "delivery_time")
        columns = ["order_id", "actual_minutes", "typical_minutes", "promise_minutes"]
        return materialize(
            model.score(examples.filter(~is_train)).select(columns), "scores"
        )
