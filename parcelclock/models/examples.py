"""Build training examples from orders: placement-time features and delivery outcomes."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lower, trim

from parcelclock.entities.orders import with_deadline
from parcelclock.entities.shipments import get_promise_outcomes
from parcelclock.sources import Tables

# The named queries train on orders placed before this date and score the rest.
DEFAULT_TRAINING_END = date(2024, 6, 10)

# Spark's optimisers require an iteration limit. This one is high enough that only tolerance applies.
MAX_ITERATIONS = 2**31 - 1

_ATTRIBUTES = (
    "delivery_city_name",
    "supplier_city_name",
    "delivery_pincode",
    "partner_id",
    "delivery_type",
    "is_jit",
    "marketplace_flag",
    "refrigeration_flag",
)
_NUM_HASHED_FEATURES = 1 << 14


def get_placed_orders(order_rows: DataFrame, *outcome_aggs: Column) -> DataFrame:
    """Aggregate to one row per order for scoring, with its placement time, deadline and attributes."""
    return (
        with_deadline(order_rows)
        .groupBy("order_id")
        .agg(
            F.min("order_placed_at").alias("placed_at"),
            F.max("deadline").alias("deadline"),
            *(F.max(name).alias(name) for name in _ATTRIBUTES),
            *outcome_aggs,
        )
    )


def get_delivered_orders(tables: Tables) -> DataFrame:
    """Return priority orders with a non-null ``placed_at`` and ``last_delivery``."""
    orders = get_placed_orders(
        get_promise_outcomes(tables), F.max("last_delivery").alias("last_delivery")
    )
    return orders.dropna(subset=["placed_at", "last_delivery"])


def build_placement_features() -> dict[str, Column]:
    """Build the categorical features available at placement time, with normalised city names."""
    destination, origin = (lower(trim(name)) for name in _ATTRIBUTES[:2])
    features = {name: col(name) for name in _ATTRIBUTES[2:]} | {
        "city": destination,
        "crosses_cities": destination != origin,
        "hour": hour("placed_at"),
    }
    return {f"feature_{name}": value.cast("string") for name, value in features.items()}


def build_feature_hasher(features: Mapping[str, Column]) -> FeatureHasher:
    """Build a feature hasher, which needs no vocabulary pass and handles null and unseen values."""
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
