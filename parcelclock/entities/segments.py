"""Customer and retailer segment labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from parcelclock.functions.flags import first_matching_label

# Monthly user types that count as new: a customer is new until an order has been fulfilled.
NEW_USER_TYPES = ("New User", "Placed_but_not_fulfilled")


def user_age_label() -> Column:
    """Label a customer ``New User`` or ``Old User``. Unknown customers default to ``Old User``."""
    return first_matching_label(
        {"New User": col("user_type_monthly").isin(*NEW_USER_TYPES)}, "Old User"
    )


def is_franchise() -> Column:
    """Whether a partner row is a franchise store, run by a franchisee or by the company."""
    return (col("is_retailer_franchise_fofo") == 1) | (
        col("is_retailer_franchise_coco") == 1
    )


def is_in_clinic() -> Column:
    """Whether a partner row is an in-clinic pharmacy."""
    return col("is_retailer_inclinincpharmacy") == 1


def retailer_label(franchise: Column, in_clinic: Column) -> Column:
    """Label the retailer type. Franchise takes precedence over in-clinic; the default is Others."""
    return first_matching_label(
        {"Franchise Retailer": franchise, "InClinic Pharmacy": in_clinic}, "Others"
    )
