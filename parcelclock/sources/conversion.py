"""Checks for casting a column to its declared type without data loss."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INTEGRAL_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


def is_lossless_cast(actual: DataType, declared: DataType) -> bool:
    """Return whether the cast is lossless for all values, so no row-level validation is needed."""
    if actual.simpleString().lower() == declared.simpleString():
        return True
    if declared == StringType():
        return isinstance(
            actual, NumericType | DateType | TimestampNTZType | BooleanType
        )
    wider_types = (
        _INTEGRAL_TYPES[_INTEGRAL_TYPES.index(actual) :]
        if actual in _INTEGRAL_TYPES
        else []
    )
    return declared in wider_types or (actual, declared) == (FloatType(), DoubleType())


def is_compatible_type(actual: DataType, declared: DataType) -> bool:
    """Return whether two types are in the same type family. Arrays and structs are compared recursively."""
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return is_compatible_type(actual.elementType, declared.elementType)
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        same_names = [name.lower() for name in actual.names] == declared.names
        return same_names and all(
            is_compatible_type(a.dataType, b.dataType) for a, b in zip(actual, declared)
        )
    type_families = (
        StringType | NumericType | BooleanType,
        StringType | DateType | TimestampNTZType | TimestampType,
    )
    return any(
        isinstance(actual, family) and isinstance(declared, family)
        for family in type_families
    )


def is_lost_in_cast(value: Column, actual: DataType, declared: DataType) -> Column:
    """Flag values that the cast would turn into null or make indistinguishable from another value."""
    converted = value.try_cast(declared)
    if actual != StringType() or isinstance(declared, IntegralType):
        return ~converted.try_cast(actual.simpleString()).eqNullSafe(value)
    # Decimals and times have multiple string forms, so compare at higher precision instead of round-tripping.
    comparison_type = {DecimalType: "decimal(38,18)", DateType: "timestamp_ntz"}.get(
        type(declared), declared
    )
    is_preserved = converted.try_cast(comparison_type) == value.try_cast(
        comparison_type
    )
    return value.isNotNull() & ~coalesce(is_preserved, lit(False))
