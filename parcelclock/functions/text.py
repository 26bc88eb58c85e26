"""Parse ids and amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index

from parcelclock.functions import ColumnOrName


def last_token(text: ColumnOrName, separator: str = " ") -> Column:
    """Return the untrimmed text after the last separator, or the whole string if there is none."""
    return substring_index(text, separator, -1)


def parse_int_amount(text: ColumnOrName) -> Column:
    """Parse a plain number such as ``-25.9`` as an int, truncating toward zero; null if invalid."""
    return regexp_extract(text, r"^([+-]?\d++)(?:\.\d++)?\z", 1).try_cast("int")


def parse_decimal_amount(text: ColumnOrName) -> Column:
    """A plain number cut toward zero to ``decimal(10,2)``; null if it is not one or is too big."""
    return regexp_extract(text, r"^([+-]?\d++(?:\.\d\d?)?)\d*+\z", 1).try_cast(
        "decimal(10,2)"
    )
