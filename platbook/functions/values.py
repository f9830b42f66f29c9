"""Strict parsers that convert string columns to typed values.

Records store amounts, years and dates as raw strings. Each parser requires the entire, untrimmed string to
match its format in ASCII digits and returns null otherwise, so a malformed value cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,8})?"
ID_PATTERN = "[0-9]{1,18}"
YEAR_PATTERN = "(17|18|19|20)[0-9]{2}"
DATE_PATTERN = "(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"


def as_column(column: str | Column) -> Column:
    """Return a Column for a column name or expression."""
    return F.col(column) if isinstance(column, str) else column


def is_full_match(text: str | Column, pattern: str) -> Column:
    """Check whether the entire string matches. Uses ``\\z`` because ``$`` would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: str | Column, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, pattern), as_column(text).try_cast(data_type))


def valid_number(text: str | Column) -> Column:
    """Parse a plain decimal number as a double. Values such as ``1,250.00``, ``1e3`` and ``UNK`` become null."""
    return _cast_if_matches(text, NUMBER_PATTERN, "double")


def valid_amount(text: str | Column) -> Column:
    """Parse the same format as :func:`valid_number` into an exact decimal, for sums and equality checks."""
    return _cast_if_matches(text, NUMBER_PATTERN, "decimal(20,8)")


def valid_id(text: str | Column) -> Column:
    """Parse an id of up to 18 digits as a bigint."""
    return _cast_if_matches(text, ID_PATTERN, "bigint")


def valid_year(text: str | Column) -> Column:
    """Parse a four-digit year from 1700 to 2099. The range limits key cardinality to 400."""
    return _cast_if_matches(text, YEAR_PATTERN, "bigint")


def valid_date(text: str | Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from 1900 to 2099. The range limits key cardinality to 73,049."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def parse_positive_number(text: str | Column) -> Column:
    """Parse a number, returning null unless it is valid and greater than zero."""
    number = valid_number(text)
    return F.when(number > 0, number)


def year_of(date: str | Column) -> Column:
    """Extract the calendar year as a bigint, the type used for all integer output columns."""
    return F.year(date).cast("bigint")


def match_flag(left: str | Column, right: str | Column) -> Column:
    """Return 1 if the values are equal, or 0 if they differ or either is null."""
    return F.when(as_column(left) == as_column(right), 1).otherwise(0).cast("bigint")


def nulls_last(column: str) -> list[Column]:
    """Return sort keys that order ``column`` ascending with nulls last."""
    return [F.isnull(column), F.col(column)]


def set_digest(column: str) -> Column:
    """Aggregate already distinct values into a digest, so sets can be compared without collecting their elements.

    The digest consists of an order-independent 128-bit hash and the set's size.
    """
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(part), column)).alias(part)
        for part in ("high", "low")
    ]
    return F.struct(*hash_parts, F.count("*").alias("size"))
