"""Normalization of ZIP codes, parcel numbers and addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.functions.values import as_column, is_full_match

ZIP_LENGTH = 5


def padded_zip(value: str | Column) -> Column:
    """Left-pad a ZIP code to restore leading zeros dropped by spreadsheets. Longer values are not truncated."""
    text = as_column(value).cast("string")
    return F.when(F.length(text) < ZIP_LENGTH, F.lpad(text, ZIP_LENGTH, "0")).otherwise(
        text
    )


def is_good_zip(text: str | Column) -> Column:
    """Check whether the string is five digits other than ``00000``. Null input yields false."""
    return F.coalesce(is_full_match(text, "(?!00000)[0-9]{5}"), F.lit(False))


def ascii_upper(text: str | Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def comparison_key(text: str | Column) -> Column:
    """Build an uppercase match key from a string's ASCII letters and digits, or null if there are none."""
    tokens = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0)
    return F.nullif(ascii_upper(F.array_join(tokens, "")), F.lit(""))


def tidy_address(text: str | Column) -> Column:
    """Normalize an address: uppercase ASCII letters, collapse repeated spaces and trim. Accents are preserved."""
    return F.trim(F.regexp_replace(ascii_upper(text), " +", " "))


def house_number(address: str | Column) -> Column:
    """Extract the leading digits of a normalized address, or null if there are none."""
    return F.regexp_substr(address, F.lit(r"\A[0-9]+"))


def sql_string(value: str) -> str:
    """Quote a string as a Spark SQL literal. Dollar signs are also escaped to prevent ``${variable}`` substitution."""
    escaped = value.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\u0024"})
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"
