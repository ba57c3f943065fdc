"""Parsers for raw report and registry fields. Unparseable values become null."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that filers use in entity IDs, and the placeholders that exporters write for missing IDs.
ID_PUNCTUATION = (".", "/", "-", " ")
MISSING_IDS = ("", "nan", "None")

_NUMBER_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_id(text: Column) -> Column:
    """Strip punctuation from an entity ID, keeping it as a string to preserve leading zeros."""
    for char in ID_PUNCTUATION:
        text = F.replace(text, F.lit(char))
    return reduce(F.nullif, map(F.lit, MISSING_IDS), text)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal-point (``1234.56``) or decimal-comma (``1.234,56``) format."""
    value = _normalize_number(text).cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def parse_count(text: Column) -> Column:
    """Parse a count, truncating toward zero. The digits are cast directly to bigint to avoid precision loss."""
    return F.substring_index(_normalize_number(text), ".", 1).try_cast("bigint")


def parse_key(text: Column) -> Column:
    """Parse a registry key, accepting only integer strings."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def contains_any(text: Column, *keywords: str) -> Column:
    """Return whether the text contains any keyword (case-insensitive, accent-sensitive). Nulls return false."""
    pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return text.isNotNull() & text.rlike(f"(?iu){pattern}")


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expression so Spark does not inline it into downstream filters and join keys.

    The result is a generator expression, so it must be selected directly and cannot be nested.
    """
    return F.explode(F.array(value))


def _normalize_number(text: Column) -> Column:
    # Validate with a regex because a cast alone accepts "nan", "inf", "1e3" and "1d".
    trimmed = F.trim(text)
    normalized = F.when(text.contains(","), F.translate(trimmed, ",.", ".")).otherwise(
        trimmed
    )
    return F.when(normalized.rlike(_NUMBER_PATTERN), normalized)
