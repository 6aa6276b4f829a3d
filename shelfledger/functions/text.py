"""Extract and normalize names, labels and sizes from scraped free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_substr,
    replace,
    split,
    when,
)

# In order: up to three words; the height of the model pictured; the waist and leg size that they wear.
NAME_PATTERN = r"[\p{L}\p{N}_]+ ?[\p{L}\p{N}_]+ ?[\p{L}\p{N}_]+"
HEIGHT_PATTERN = r"\d\d\d(?=cm)"
WORN_SIZE_PATTERN = r"\d(?<!\d\d)\d*+/\d+"


def name_token(headline: Column) -> Column:
    """Extract up to three leading words from a headline, stopping at punctuation."""
    return regexp_substr(headline, lit(NAME_PATTERN))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and replace spaces with underscores."""
    return lower(replace(name, lit(" "), lit("_")))


def normalize_label(label: Column) -> Column:
    """Lowercase a colour or fit label and replace spaces and slashes with underscores."""
    return normalize_name(replace(label, lit("/"), lit("_")))


def size_number(size: Column) -> Column:
    """Extract the three digits before ``cm`` from a size description, such as ``187``."""
    return regexp_substr(size, lit(HEIGHT_PATTERN))


def size_model(size: Column) -> Column:
    """Extract the waist and leg size from a size description, such as ``31/32``."""
    return regexp_substr(size, lit(WORN_SIZE_PATTERN))


def words(label: Column) -> Column:
    """Split a normalized name or label into distinct words. Null yields an empty array."""
    return array_distinct(array_remove(split(coalesce(label, lit("")), "_"), ""))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order. Unlike ``array_compact``, this supports codegen."""
    return array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )
