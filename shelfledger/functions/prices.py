"""Parse prices from scraped text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, replace, when

# In order: a non-whitespace character followed by a number; a plain decimal; a number with thousands separators.
PRICE_TOKEN_PATTERN = r"\P{IsWhite_Space}\d+\.?\d+"
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"
FULL_PRICE_PATTERN = r"\d[\d,]*(?:\.\d+)?"


def price_token(text: Column) -> Column:
    """Extract the price token stored in raw rows, such as ``$24.99``.

    The existing history was built with this rule, so its known bugs are preserved: ``$ 9.99`` yields ``.99``
    and ``$5`` yields null. :func:`full_price_token` has neither bug.
    """
    return regexp_substr(text, lit(PRICE_TOKEN_PATTERN))


def parse_price(token: Column) -> Column:
    """Parse a token as a dollar amount. Returns null for anything else, including other currencies."""
    amount_text = replace(token, lit("$"))
    return when(amount_text.rlike(DECIMAL_PATTERN), amount_text.try_cast("double"))


def full_price_token(text: Column) -> Column:
    """Extract the first number from a price string in any currency, removing thousands separators."""
    return replace(regexp_substr(text, lit(FULL_PRICE_PATTERN)), lit(","))


def full_price(text: Column) -> Column:
    """Parse the full displayed amount in a price string as a double."""
    return full_price_token(text).try_cast("double")
