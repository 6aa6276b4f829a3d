"""Edge-case documents that every operator must handle. All texts, including malformed ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally.
CLASHING_COLUMNS = "score rank row node copy words document lot piece matches counts sums toxic host path first".split()


def generate_random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ka lo mi ren tho é ung sa vi dor an pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "It's 12.5%, isn't it?\n\n\nWe'll see...  \n",
    "ÉTÉ Straße İstanbul ΟΔΟΣ \u212aelvin e\u0301 \u0301 J\u030c",
    "日本語の文章。 空白\u3000 \u00a0 なし\u2003\n\x85 x \x1c y 🙂🙂",
    "before<|endoftext|>after <|startoftext|> <|endoftext|>.",
    "nul \x00 inside\x00 a word",
    "x" * 30_000,
    generate_random_text(random.Random(1), 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -2),
    *[(50, "a row that is there three times")] * 3,
    (60, "one id"),
    (60, "with two texts"),
    (None, "no id at all"),
    (None, "nor has this one"),
    (2**63 - 1, "one"),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that expose column name collisions."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3).withColumns(extra_columns)
    )
