"""A small synthetic dataset of labelled URLs, for bootstrapping until a team has its own labels.

URLs are generated from topic words under reserved example domains. Both classes share the same prefixes,
domains and path templates, so only the words distinguish them. Most real sites have arbitrary names, so
many of the allowed URLs use random strings, which trains the model to block only on positive evidence.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

# Keywords for sites usually excluded from corpora: gambling, adult, pharmacy spam, advertising, scams and piracy.
BLOCKED_WORDS = """
    casino poker slots jackpot roulette betting bets lottery
    adult porn xxx escort camgirls hookup
    pills viagra cialis steroids pharma
    ads adserver track tracker banner popup clicks affiliate
    spam phishing payday giveaway replica cheap
    warez torrent keygen cracked
""".split()
# Keywords for benign sites.
BENIGN_WORDS = """
    news herald times journal gazette weather health mother northern southern
    wiki docs library archive science research university school history nation
    forum answers questions notes stories essays letters thinking reading theatre
    recipes garden travel music museum football council station market shelter
    python kernel manual support software network other earth english wheel
    zeitung wissen schule kultur monde savoir ecole cuisine diario ciencia escuela viajes
""".split()
HOST_PREFIXES = ["", "", "www.", "m.", "blog."]
DOMAINS = ["example.com", "example.net", "example.org"]
PATH_PREFIXES = ["", "/en", "/de", "/fr", "/es"]
PATH_TEMPLATES = [
    "/",
    "/{number}",
    "/{number}/",
    "/{number}.html",
    "/{word}",
    "/{word}/{number}.html",
]


def generate_seed_examples(
    spark: SparkSession, urls_per_word: int = 24, seed: int = 0
) -> DataFrame:
    """Generate synthetic training examples with ``url`` and ``blocked`` columns."""
    rng, rows = random.Random(seed), []
    blocked_words = BLOCKED_WORDS * urls_per_word
    benign_words = BENIGN_WORDS * urls_per_word
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in benign_words
    ]
    for words, blocked in (
        (blocked_words, True),
        (benign_words, False),
        (random_words, False),
    ):
        for word in words:
            other = rng.choice(rng.choice([words, BENIGN_WORDS]))
            name = rng.choice(
                [word, word + other, f"{word}-{other}", f"{other}-{word}"]
            )
            path = rng.choice(PATH_TEMPLATES).format(
                number=rng.randrange(100_000), word=rng.choice(words)
            )
            host = f"{rng.choice(HOST_PREFIXES)}{name}.{rng.choice(DOMAINS)}"
            rows.append((f"https://{host}{rng.choice(PATH_PREFIXES)}{path}", blocked))
    return spark.createDataFrame(rows, "url STRING, blocked BOOLEAN")
