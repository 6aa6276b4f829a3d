"""Allow or block pages by URL, using explicit rules first and falling back to a trained classifier.

The classifier is a logistic regression on the hashed character n-grams of host and path.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from shelfledger.llm.batches import byte_view, broadcast_lazy, iter_text_slices

NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18
MAX_EXAMPLES = 20_000
URL_BYTES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_probabilities(self, features: "Features") -> np.ndarray:
        margins = np.bincount(
            features.rows,
            features.values * self.weights[features.columns],
            features.n_rows,
        )
        return 0.5 + 0.5 * np.tanh((margins + self.bias) / 2)


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in COO format, with one row per URL."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, marked_urls: pa.Array) -> "Features":
        """Hash the n-grams of each URL's host and path separately, scaling each part to unit length."""
        data, bounds = byte_view(marked_urls)
        # Each URL has two parts, and each part starts with "#", which cannot occur in a host or path.
        part_ids = np.cumsum(data == ord("#")) - 1
        hashes = (part_ids % 2 + 1).astype(np.uint64) << np.uint64(8)
        parts = []
        columns = []
        for size in range(1, max(NGRAM_SIZES) + 1):
            last_bytes = data[size - 1 :]
            last_part_ids = part_ids[size - 1 :]
            hashes = (hashes[: len(last_bytes)] ^ last_bytes) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if size in NGRAM_SIZES:
                is_within_part = last_part_ids == part_ids[: len(last_part_ids)]
                parts.append(last_part_ids[is_within_part])
                columns.append(
                    (hashes[is_within_part] >> np.uint64(64 - FEATURE_BITS)).astype(
                        np.int32
                    )
                )
        parts = np.concatenate(parts)
        return cls(
            len(bounds) - 1,
            parts // 2,
            np.concatenate(columns),
            np.bincount(parts)[parts] ** -0.5,
        )


def train_url_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 1e-5,
    n_steps: int = 200,
) -> UrlModel:
    """Train the classifier on at most ``max_examples`` distinct ``url`` and ``blocked`` rows, sampled by hash.

    Rows with a null are dropped. With no rows, the model scores every URL 0.5, which is allowed by default.
    """
    valid = examples.select("url", col("blocked").cast("boolean")).dropna().distinct()
    sampled = valid.orderBy(xxhash64("url", "blocked")).limit(max_examples)
    training_data = sampled.select(
        _add_boundary_markers(url_host("url"), url_path("url")).alias("url"), "blocked"
    ).toArrow()
    if not len(training_data):
        return UrlModel(np.zeros(1 << FEATURE_BITS), 0.0)
    features = Features.of(training_data["url"].combine_chunks())
    labels = training_data["blocked"].to_numpy()

    # Nesterov accelerated gradient descent on the mean log loss. The bias is the last parameter.
    params = lookahead = np.zeros((1 << FEATURE_BITS) + 1)
    for step in range(n_steps):
        errors = (
            UrlModel(lookahead[:-1], lookahead[-1]).block_probabilities(features)
            - labels
        ) / len(labels)
        gradient = np.bincount(
            features.columns, features.values * errors[features.rows], 1 << FEATURE_BITS
        )
        previous = params
        params = lookahead - 2 * np.append(
            gradient + l2_penalty * lookahead[:-1], errors.sum()
        )
        lookahead = params + step / (step + 3) * (params - previous)
    return UrlModel(params[:-1], float(params[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule wins, with ties going to the longer host and then to ``block``. If no rule matches,
    ``rule`` is null and the page is blocked when its probability exceeds ``threshold``. A null URL or one without
    ``://`` has an empty host and path. URLs are never truncated. Rows with a null or duplicate id are still
    classified, and other columns are ignored. No shuffle is required.
    """
    get_model = broadcast_lazy(pages.sparkSession, lambda: model)

    @arrow_udf("DOUBLE")
    def block_probability(urls: pa.Array) -> pa.Array:
        feature_chunks = (
            Features.of(urls[rows])
            for rows in iter_text_slices(urls, URL_BYTES_PER_CHUNK)
        )
        return pa.array(
            np.concatenate(
                [get_model().block_probabilities(chunk) for chunk in feature_chunks]
            )
        )

    host, path = col("host"), col("path")
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    scored = parsed.withColumns(
        {
            "best": _longest_matching_rule(rules),
            "block_probability": block_probability(_add_boundary_markers(host, path)),
        }
    )
    predicted = when(col("block_probability") > threshold, "block").otherwise("allow")
    verdict = coalesce("best.verdict", predicted).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "best.rule", verdict, "block_probability"
    )


def url_host(column: str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = coalesce(regexp_extract(column, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(column: str) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(column, "://[^/?#]*([^?#]*)", 1), lit(""))


def _add_boundary_markers(host: Column, path: Column) -> Column:
    """Wrap host and path in start and end markers, so that n-grams can distinguish prefixes and suffixes."""
    return concat(lit("#"), host, lit("?#"), lower(path), lit("?")).cast("binary")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in rules_by_priority
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<rule STRING, verdict STRING>"))
