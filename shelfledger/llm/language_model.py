"""Document scoring with a neural language model trained on the full corpus.

Texts are split on whitespace, with A-Z lowercased and an end token appended. The most frequent words each have
their own symbol in a :class:`LogBilinearModel`. Every other word maps to a suffix bucket symbol, whose probability
is divided among the bucket's words in proportion to their count plus one. Unseen words get one pseudocount per
bucket. Every word in the corpus therefore contributes, and the probabilities for each context sum to one.

Word counts stay in a DataFrame. A bounded list of the most frequent words is broadcast; rarer words use a join.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfledger.llm.batches import (
    byte_view,
    apply_text_udf,
    map_text_batches,
    broadcast_lazy,
    struct_array,
    text_to_binary,
)
from shelfledger.llm.log_bilinear import LogBilinearModel
from shelfledger.llm.words import TokenizedTexts, split_on_whitespace, lookup_indices
from shelfledger.operators.skew import hint_sort_merge_join
from shelfledger.workspace import materialize

END_TOKEN_ID = 0
SUFFIX_BYTES = 3
SUFFIX_HASH_BITS = 10
N_SUFFIX_BUCKETS = 1 << SUFFIX_HASH_BITS
N_STATE_SHARDS = 64
PARTIAL_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_model DOUBLE, rare ARRAY<STRUCT<word BINARY, times INT>>"


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. The top ``n_words`` get their own symbol; ``n_broadcast_words`` only affects which counts need a join.

    Each epoch splits the corpus across ``n_shifts`` rounds. In each round, every task trains a model replica on
    its own documents and the replicas are then averaged. ``n_passes`` is the number of epochs.
    """

    n_words: int = 8192
    n_broadcast_words: int = 1 << 18
    context_size: int = 2
    dimension: int = 16
    n_classes: int = 64
    n_noise: int = 16
    learning_rate: float = 0.1
    n_shifts: int = 3
    n_passes: int = 1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words by descending count. Symbols are the end token, ``n_modelled`` words and the suffix buckets."""

    words: pa.Array
    counts: np.ndarray
    n_modelled: int
    n_ends: int
    ending_shares: np.ndarray

    @property
    def symbol_counts(self) -> np.ndarray:
        return np.concatenate(
            [[self.n_ends + 1], self.counts[: self.n_modelled] + 1, self.ending_shares]
        )

    def read(
        self, words: TokenizedTexts, context_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct word's rank (-1 if absent) and each token's context and symbol, including end tokens."""
        ranks = lookup_indices(self.words, words.distinct)
        is_modelled = (ranks >= 0) & (ranks < self.n_modelled)
        symbols = (
            1
            + np.where(
                is_modelled, ranks, self.n_modelled + _hash_suffixes(words.distinct)
            )
        ).astype(np.int32)
        targets = np.insert(symbols[words.index], words.bounds[1:], END_TOKEN_ID)
        # Left-pad each text with end tokens so that contexts never cross text boundaries.
        contexts = [np.roll(targets, 1)]
        while len(contexts) < context_size:
            contexts.append(
                np.where(
                    contexts[0] == END_TOKEN_ID, END_TOKEN_ID, np.roll(contexts[-1], 1)
                )
            )
        return ranks, np.stack(contexts, axis=1), targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` holds each training ``word`` and its ``count``. Totals include the end token."""

    word_counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinearModel
    n_tokens: int
    n_distinct: int


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count and train on every token. A null text is a single end token, and rows are not deduplicated.

    With no input rows, the model keeps its smoothed initial state. Counts are exact. The learned weights depend
    slightly on how the input is partitioned, since each partition trains its own replica.
    """
    texts = documents.select(text_to_binary().alias("text"))
    partial_counts = map_text_batches(
        texts, _count_words, "word BINARY, ending INT, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    vocabulary, n_tokens, n_distinct = _build_vocabulary(counts, settings)
    network = LogBilinearModel(
        vocabulary.symbol_counts,
        settings.context_size,
        settings.dimension,
        settings.n_classes,
        settings.seed,
    )
    # Use smaller batches for a small corpus so that training still runs a few thousand steps.
    batch_size = int(np.clip(n_tokens // 2048, 16, 4096))
    for round_idx in range(settings.n_passes * settings.n_shifts):
        round_texts = texts.filter(
            pmod(xxhash64("text"), lit(settings.n_shifts))
            == round_idx % settings.n_shifts
        )
        network.state = _train_and_average_replicas(
            round_texts, vocabulary, network, settings, batch_size, round_idx
        )
    return LanguageModel(
        counts.select("word", "count"), vocabulary, network, n_tokens, n_distinct
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``unigram_score`` and ``score``.

    Both scores are log10 probabilities of the whole text, under the add-one smoothed unigram model and the neural
    model respectively. A null or empty text is a single end token. Rows with a null or duplicate id are scored separately.
    """
    vocabulary = model.vocabulary
    network = model.network
    get_model = broadcast_lazy(documents.sparkSession, lambda: (vocabulary, network))
    sums = apply_text_udf(
        documents,
        lambda texts: _score_texts(texts, *get_model()),
        PARTIAL_SCORES_SCHEMA,
    ).alias("sums")
    # Materialize the row ids before using them as a join key, since task retries could assign different ones.
    with_row_ids = documents.select("doc_id", sums).select(
        monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
    )
    partial_scores = materialize(with_row_ids, "partial-scores")

    rare_words = partial_scores.select("row", inline("rare")).join(
        hint_sort_merge_join(model.word_counts), "word"
    )
    rare_sums = rare_words.groupBy("row").agg(
        F.sum("times").alias("n_rare"),
        F.sum(col("times") * log10(col("count") + 1)).alias("log_rare"),
    )
    log_rare = coalesce("log_rare", lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return partial_scores.join(hint_sort_merge_join(rare_sums), "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (col("log_counts") + log_rare - col("n_tokens") * log_total).alias(
            "unigram_score"
        ),
        (col("log_model") + log_rare).alias("score"),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash each word's trailing bytes, which are a strong signal of its language and morphology."""
    data, offsets = byte_view(words)
    suffixes = np.zeros(len(words), np.uint32)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return (suffixes * np.uint32(0x9E3779B1) >> 32 - SUFFIX_HASH_BITS).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each batch. The end token is the empty word, in its own suffix bucket."""
    for texts in (batch["text"] for batch in batches):
        words = split_on_whitespace(texts)
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [words.distinct.cast(texts.type), pa.array([b""], texts.type)]
                ),
                "ending": np.append(
                    _hash_suffixes(words.distinct), np.int32(N_SUFFIX_BUCKETS)
                ),
                "count": np.append(np.bincount(words.index), len(texts)),
            }
        )


def _build_vocabulary(
    counts: DataFrame, settings: ModelSettings
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary and the total and distinct token counts. All data collected to the driver is bounded."""
    n_tokens, n_distinct = np.zeros((2, N_SUFFIX_BUCKETS + 1), np.int64)
    for suffix_bucket, *totals in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        n_tokens[suffix_bucket], n_distinct[suffix_bucket] = totals

    # N tokens have fewer than sqrt(2N) distinct word counts, so the cutoff can be found without sorting the words.
    eligible_words = counts.filter(length("word").between(1, 64))
    min_count, cumulative_words = 1, 0
    for count, n_words in sorted(
        eligible_words.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words > max(settings.n_broadcast_words, settings.n_words):
            min_count = count + 1
            break
    top_words = eligible_words.filter(col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])

    modelled_words = top_words[: settings.n_words]
    suffix_counts = (n_tokens + n_distinct + 1)[:N_SUFFIX_BUCKETS]
    np.subtract.at(
        suffix_counts,
        modelled_words["ending"].to_numpy(),
        modelled_words["count"].to_numpy() + 1,
    )
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    vocabulary = Vocabulary(
        words,
        top_words["count"].to_numpy(),
        len(modelled_words),
        int(n_tokens[N_SUFFIX_BUCKETS]),
        suffix_counts,
    )
    return vocabulary, int(n_tokens.sum()), int(n_distinct.sum())


def _train_and_average_replicas(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: LogBilinearModel,
    settings: ModelSettings,
    batch_size: int,
    round_idx: int,
) -> np.ndarray:
    """Train one replica per task and return the token-weighted mean state. State shards are averaged in parallel."""
    get_model = broadcast_lazy(texts.sparkSession, lambda: (vocabulary, network))

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_vocabulary, initial_network = get_model()
        replica = copy.deepcopy(initial_network)
        n_tokens = 0
        rng = np.random.default_rng(
            [settings.seed, round_idx, TaskContext.get().partitionId()]
        )
        for batch_texts in (batch["text"] for batch in batches):
            _, contexts, targets = task_vocabulary.read(
                split_on_whitespace(batch_texts), settings.context_size
            )
            for minibatch in np.array_split(
                rng.permutation(len(targets)), math.ceil(len(targets) / batch_size)
            ):
                replica.learn(
                    contexts.take(minibatch, axis=0),
                    targets[minibatch],
                    settings.n_noise,
                    settings.learning_rate,
                    rng,
                )
            n_tokens += len(targets)
        if n_tokens:
            shards = [
                shard.tobytes()
                for shard in np.array_split(replica.state.ravel(), N_STATE_SHARDS)
            ]
            weights = [n_tokens] * N_STATE_SHARDS
            yield pa.record_batch(
                {"section": range(N_STATE_SHARDS), "weight": weights, "values": shards}
            )

    def average_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_weight = 0.0, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sum += (
                np.frombuffer(row["values"], np.float32).astype(float) * row["weight"]
            )
            total_weight += row["weight"]
        yield pa.record_batch(
            {
                "section": [row["section"]],
                "values": [(weighted_sum / total_weight).astype("f4").tobytes()],
            }
        )

    replica_shards = map_text_batches(
        texts, train_replica, "section BIGINT, weight BIGINT, values BINARY"
    )
    shard_means = sorted(
        replica_shards.groupBy("section")
        .applyInArrow(average_shard, "section BIGINT, values BINARY")
        .collect()
    )
    if not shard_means:
        return network.state
    return np.concatenate(
        [np.frombuffer(values, np.float32) for _, values in shard_means]
    ).reshape(network.state.shape)


def _score_texts(
    texts: pa.Array, vocabulary: Vocabulary, network: LogBilinearModel
) -> pa.Array:
    """Return each text's partial scores, treating out-of-vocabulary (OOV) words as unseen, along with those words."""
    words = split_on_whitespace(texts)
    ranks, contexts, targets = vocabulary.read(words, network.context_size)
    text_indices = words.owners
    in_vocabulary = ranks >= 0

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, distinct_word_values[words.index], len(texts))

    log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + 1)
    within_bucket_log_probs = log_counts - np.log10(
        vocabulary.ending_shares[_hash_suffixes(words.distinct)]
    )
    within_bucket_log_probs[in_vocabulary & (ranks < vocabulary.n_modelled)] = 0
    text_offsets = words.bounds[:-1] + np.arange(len(texts))
    symbol_log_probs = np.add.reduceat(
        network.log_probabilities(contexts, targets), text_offsets
    ) / math.log(10)

    oov_positions = np.flatnonzero(~in_vocabulary[words.index])
    text_word_pairs, pair_counts = np.unique(
        text_indices[oov_positions] << 32 | words.index[oov_positions],
        return_counts=True,
    )
    rare_words = struct_array(
        word=words.distinct.take(text_word_pairs & 0xFFFFFFFF).cast(texts.type),
        times=pair_counts.astype(np.int32),
    )
    return struct_array(
        n_tokens=words.counts + 1,
        n_known=sum_per_text(in_vocabulary).astype(np.int64) + (vocabulary.n_ends > 0),
        log_counts=sum_per_text(log_counts) + math.log10(vocabulary.n_ends + 1),
        log_model=symbol_log_probs + sum_per_text(within_bucket_log_probs),
        rare=pa.ListArray.from_arrays(
            np.searchsorted(text_word_pairs >> 32, np.arange(len(texts) + 1)),
            rare_words,
        ),
    )
