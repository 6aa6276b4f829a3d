"""Toxicity scoring for documents, based on fuzzy lexicon matching and the context of each match.

The lexicon combines a seed list with terms and stems learned from labelled documents, in any language. Each match is
weighted by its context: it counts as a mention when quoted or near a reporting word, and as targeted abuse when
near a second-person word. A logistic regression converts the weighted matches into a score.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    substring,
    xxhash64,
)

from shelfledger.llm.batches import (
    apply_text_udf,
    map_text_batches,
    broadcast_lazy,
    text_to_binary,
)
from shelfledger.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from shelfledger.llm.words import (
    WordCache,
    TokenizedTexts,
    decode_utf8,
    extract_normalized_words,
)
from shelfledger.operators.skew import broadcast_if_small
from shelfledger.workspace import materialized

# Common English insults.
SEED_TERMS = """
    asshole bastard bitch clown cretin dickhead disgusting dumbass fuck fucker fucking idiot imbecile jackass
    loser moron pathetic retard scum scumbag shithead slut stupid trash whore worthless
""".split()
# Context cues for reported speech and for direct address.
REPORTING_WORDS = "called calling insult quote quoted said says slur term word wrote sagte zitat dit mot dijo".split()
SECOND_PERSON_WORDS = "you your yourself youre dich dein toi vous eres".split()
# Characters that replace letters in obfuscated words.
OBFUSCATION_CHARS = b"*@$!"

CUE_WINDOW_WORDS = 3
QUOTE_WINDOW_WORDS = 25
PASSAGE_WORDS = 200
SECOND_PERSON_FACTOR = 2.5
MISSPELLED_WEIGHT = 0.7
MAX_EXAMPLES = 50_000
MIN_ATTRIBUTION = 0.1
MIN_ATTRIBUTION_PER_EXAMPLE = 0.02
MIN_STEM_LENGTH = 4
# Smoothing pseudo-count: the number of observed fuzzy matches that carries as much weight as the prior.
FUZZY_MATCH_PRIOR_COUNT = 4
# Prior means for the intercept and the four features of `ToxicityFeatureExtractor.measure`. Training starts here.
PRIOR_COEFFICIENTS = (-4.0, 0.0, 3.0, 2.5, 0.3)


@dataclass(frozen=True)
class Term:
    """A lexicon entry with weights for exact matches and for those within ``max_edits``. A stem matches any suffix."""

    text: str
    weight: float
    misspelled_weight: float
    max_edits: int
    is_stem: bool = False


def seed_lexicon(words: Sequence[str] = SEED_TERMS) -> tuple[Term, ...]:
    return tuple(
        Term(word, 1.0, MISSPELLED_WEIGHT, allowed_edits(word)) for word in words
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and coefficients. ``harmless`` lists benign words that resemble a term. The defaults need no labels."""

    terms: tuple[Term, ...] = field(default_factory=seed_lexicon)
    harmless: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Learn terms and coefficients from at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are dropped, and an id with both labels is
    toxic. Identical examples are deduplicated. With no examples, returns the seed lexicon and default coefficients.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = documents.select("doc_id", text_to_binary().alias("text")).join(
        broadcast_if_small(sampled), "doc_id"
    )
    with materialized(
        labelled.select("text", "toxic").distinct(), "examples"
    ) as examples:
        batch_counts = map_text_batches(
            examples,
            _count_document_frequencies,
            "word STRING, n_toxic BIGINT, n_clean BIGINT",
        )
        with materialized(_sum_word_counts(batch_counts), "example-words") as words:
            learned = [
                term
                for term in _learn_terms(examples, words)
                if term.text not in seed_terms
            ]
            # Order sets precedence: a word that matches both a term and a stem resolves to whichever comes first.
            learned = sorted(
                learned + _learn_stems(words, learned),
                key=lambda term: (-term.weight, term.text),
            )
            model = _calibrate_fuzzy_matches(words, seed_lexicon(seed_terms), learned)
        return replace(model, coefficients=_fit_coefficients(examples, model))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, computed from the text alone and without a shuffle.

    Null or empty text gets the same score as text with no matches. Rows with a null or duplicate id are still scored.
    """
    return documents.select("doc_id", _score(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``."""
    return documents.filter(_score(documents, model) < threshold)


class ToxicityFeatureExtractor:
    """Finds lexicon matches in texts and weights them by context."""

    def __init__(self, model: ToxicityModel):
        self._terms = model.terms
        self._lexicon = _build_lexicon(model.terms)
        self._harmless = pa.array(model.harmless, pa.large_string())
        self._weights = WordCache(self._weigh)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: an intercept and four log-scaled features, which are the total abuse weight,
        the maximum in any passage, the rate per 100 words, and the weight of mentions.
        """
        words = extract_normalized_words(texts, OBFUSCATION_CHARS)
        weights = self._weights(words.distinct).to_numpy()[words.index]
        hits = np.flatnonzero(weights)
        text_ids = np.searchsorted(words.bounds, hits, side="right") - 1
        is_mention = _is_quoted(words, hits, text_ids) | _has_cue(
            words, hits, text_ids, REPORTING_WORDS
        )
        boost = np.where(
            _has_cue(words, hits, text_ids, SECOND_PERSON_WORDS),
            SECOND_PERSON_FACTOR,
            1,
        )
        abuse = weights[hits] * boost * ~is_mention

        cumulative = np.append(0, np.cumsum(abuse, dtype=float))
        passage_ends = np.searchsorted(
            hits, np.minimum(hits + PASSAGE_WORDS, words.bounds[text_ids + 1])
        )
        passage_max = np.zeros(len(texts))
        np.maximum.at(passage_max, text_ids, cumulative[passage_ends] - cumulative[:-1])
        total, mentions = (
            np.bincount(text_ids, values, len(texts))
            for values in (abuse, weights[hits] * is_mention)
        )
        features = np.log1p(
            [total, passage_max, 100 * total / (words.counts + 50), mentions]
        )
        return np.column_stack([np.ones(len(texts)), *features])

    def _weigh(self, words: pa.Array) -> pa.Array:
        strings = decode_utf8(words)
        term_ids, edits = self._lexicon.match(strings)
        matched = np.flatnonzero(term_ids >= 0)
        is_harmless = pc.is_in(strings.take(matched), self._harmless).to_pylist()
        weights = np.zeros(len(words), np.float32)
        for i, harmless in zip(matched, is_harmless):
            term = self._terms[term_ids[i]]
            weights[i] = (
                term.weight
                if not edits[i]
                else 0 if harmless else term.misspelled_weight ** edits[i]
            )
        return pa.array(weights)


def _build_lexicon(terms: Sequence[Term]) -> FuzzyLexicon:
    stem_ids = [i for i, term in enumerate(terms) if term.is_stem]
    return FuzzyLexicon(
        [term.text for term in terms], [term.max_edits for term in terms], stem_ids
    )


def _has_cue(
    words: TokenizedTexts, hits: np.ndarray, text_ids: np.ndarray, cues: Sequence[str]
) -> np.ndarray:
    """Return whether each hit has one of ``cues`` within ``CUE_WINDOW_WORDS`` words, in the same text."""
    first = words.bounds[text_ids]
    last = words.bounds[text_ids + 1] - 1
    window = np.clip(
        hits + np.arange(-CUE_WINDOW_WORDS, CUE_WINDOW_WORDS + 1)[:, None], first, last
    )
    is_cue = pc.is_in(
        words.distinct.take(words.index[window.ravel()]),
        pa.array(cues, pa.large_binary()),
    )
    return is_cue.to_numpy(zero_copy_only=False).reshape(window.shape).any(axis=0)


def _is_quoted(
    words: TokenizedTexts, hits: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return whether each hit is enclosed by quotes that are both within ``QUOTE_WINDOW_WORDS``, in the same text."""
    data = words.data
    # Match the ASCII double quote and the last UTF-8 byte of guillemets and curly double quotes.
    is_quote_char = data == ord('"')
    is_quote_char[1:] |= (data[:-1] == 0xC2) & ((data[1:] == 0xAB) | (data[1:] == 0xBB))
    is_quote_char[2:] |= (
        (data[:-2] == 0xE2)
        & (data[1:-1] == 0x80)
        & (data[2:] >= 0x9C)
        & (data[2:] <= 0x9E)
    )
    quotes = np.flatnonzero(is_quote_char)
    first, end = (
        np.searchsorted(quotes, words.text_bounds[text_ids + offset])
        for offset in (0, 1)
    )
    next_quote = np.searchsorted(quotes, words.starts[hits])
    enclosed = np.flatnonzero(((next_quote - first) % 2 == 1) & (next_quote < end))
    opening, closing = (
        np.searchsorted(words.starts, quotes[next_quote[enclosed] + offset])
        for offset in (-1, 0)
    )
    is_quoted = np.zeros(len(hits), bool)
    is_quoted[enclosed] = (
        np.maximum(hits[enclosed] - opening, closing - hits[enclosed])
        <= QUOTE_WINDOW_WORDS
    )
    return is_quoted


def _apply_feature_extractor(
    df: DataFrame, model: ToxicityModel, postprocess: Callable, result_type: str
) -> Column:
    get_extractor = broadcast_lazy(
        df.sparkSession, lambda: ToxicityFeatureExtractor(model)
    )
    return apply_text_udf(
        df,
        lambda texts: pa.array(postprocess(get_extractor().measure(texts))),
        result_type,
    )


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    coefficients = np.array(model.coefficients)
    return _apply_feature_extractor(
        documents, model, lambda features: _sigmoid(features @ coefficients), "DOUBLE"
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield each batch with its distinct words and a packed ``row << 32 | word`` key for every occurrence."""
    for batch in batches:
        words = extract_normalized_words(batch["text"], OBFUSCATION_CHARS)
        yield batch, words.distinct.cast(pa.string()), words.owners << 32 | words.index


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, words, occurrences in _iter_word_occurrences(batches):
        row_ids, word_ids = np.divmod(
            np.unique(occurrences, return_counts=True)[0], 1 << 32
        )
        n_toxic = np.bincount(
            word_ids[batch["toxic"].to_numpy()[row_ids] > 0], minlength=len(words)
        )
        n_clean = np.bincount(word_ids, minlength=len(words)) - n_toxic
        yield pa.record_batch({"word": words, "n_toxic": n_toxic, "n_clean": n_clean})


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, words, occurrences in _iter_word_occurrences(batches):
        pairs, counts = np.unique(occurrences, return_counts=True)
        row_ids, word_ids = np.divmod(pairs, 1 << 32)
        yield pa.record_batch(
            {
                "example": batch["example"].take(row_ids),
                "word": words.take(word_ids),
                "times": counts,
            }
        )


def _learn_terms(examples: DataFrame, words: DataFrame) -> list[Term]:
    """Return the words that occur almost only in toxic examples and are not explained away by other such words.

    Each toxic example splits one unit of attribution among its candidate words, in proportion to their attribution
    from the previous iteration. A real toxic term accumulates a lot across many examples. A word that occurs by
    chance in a few examples, or in near-duplicates of one, gets almost none. A term needs at least 0.1 units, which
    limits the result to ten terms per example.
    """
    candidates = _find_toxic_candidates(words).filter(F.length("word") <= 40)
    toxic = examples.filter(col("toxic") > 0).select(
        xxhash64("text").alias("example"), "text"
    )
    term_freqs = map_text_batches(
        toxic, _count_term_frequencies, "example BIGINT, word STRING, times BIGINT"
    )
    with materialized(
        term_freqs.join(broadcast_if_small(candidates.select("word")), "word"),
        "suspects",
    ) as term_freqs:
        score, attributions = col("blame"), _compute_attribution(
            term_freqs.withColumn("blame", lit(1.0))
        )
        for _ in range(2):
            attributions = _compute_attribution(
                term_freqs.join(broadcast_if_small(attributions), "word")
            )
        attributions = candidates.join(broadcast_if_small(attributions), "word")
        selected = attributions.filter(
            (score >= MIN_ATTRIBUTION)
            & (score >= MIN_ATTRIBUTION_PER_EXAMPLE * col("n_toxic"))
        )
        return [
            Term(row.word, row.weight, 0.0, min(allowed_edits(row.word), 1))
            for row in selected.collect()
        ]


def _learn_stems(words: DataFrame, learned: Sequence[Term]) -> list[Term]:
    """Learn stems from the common prefixes of learned terms, so that unseen inflections of an insult also match.

    A prefix is evaluated only on words other than the learned terms, which were selected for looking toxic and would
    bias it. There are fewer stems than terms.
    """
    texts = sorted(term.text for term in learned)
    common_prefixes = sorted(
        {
            stem
            for pair in pairwise(texts)
            if len(stem := commonprefix(pair)) >= MIN_STEM_LENGTH
        }
    )
    if not common_prefixes:
        return []
    terms, stems = (
        broadcast(words.sparkSession.createDataFrame(pa.table({"word": values})))
        for values in (texts, common_prefixes)
    )
    prefixes = array_distinct(
        array(
            *(substring("word", 1, length) for length in set(map(len, common_prefixes)))
        )
    )
    prefix_counts = words.join(terms, "word", "left_anti").select(
        explode(prefixes).alias("word"), "n_toxic", "n_clean"
    )
    toxic_stems = _find_toxic_candidates(
        _sum_word_counts(prefix_counts.join(stems, "word"))
    )
    return [
        Term(row.word, row.weight, 0.0, 0, is_stem=True)
        for row in toxic_stems.collect()
    ]


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )


def _find_toxic_candidates(words: DataFrame) -> DataFrame:
    """Return the words associated with toxic examples, with a ``weight`` that approaches 1 as evidence grows."""
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    candidates = words.filter((n_toxic >= 2) & (n_toxic >= 4 * n_clean))
    return candidates.withColumn("weight", n_toxic / (n_toxic + n_clean + 2))


def _compute_attribution(term_freqs: DataFrame) -> DataFrame:
    weighted_count = col("times") * col("blame")
    shares = term_freqs.withColumn(
        "share",
        weighted_count / F.sum(weighted_count).over(Window.partitionBy("example")),
    )
    return shares.groupBy("word").agg(F.sum("share").alias("blame"))


def _calibrate_fuzzy_matches(
    words: DataFrame, seeds: Sequence[Term], learned: Sequence[Term]
) -> ToxicityModel:
    """Calibrate misspelling weights on the training words that are within a few edits of a term.

    A fuzzy match is harmless if it occurs in at least as many clean examples as toxic ones. The more of a term's
    observed matches are harmless, the lower the weight of its unseen ones. Learned terms with few observed matches
    are smoothed towards the pooled rate of all learned terms, which reflects how close words are by edit distance
    in the training languages.
    """
    terms = (*seeds, *learned)
    get_lexicon = broadcast_lazy(words.sparkSession, lambda: _build_lexicon(terms))

    @arrow_udf("BIGINT")
    def fuzzy_match_term(strings: pa.Array) -> pa.Array:
        term_ids, edits = get_lexicon().match(strings)
        return pa.array(term_ids, mask=edits == 0)

    matches = (
        words.withColumn("term", fuzzy_match_term("word"))
        .filter(col("term").isNotNull())
        .toArrow()
    )
    term_ids = matches["term"].to_numpy()
    is_harmless = matches["n_clean"].to_numpy() >= matches["n_toxic"].to_numpy()
    n_seen, n_harmful = (
        np.bincount(ids, minlength=len(terms))
        for ids in (term_ids, term_ids[~is_harmless])
    )
    is_seed = np.arange(len(terms)) < len(seeds)
    pooled_rate = _smoothed_toxic_rate(
        n_harmful[~is_seed].sum(), n_seen[~is_seed].sum(), MISSPELLED_WEIGHT
    )
    rates = _smoothed_toxic_rate(
        n_harmful, n_seen, np.where(is_seed, MISSPELLED_WEIGHT, pooled_rate)
    )
    calibrated = [
        replace(term, misspelled_weight=term.weight * rate)
        for term, rate in zip(terms, rates.tolist())
    ]
    return ToxicityModel(
        tuple(calibrated), tuple(matches["word"].filter(is_harmless).to_pylist())
    )


def _smoothed_toxic_rate(
    n_harmful: np.ndarray, n_seen: np.ndarray, prior_rate: np.ndarray | float
) -> np.ndarray:
    return (n_harmful + FUZZY_MATCH_PRIOR_COUNT * prior_rate) / (
        n_seen + FUZZY_MATCH_PRIOR_COUNT
    )


def _fit_coefficients(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit Gaussian prior around the default coefficients."""
    features_col = _apply_feature_extractor(examples, model, list, "ARRAY<DOUBLE>")
    training_data = examples.select(features_col.alias("measures"), "toxic").toArrow()
    prior = np.array(PRIOR_COEFFICIENTS)
    features = (
        training_data["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior))
    )
    is_toxic = training_data["toxic"].to_numpy() > 0
    coefficients = prior
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (scores - is_toxic) + coefficients - prior
        )
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
