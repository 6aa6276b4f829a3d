"""Detect license names and notices in documents by diagonal voting, using only built-in Spark functions.

Each document's word n-grams are hashed and joined to the template n-grams. Each hit votes for its diagonal,
defined as the document position minus the template position. An exact copy puts all its votes on one
diagonal. Each inserted or deleted word shifts the remaining votes to an adjacent diagonal, so neighboring
diagonals are merged. Candidate spans with enough votes are verified by word-level edit distance to the template.
"""

import math
import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    exists,
    explode,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from shelfledger.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Each template uses the largest n-gram size that does not exceed its word count.
NGRAM_SIZES = (2, 3)
WORDS_PER_CHUNK = 256
MAX_TEMPLATE_CHARS = 50_000
MAX_TOTAL_TEMPLATE_CHARS = 2_000_000


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and matched ``spans``, sorted by position.

    Each span has a zero-based ``first_word`` and ``last_word``, the ``template`` index, its ``label`` and a
    ``score`` of at most 1. Matching ignores ASCII case and punctuation. When fuzzy-match spans overlap, only
    the best are kept. Null or empty text yields no words and no spans. Rows with the same ID and text are
    deduplicated; all other rows remain separate, even if their IDs are null or equal. The only shuffle contains
    the n-gram hits and one row per document.
    """
    template_df = _build_template_table(documents.sparkSession, templates)
    hits = _hits(
        documents,
        template_df,
        reach=max(_count_template_words(t) + _max_edits(t) for t in templates),
    )
    spans = _verify_candidates(
        _merge_diagonals(
            _count_diagonal_votes(hits), max_drift=max(map(_max_edits, templates))
        ),
        template_df,
    )
    doc_spans = spans.groupBy("document").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return doc_spans.select(
        "document.doc_id",
        "document.n_words",
        _resolve_overlapping_spans("spans").alias("spans"),
    )


def _words(text_col: str) -> Column:
    lowercased = translate(
        col(text_col).cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


def _hash_ngram(words_col: str, position: Column, ngram_size: int) -> Column:
    return xxhash64(
        lit(ngram_size), *(get(words_col, position + i) for i in range(ngram_size))
    )


def _count_template_words(template: Template) -> int:
    return len(re.findall(WORD_PATTERN, template.text.lower()))


def _max_edits(template: Template) -> int:
    return math.floor((1 - template.min_score) * _count_template_words(template) + 1e-9)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a DataFrame with one row per template. Size limits are enforced because it is broadcast."""
    sizes = [len(template.text) for template in templates]
    if (
        not sizes
        or max(sizes) > MAX_TEMPLATE_CHARS
        or sum(sizes) > MAX_TOTAL_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Give templates of up to {MAX_TEMPLATE_CHARS} characters, {MAX_TOTAL_TEMPLATE_CHARS} in all."
        )
    if any(
        _count_template_words(template) < min(NGRAM_SIZES) for template in templates
    ):
        raise ValueError(f"A template needs at least {min(NGRAM_SIZES)} words.")
    rows = [
        struct(
            lit(t.label).alias("label"),
            lit(t.text).alias("text"),
            lit(max_edits).alias("max_edits"),
        )
        for t, max_edits in zip(templates, map(_max_edits, templates))
    ]
    df = spark.range(1, numPartitions=1).select(
        posexplode(array(*rows)).alias("template", "given")
    )
    df = df.select(
        "template",
        "given.label",
        "given.max_edits",
        _words("given.text").alias("wording"),
    )
    return df.withColumn("width", least(size("wording"), lit(max(NGRAM_SIZES))))


def _hits(documents: DataFrame, template_df: DataFrame, reach: int) -> DataFrame:
    """Return the document n-grams that match a template. Position 0 is always kept so no document is dropped.

    The first hit in each consecutive run stores in ``nearby`` all the words that a span around its diagonal can
    cover, so verification needs no join back to the text. ``reach`` is the maximum span length in words.
    """
    template_positions = explode(
        sequence(lit(0), size("wording") - col("width"))
    ).alias("place")
    ngram_hash = coalesce(
        *(
            when(col("width") == n, _hash_ngram("wording", col("place"), n))
            for n in NGRAM_SIZES
        )
    )
    template_ngrams = template_df.select("*", template_positions).select(
        ngram_hash.alias("gram"),
        "template",
        "place",
        "max_edits",
        size("wording").alias("length"),
        get("wording", col("place") - 1).alias("word_before"),
    )

    # Chunk the text before exploding so that no exploded row carries all the words of a long document.
    tokenized = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), _words("text").alias("words")
    )
    keyed_docs = tokenized.select(
        struct(
            "doc_id", "text_hash", size("words").cast("long").alias("n_words")
        ).alias("document"),
        greatest(size("words") - 1, lit(0)).alias("last"),
        "words",
    )
    stride = max(WORDS_PER_CHUNK, reach)

    def build_chunk(chunk_start: Column) -> Column:
        offset = greatest(chunk_start - reach, lit(0))
        words = F.slice("words", offset + 1, chunk_start - offset + stride + reach)
        return struct(
            chunk_start.alias("first"), offset.alias("offset"), words.alias("words")
        )

    chunk_array = transform(sequence(lit(0), "last", lit(stride)), build_chunk)
    chunks = keyed_docs.select("document", "last", inline_outer(chunk_array))
    positions = explode(sequence("first", least("last", col("first") + stride - 1)))
    position = col("position")
    offset = col("offset")
    max_edits = col("max_edits")
    ngram_hashes = explode(
        array(*(_hash_ngram("words", position - offset, n) for n in NGRAM_SIZES))
    )
    doc_ngrams = chunks.withColumn("position", positions).withColumn(
        "gram", ngram_hashes
    )

    hits = doc_ngrams.join(broadcast(template_ngrams), "gram", "left").filter(
        col("template").isNotNull() | (position == 0)
    )
    diagonal = position - col("place")
    start = greatest(diagonal - max_edits, lit(0))
    end = diagonal + col("length") + max_edits
    continues_run = coalesce(
        get("words", position - offset - 1) == col("word_before"), lit(False)
    )
    nearby = when(~continues_run, F.slice("words", start - offset + 1, end - start))
    return hits.select(
        "document",
        "template",
        "max_edits",
        "place",
        diagonal.alias("diagonal"),
        nearby.alias("nearby"),
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Aggregate votes and context words by diagonal, counting at most one vote per template position."""
    distinct_hits = hits.repartition("document").distinct()
    return distinct_hits.groupBy("document", "template", "max_edits", "diagonal").agg(
        count("*").alias("votes"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.first("nearby", ignorenulls=True).alias("nearby"),
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each peak diagonal (a local maximum in votes) with its neighbors.

    Neighbors are diagonals within the template's ``max_edits``, which is at most ``max_drift``.
    """
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    stats = struct(
        "votes",
        (-col("diagonal")).alias("earliness"),
        "diagonal",
        "first_place",
        "last_place",
    )
    window_stats = collect_list(stats).over(window.rangeBetween(-max_drift, max_drift))
    neighbors = F.filter(
        window_stats,
        lambda other: F.abs(other["diagonal"] - col("diagonal")) <= col("max_edits"),
    )
    peaks = diagonals.withColumn("near", neighbors).filter(
        array_max("near")["diagonal"].eqNullSafe(col("diagonal"))
    )
    return peaks.select(
        "document",
        "template",
        aggregate(
            "near.votes", lit(0).cast("long"), lambda acc, votes: acc + votes
        ).alias("votes"),
        array_min(arrays_zip("near.first_place", "near.diagonal"))["diagonal"].alias(
            "first_diagonal"
        ),
        array_max(arrays_zip("near.last_place", "near.diagonal"))["diagonal"].alias(
            "last_diagonal"
        ),
        "diagonal",
        "first_place",
        "last_place",
        "nearby",
    )


def _verify_candidates(candidates: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return a ``span`` for each candidate, or null if it is not within the template's maximum edit distance."""
    joined = candidates.join(broadcast(template_df), "template", "left")
    length = size("wording")
    diagonal = col("diagonal")
    start = greatest(diagonal - col("max_edits"), lit(0))

    def encode_words(words_col: str) -> Column:
        """Encode each word as one character. Words not in the template share a placeholder character."""
        codes = transform(
            words_col, lambda word: F.hex(array_position("wording", word) + 0x1000)
        )
        return decode(unhex(array_join(codes, "")), "UTF-16BE")

    def edit_distance(first: Column, last: Column, pattern: Column) -> Column:
        return levenshtein(
            substr("letters", first - start + 1, last - first + 1), pattern
        )

    def find_best_boundary(
        boundaries: Column, distance_fn: Callable[[Column], Column], estimate: Column
    ) -> Column:
        def sort_key(boundary: Column) -> Column:
            return struct(
                distance_fn(boundary).alias("edits"),
                F.abs(boundary - estimate).alias("shift"),
                boundary.alias("edge"),
            )

        return when(
            isnotnull("letters"), array_min(transform(boundaries, sort_key))["edge"]
        )

    # One edit invalidates at most n n-grams, so a candidate with fewer votes than this cannot match.
    has_min_votes = col("votes") >= length + 1 - col("width") * (col("max_edits") + 1)
    encoded = joined.withColumns(
        {
            "letters": when(has_min_votes, encode_words("nearby")),
            "pattern": when(has_min_votes, encode_words("wording")),
        }
    )

    # Edits near a boundary leave no votes there, so choose each boundary to minimize edits outside the peak's hits.
    prefix = left("pattern", "first_place")
    suffix = substr("pattern", col("last_place") + 1)
    first_hit = diagonal + col("first_place")
    last_hit = diagonal + col("last_place")
    starts = sequence(start, first_hit)
    ends = sequence(last_hit, start + size("nearby") - 1)
    aligned = encoded.withColumns(
        {
            "first": find_best_boundary(
                starts,
                lambda first: edit_distance(first, first_hit - 1, prefix),
                col("first_diagonal"),
            ),
            "last": find_best_boundary(
                ends,
                lambda last: edit_distance(last_hit, last, suffix),
                col("last_diagonal") + length - 1,
            ),
        }
    )
    span = struct(
        col("first").cast("long").alias("first_word"),
        col("last").cast("long").alias("last_word"),
        "template",
        "label",
        (1 - col("edits") / length).alias("score"),
        when(col("max_edits") > 0, length - 2 * col("edits")).alias("weight"),
    )
    scored = aligned.withColumn(
        "edits", edit_distance(col("first"), col("last"), col("pattern"))
    )
    return scored.select(
        "document", when(col("edits") <= col("max_edits"), span).alias("span")
    )


def _resolve_overlapping_spans(spans_col: str) -> Column:
    """Drop spans that overlap one with a higher weight, since similar notices can match the same text.

    The weight favors spans with more matching words. Exact phrases have a null weight and are always kept.
    """

    def has_better_overlap(span: Column) -> Column:
        return exists(
            spans_col,
            lambda other: coalesce(other["weight"] > span["weight"], lit(False))
            & (other["first_word"] <= span["last_word"])
            & (other["last_word"] >= span["first_word"]),
        )

    best_spans = F.filter(
        spans_col, lambda span: span["weight"].isNull() | ~has_better_overlap(span)
    )
    return transform(best_spans, lambda span: span.dropFields("weight"))
