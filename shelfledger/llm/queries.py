"""Queries that run each operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from shelfledger.llm.decontamination import find_benchmark_items
from shelfledger.llm.embedding_dedup import group_similar_vectors
from shelfledger.llm.language_model import score_documents, train_language_model
from shelfledger.llm.license_templates import LICENSE_FAMILY_TEMPLATES, TEMPLATES
from shelfledger.llm.licenses import scan_licenses
from shelfledger.llm.packing import pack_documents
from shelfledger.llm.simhash import group_near_duplicates
from shelfledger.llm.token_counts import count_tokens
from shelfledger.llm.token_files import read_token_files, write_token_files
from shelfledger.llm.token_ids import resolve_tokenizer_path
from shelfledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shelfledger.llm.url_examples import generate_seed_examples
from shelfledger.llm.url_filter import UrlRule, classify_urls, train_url_model
from shelfledger.sources.tables import table_path
from shelfledger.workspace import create_scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models, holding out one of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the matching URL rule, falling back to the classifier."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        train_url_model(generate_seed_examples(spark)),
        URL_RULES,
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes. The base columns cover only the three family names."""
    scan_results = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    family_indices = [
        TEMPLATES.index(template) for template in LICENSE_FAMILY_TEMPLATES
    ]

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return scan_results.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(family_indices))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or each chunk of a long one, in 4096-token training sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TRAINING_TOKENIZER),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(documents, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the representative to keep from each group."""
    groups = group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out the labels from one of five folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity(documents, data_dir)).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1024-token context limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, then read back each document's location and checksum."""
    path = f"{create_scratch_folder(spark, 'token-files')}/blocks"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TRAINING_TOKENIZER),
    )
    return read_token_files(spark, path, with_ids=False)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def fit_toxicity(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~_in_fold(0, of=5)))


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Rows with a null ID belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
