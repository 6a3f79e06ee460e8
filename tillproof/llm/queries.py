"""Queries that run the corpus operators on a data directory, each taking (spark, data_dir).

The directory contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Queries
that train a model hold out one fold of the documents and flag it so accuracy can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillproof.llm import (
    context_mixing,
    language_id,
    sentence_pieces,
    toxicity,
    unigrams,
)
from tillproof.llm.decontamination import find_benchmark_matches
from tillproof.llm.jaccard_join import Similarity, find_similar_groups
from tillproof.llm.line_dedup import remove_duplicate_lines
from tillproof.llm.substring_dedup import remove_repeated_passages


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as text, mod ``num_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels of 75% of documents."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return remove_duplicate_lines(read_table(spark, data_dir)).select(
        "doc_id", size("removed_lines").cast("bigint").alias("n_removed_lines"), "text"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language and spans, training on 75% of documents."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of matched benchmark items and their maximum coverage per document."""
    docs = read_table(spark, data_dir)
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    result = docs.select("doc_id").join(match_stats, "doc_id", "left")
    result = result.fillna(0, ["n_items", "coverage"])
    return result.select(
        "doc_id", expr("n_items > 0").alias("contaminated"), "n_items", "coverage"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 over 4-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir), Similarity(shingle_words=4, threshold=0.85)
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = sentence_pieces.load_model(model_path)
    return sentence_pieces.encode(
        read_table(spark, data_dir), model, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return total and removed word counts and a digest of the kept text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and unigram models.

    Both models are trained on 80% of the documents.
    """
    docs = read_table(spark, data_dir)
    held_out = in_fold(1, 5)
    train_docs = docs.filter(~held_out)
    scored = context_mixing.score(docs, context_mixing.train(train_docs))
    return unigrams.score(scored, unigrams.count_tokens(train_docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )
