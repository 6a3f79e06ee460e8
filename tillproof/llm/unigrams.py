"""An exact unigram model, used as a baseline for language model scores.

Tokens are ASCII-lowercased words plus one end token per text. A bounded number of the most frequent
tokens is broadcast to keep hot keys out of the shuffle; the rest are looked up with a join.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tillproof.llm.arrays import item_sums, to_list_array, to_struct_array
from tillproof.llm.columns import temp_column_name, valid_text, with_struct_fields
from tillproof.llm.counting import count_values
from tillproof.llm.tasks import chunked_udf
from tillproof.llm.words import split_words
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize

_END_TOKEN = ""
_PSEUDOCOUNT = 0.5


def count_tokens(docs: DataFrame) -> DataFrame:
    """Materialize each token's ``value`` and ``count``. A null text yields only an end token."""

    def count_chunk(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        vocabulary, codes, _ = _tokenize(texts)
        return vocabulary, np.bincount(codes)

    return materialize(
        count_values(docs.select(valid_text()), count_chunk, "string"), "tokens"
    )


def score(
    docs: DataFrame, counts: DataFrame, max_broadcast_tokens: int = 1 << 18
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score``.

    Additive smoothing adds 0.5 to every known token and to one shared out-of-vocabulary token. Only
    tokens of up to 64 bytes are broadcast, and ``max_broadcast_tokens`` doesn't affect the result.
    """
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    short_tokens = counts.filter(octet_length("value") <= 64)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        get_most_frequent_tokens(short_tokens, max_broadcast_tokens)
    )

    def score_frequent(texts: pa.Array) -> pa.Array:
        (values, frequencies), (vocabulary, codes, offsets) = (
            broadcast_counts.value,
            _tokenize(texts),
        )
        token_counts = (
            frequencies.take(pc.index_in(vocabulary, values)).fill_null(0).to_numpy()
        )
        log_counts = np.where(
            token_counts > 0, np.log10(token_counts + _PSEUDOCOUNT), 0
        )
        rare_idx = np.flatnonzero(token_counts[codes] == 0)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            frequent_logs=item_sums(log_counts[codes], offsets),
            rare=to_list_array(
                vocabulary.take(codes[rare_idx]), rare_idx.searchsorted(offsets)
            ),
        )

    key_col = temp_column_name("digest")
    result_col = temp_column_name("result")
    keyed_df = docs.withColumn(
        key_col, unhex(sha2(coalesce(valid_text(), lit("")), 256))
    )
    score_udf = chunked_udf(
        score_frequent, "n_tokens bigint, frequent_logs double, rare array<string>"
    )
    partial_df = with_struct_fields(
        keyed_df.select(key_col, "text"), score_udf(valid_text())
    ).drop("text")
    # Materialize to keep row ids stable; they are a smaller join key for the many rare tokens.
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id()), "unigrams"
    )

    rare_df = join_many_to_one(
        partial_df.select("row", explode("rare").alias("value")), counts, ["value"]
    )
    rare_df = rare_df.groupBy("row").agg(
        F.sum(log10(coalesce("count", lit(0)) + _PSEUDOCOUNT)).alias("rare_logs"),
        count_if(col("count").isNull()).alias("unknown"),
    )
    n_tokens = col("n_tokens")
    log_normalizer = math.log10(total_tokens + _PSEUDOCOUNT * (vocab_size + 1))
    fields = struct(
        n_tokens,
        (n_tokens - col("unknown")).alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (col("frequent_logs") + col("rare_logs") - n_tokens * log_normalizer).alias(
            "base_score"
        ),
    )
    scores_df = partial_df.join(rare_df, "row", "left").fillna(0)
    scores_df = scores_df.groupBy(key_col).agg(F.min(fields).alias(result_col))
    return with_struct_fields(
        join_many_to_one(keyed_df, scores_df, [key_col]), col(result_col)
    ).drop(key_col, result_col)


def get_most_frequent_tokens(
    counts: DataFrame, limit: int
) -> tuple[pa.Array, pa.Array]:
    """Return the most frequent tokens and their counts.

    The frequency cutoff is the lowest power of two that at most ``limit`` tokens reach.
    """
    log2_count = floor(log2("count"))
    running_total, min_exponent = 0, 64
    for exponent, n_tokens in sorted(
        counts.groupBy(log2_count).agg(count("*")).collect(), reverse=True
    ):
        if (running_total := running_total + n_tokens) > limit:
            break
        min_exponent = exponent
    return tuple(
        column.combine_chunks()
        for column in counts.filter(log2_count >= min_exponent).toArrow()
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and the token offsets of each text."""
    vocabulary, codes, _, offsets = split_words(pc.ascii_lower(texts))
    codes = np.insert(codes, offsets[1:], len(vocabulary))
    vocabulary = pa.concat_arrays([vocabulary, pa.array([_END_TOKEN])])
    return vocabulary, codes, offsets + np.arange(len(offsets))
