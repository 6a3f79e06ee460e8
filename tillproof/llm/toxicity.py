"""Score texts for toxicity after deobfuscation.

Texts are deobfuscated by noisy-channel decoding, then scored by sparse logistic regression on word
stems. Each stem has a presence feature and a density feature. Weights are non-negative, so padding
an insult with benign text doesn't mask it. There is no built-in word list: stems are learned from
labels.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    length,
    log,
    struct,
    when,
    xxhash64,
)

from tillproof.llm.arrays import (
    flattened,
    to_list_array,
    parent_indices,
    to_struct_array,
)
from tillproof.llm.columns import select_non_null_texts, valid_text
from tillproof.llm.deobfuscation import train_char_model, deobfuscate, deobfuscate_texts
from tillproof.llm.tasks import chunked_udf, map_chunks
from tillproof.llm.words import split_words
from tillproof.sources.scratch import materialize

THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 9)
# Fraction of a text's words at which a stem's density feature saturates at 1.
_SATURATION_DENSITY = 0.01
_L1_PENALTY = 0.3
_MAX_STEPS = 1500


class ToxicityModel(NamedTuple):
    """A character model plus presence and density weights for each toxic stem."""

    spelling: np.ndarray
    stems: pa.Array
    weights: np.ndarray
    intercept: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 2048,
) -> ToxicityModel:
    """Train a character model on all texts and a classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is fitted on at most ``max_examples`` labelled documents, sampled by id hash,
    using the ``max_stems`` stems most strongly associated with toxicity. Null labels are ignored.
    Identical texts are deduplicated and treated as toxic if any copy is labelled toxic. With no
    labels, every text scores about 0.1.
    """
    char_model = train_char_model(docs)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = select_non_null_texts(docs).join(broadcast(sampled_labels), "doc_id")
    deduped_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = materialize(
        deobfuscate(deduped_df, char_model).select("restored", "toxic"), "examples"
    )

    stems = _select_toxic_stems(examples, max_stems)
    featurize = chunked_udf(
        partial(_build_features, stems), "columns array<int>, values array<float>"
    )
    train_df = examples.select(
        xxhash64("restored").alias("order"), "toxic", featurize("restored")
    )
    _, toxic, features = (
        c.combine_chunks() for c in train_df.toArrow().sort_by("order").columns
    )
    weights, intercept = _fit(
        features, toxic.to_numpy(zero_copy_only=False), 2 * len(stems)
    )
    weights = weights.reshape(-1, 2)
    is_nonzero = weights.any(axis=1)
    return ToxicityModel(
        char_model, stems.filter(is_nonzero), weights[is_nonzero].ravel(), intercept
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. Null and empty texts get the minimum."""
    # Broadcast a plain tuple, since executors may not be able to import the model class.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_chunk(texts: pa.Array) -> pa.Array:
        char_model, stems, weights, intercept = broadcast_model.value
        rows, columns, values = _entries(
            _build_features(stems, deobfuscate_texts(char_model, texts))
        )
        margins = np.bincount(rows, weights[columns] * values, len(texts))
        return pa.array(_sigmoid(intercept + margins))

    return docs.withColumn("score", chunked_udf(score_chunk, "double")(valid_text()))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    scored_df = score(docs.select(struct(docs["*"]).alias("row"), "text"), model)
    return scored_df.filter(col("score") < threshold).select("row.*")


def _extract_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each full word, marked by a trailing space, and its prefixes (null if too short)."""
    lengths = pc.utf8_length(vocabulary)
    prefixes = (
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(vocabulary, " ", ""), *prefixes]


def _select_toxic_stems(examples: DataFrame, limit: int) -> pa.Array:
    """Select stems at least twice as common in toxic texts, ranked by log-likelihood ratio."""
    class_counts = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    toxic_prior = (class_counts[0] + 0.5) / (sum(class_counts) + 1)
    counts = map_chunks(
        examples, _count_stems, "stem string, toxic bigint, texts bigint"
    )
    counts = counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "texts"))
    )
    toxic = col("toxic")
    clean = col("texts") - col("toxic")
    total = col("texts")
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (total * prior))).otherwise(0.0)
        for count, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    candidates = counts.filter(
        (toxic >= 2) & (toxic / toxic_prior >= 2 * clean / (1 - toxic_prior))
    )
    top_stems = candidates.orderBy(
        log_likelihood_ratio.desc(), length("stem").desc(), "stem"
    ).limit(limit)
    return pa.array([row.stem for row in top_stems.collect()], pa.string())


def _count_stems(texts: pa.Array, toxic: pa.Array) -> pa.RecordBatch:
    words = split_words(texts).folded()
    is_toxic = toxic.to_numpy(zero_copy_only=False)
    batches = []
    text_idx = parent_indices(words.bounds)
    for stems in _extract_stems(words.vocabulary):
        stems = stems.dictionary_encode()
        rows, stem_ids, _ = _count_occurrences(text_idx, stems.indices, words.codes)
        num_stems = len(stems.dictionary)
        counts = (
            np.bincount(ids, minlength=num_stems)
            for ids in (stem_ids[is_toxic[rows]], stem_ids)
        )
        batches.append(
            pa.record_batch([stems.dictionary, *counts], ["stem", "toxic", "texts"])
        )
    return pa.concat_batches(batches)


def _count_occurrences(
    text_idx: np.ndarray, stems: pa.Array, codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, stem id) pairs and their occurrence counts."""
    stem_ids = stems.fill_null(-1).to_numpy()[codes]
    pairs, counts = np.unique(
        text_idx[stem_ids >= 0] << 32 | stem_ids[stem_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_features(stems: pa.Array, texts: pa.Array) -> pa.Array:
    """Build sparse features: stem ``n`` uses column ``2n`` for presence, ``2n + 1`` for density."""
    words = split_words(texts).folded()
    text_idx = parent_indices(words.bounds)
    stem_lookups = (
        pc.index_in(word_stems, stems)
        for word_stems in _extract_stems(words.vocabulary)
    )
    occurrences = [
        _count_occurrences(text_idx, lookup, words.codes) for lookup in stem_lookups
    ]
    rows, stem_ids, counts = map(np.concatenate, zip(*occurrences))
    density = np.minimum(
        counts / (_SATURATION_DENSITY * np.diff(words.bounds)[rows]), 1
    )

    order = np.argsort(rows, kind="stable")
    offsets = 2 * np.searchsorted(rows[order], np.arange(len(texts) + 1))
    columns = (
        np.column_stack([2 * stem_ids, 2 * stem_ids + 1])[order]
        .ravel()
        .astype(np.int32)
    )
    values = (
        np.column_stack([np.ones(len(stem_ids)), density])[order]
        .ravel()
        .astype(np.float32)
    )
    return to_struct_array(
        columns=to_list_array(columns, offsets), values=to_list_array(values, offsets)
    )


def _entries(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (columns, offsets), (values, _) = map(flattened, features.flatten())
    return parent_indices(offsets), columns, values


def _fit(
    features: pa.Array, toxic: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit L1-regularized logistic regression with non-negative weights by coordinate descent."""
    rows, columns, values = _entries(features)
    weights = np.zeros(num_features)
    margins = np.zeros(len(toxic))
    intercept = np.log((toxic.sum() + 0.1) / ((~toxic).sum() + 0.9))
    for _ in range(_MAX_STEPS if num_features else 0):
        probs = _sigmoid(intercept + margins)
        gradient = (
            np.bincount(columns, (toxic - probs)[rows] * values, num_features)
            - _L1_PENALTY
        )
        gradient[(weights == 0) & (gradient < 0)] = 0
        column = np.abs(gradient).argmax()
        if abs(gradient[column]) < _L1_PENALTY / 10:
            break
        idx = np.flatnonzero(columns == column)
        curvature = (probs * (1 - probs))[rows[idx]] @ values[idx] ** 2 + 1e-9
        step = np.clip(gradient[column] / curvature, -min(weights[column], 1), 1)
        weights[column] += step
        margins[rows[idx]] += step * values[idx]

        probs = _sigmoid(intercept + margins)
        intercept += np.clip(
            (toxic - probs).sum() / ((probs * (1 - probs)).sum() + 1), -1, 1
        )
    return weights, float(intercept)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
