"""Score texts by their encoded size in bits under a context-mixing compressor.

Text is encoded bit by bit. Six predictors look up the exact counts for the last 0 to 5 bytes. A
logistic mixer combines them using a weight set selected by a gate, and an adaptive probability map
refines the result (Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression",
2005).

A byte's cost depends only on its event (the byte and the five preceding it), so Spark counts events
across the corpus and all further work runs once per distinct event. The mixer and map are trained
online on parallel event streams, and the resulting parameters are averaged. Parameters are frozen
for scoring, so a text's score doesn't depend on which texts share its partition.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillproof.llm.arrays import (
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_struct_array,
    to_utf8_bytes,
)
from tillproof.llm.columns import temp_column_name, valid_text, with_struct_fields
from tillproof.llm.context_counts import (
    MAX_ORDER,
    ContextCounts,
    count_contexts,
    map_counts,
)
from tillproof.llm.counting import count_values
from tillproof.llm.tasks import ROW_SIZE, chunked_udf
from tillproof.llm.unigrams import get_most_frequent_tokens
from tillproof.llm.words import is_space
from tillproof.operators.joins import join_many_to_one
from tillproof.sources.scratch import materialize

END = 0xFF

_NUM_INPUTS = MAX_ORDER + 2  # One input per order, plus a bias term
_CONFIDENCE_STEPS = (1, 2, 6, 40)
_CONFIDENCE_MASK = 7
_NUM_GATES = _NUM_INPUTS * (len(_CONFIDENCE_STEPS) + 1) * 8
_PRIOR = np.float32(0.4)
_MAX_STRETCH = 12
_MAP_POINTS = 2 * _MAX_STRETCH + 1
_LEARNING_RATE = 0.05
_MAP_INERTIA = 30.0
_STREAM_EVENTS = 250_000
_BATCH_EVENTS = 4096
_SPARE_BITS = 64 - 8 * (MAX_ORDER + 1)


class MixingModel(NamedTuple):
    """Context counts, mixer weights and the adaptive probability map."""

    counts: ContextCounts
    weights: np.ndarray
    refinements: np.ndarray


class _BitPredictions(NamedTuple):
    """Target bits (eight per event) and predictor outputs for a batch of events."""

    values: np.ndarray
    nodes: np.ndarray  # A leading 1 followed by the byte's preceding bits
    inputs: np.ndarray
    gates: np.ndarray


def train(docs: DataFrame) -> MixingModel:
    """Train a model on all texts, including duplicates and treating nulls as empty.

    The counts are materialized in a table that grows with the corpus. A model trained on an empty
    corpus assigns 8 bits to every byte.
    """

    def predict_leave_one_out(
        events: np.ndarray, prefix_counts: np.ndarray
    ) -> pa.Array:
        """Predict with the current occurrence excluded from the counts, as for unseen text."""
        rows = np.ascontiguousarray(_predict_logits(events, prefix_counts - 1).T)
        packed = pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
        return pa.Array.from_buffers(*packed).cast(pa.binary())

    events = _count_events(docs)
    num_distinct = events.count()
    counts = count_contexts(events)
    stream = pmod(xxhash64("value"), lit(num_distinct // _STREAM_EVENTS + 1))
    stream_parameters = (
        map_counts(events, counts, predict_leave_one_out, "binary")
        .withColumn("stream", stream)
        .groupBy("stream")
        .applyInArrow(_train_stream, "at bigint, sum double, uses double")
    )
    weights, refinements = _init_parameters()
    parameters = np.concatenate([weights.ravel(), refinements])
    for index, value in (
        stream_parameters.groupBy("at").agg(F.sum("sum") / F.sum("uses")).collect()
    ):
        parameters[index] = value
    weights, refinements = np.split(parameters, [weights.size])
    return MixingModel(counts, weights.reshape(_NUM_INPUTS, _NUM_GATES), refinements)


def score(
    docs: DataFrame, model: MixingModel, broadcast_events: int = 1 << 21
) -> DataFrame:
    """Add each text's total ``bits``, ``bits_per_byte`` and ``log10_probability``.

    A text is encoded as its ASCII-lowercased words, each followed by a space, and then an end
    marker. Null or blank text encodes only the end marker. Costs for the most frequent events are
    broadcast and the rest are joined; the result doesn't depend on ``broadcast_events``.
    """
    costs = materialize(add_event_costs(model, _count_events(docs)), "costs")
    frequent_events = get_most_frequent_tokens(costs, broadcast_events)
    values, _, frequent_costs = (column.to_numpy() for column in frequent_events)
    order = np.argsort(values)
    # Append a sentinel larger than any event to keep searchsorted indices in bounds.
    table = np.append(values[order], 1 << 62), np.append(frequent_costs[order], 0)
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(table)

    def score_frequent(texts: pa.Array) -> pa.Array:
        (known_events, known_costs), (events, bounds) = (
            broadcast_costs.value,
            extract_events(texts),
        )
        # Pack the text index into the spare bits so that a single sort groups equal events.
        events <<= _SPARE_BITS
        events |= parent_indices(bounds)
        events.sort()
        text_indices = events.astype(np.uint16)
        events = (events.view(np.uint64) >> _SPARE_BITS).view(np.int64)
        run_starts = np.flatnonzero(run_start_mask(events))
        positions = known_events.searchsorted(events[run_starts])
        run_lengths = np.diff(run_starts, append=len(events))
        is_frequent = known_events[positions] == events[run_starts]
        rare_indices = concat_ranges(
            run_starts[~is_frequent], run_lengths[~is_frequent]
        )
        rare_indices = rare_indices[
            np.argsort(text_indices[rare_indices], kind="stable")
        ]
        return to_struct_array(
            n_bytes=np.diff(bounds),
            frequent_bits=np.bincount(
                text_indices,
                np.repeat(known_costs[positions] * is_frequent, run_lengths),
            ),
            rare=to_list_array(
                events[rare_indices],
                text_indices[rare_indices].searchsorted(np.arange(len(bounds))),
            ),
        )

    join_key = temp_column_name("digest")
    result_col = temp_column_name("result")
    keyed_docs = docs.withColumn(
        join_key, unhex(sha2(coalesce(valid_text(), lit("")), 256))
    )
    partial_schema = "n_bytes bigint, frequent_bits double, rare array<bigint>"
    score_frequent_udf = chunked_udf(
        score_frequent, partial_schema, ROW_SIZE << _SPARE_BITS
    )
    partial_scores = with_struct_fields(
        keyed_docs.select(join_key, "text"), score_frequent_udf(valid_text())
    ).drop("text")
    # Materialize to make the row IDs stable; they are a smaller key for the many rare events.
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id()), "bits"
    )

    rare_costs = join_many_to_one(
        partial_scores.select("row", explode("rare").alias("value")), costs, ["value"]
    )
    rare_costs = rare_costs.groupBy("row").agg(F.sum("cost").alias("rare_bits"))
    bits = col("frequent_bits") + col("rare_bits")
    fields = struct(
        bits.alias("bits"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
        (-bits * math.log10(2)).alias("log10_probability"),
    )
    scores = partial_scores.join(rare_costs, "row", "left").fillna(0)
    scores = scores.groupBy(join_key).agg(F.min(fields).alias(result_col))
    return with_struct_fields(
        join_many_to_one(keyed_docs, scores, [join_key]), col(result_col)
    ).drop(join_key, result_col)


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each encoded byte packed with its five preceding bytes, and the per-text offsets."""
    data, bounds = to_utf8_bytes(pc.ascii_lower(texts))
    # Each text ends with a space and an end marker; extra markers pad the next text's context.
    separator = np.array([ord(" "), *[END] * (MAX_ORDER + 1)], np.uint8)
    data = np.insert(
        data, np.repeat(bounds, len(separator)), np.tile(separator, len(bounds))
    )[2:]
    is_whitespace = is_space(data)
    data[is_whitespace] = ord(" ")
    extra_spaces = (
        np.flatnonzero(is_whitespace[1:] & (is_whitespace[:-1] | (data[:-1] == END)))
        + 1
    )
    bounds = bounds + len(separator) * np.arange(len(bounds))
    data = np.delete(data, extra_spaces)
    bounds = bounds - extra_spaces.searchsorted(bounds)

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(bounds[-1], "<i8", padded, strides=1)
    padding_indices = concat_ranges(
        bounds[1:] - MAX_ORDER, np.full(len(texts), MAX_ORDER)
    )
    events = np.delete(windows, padding_indices)
    events &= (1 << 8 * (MAX_ORDER + 1)) - 1
    return events, bounds - MAX_ORDER * np.arange(len(bounds))


def add_event_costs(model: MixingModel, events: DataFrame) -> DataFrame:
    """Add each event's ``cost`` in bits. Events must have a ``value`` and a positive ``count``."""
    counts, weights, refinements = model

    def compute_costs(values: np.ndarray, prefix_counts: np.ndarray) -> np.ndarray:
        bits = _build_mixer_inputs(values, _predict_logits(values, prefix_counts))
        logits = _mix_logits(weights, bits)
        prob_one = (
            _sigmoid(logits)
            + _interpolate_map(refinements, *_locate_map_points(bits, logits))
        ) / 2
        bit_probs = np.where(bits.values, prob_one, 1 - prob_one)
        return -np.log2(bit_probs).reshape(8, -1).sum(axis=0, dtype=np.float64)

    return map_counts(events, counts, compute_costs, "double").withColumnRenamed(
        "result", "cost"
    )


def _count_events(docs: DataFrame) -> DataFrame:
    def count_chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(extract_events(texts)[0], return_counts=True)

    return materialize(
        count_values(docs.select(valid_text()), count_chunk, "bigint"), "events"
    )


def _split_bytes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and tree nodes of the encoded bits in eight rows, most significant first."""
    prefixes = (events >> 8 * MAX_ORDER | 256) >> np.arange(7, -1, -1)[:, None]
    return prefixes & 1, prefixes >> 1


def _predict_logits(events: np.ndarray, prefix_counts: np.ndarray) -> np.ndarray:
    """Return the log-odds that each bit is 1, as float32 bit patterns.

    The lowest bits are replaced with a confidence level, which is 0 for an unseen context.
    """
    totals = prefix_counts[:, :-1]
    matching = prefix_counts[:, 1:]
    ones = np.where(_split_bytes(events)[0], matching, totals - matching)
    zeros, ones = (totals - ones).astype(np.float32), ones.astype(np.float32)
    confidence = sum(
        (zeros + ones >= threshold).view(np.uint8) for threshold in _CONFIDENCE_STEPS
    )
    logits = np.log((ones + _PRIOR) / (zeros + _PRIOR))
    return logits.view(np.int32) & ~_CONFIDENCE_MASK | confidence


def _build_mixer_inputs(events: np.ndarray, predictions: np.ndarray) -> _BitPredictions:
    """Build mixer inputs from ``predictions``, which are indexed by order, bit and event.

    The gate index combines the number of previously seen contexts, the confidence of the longest
    one, and the bit's position in its byte.
    """
    values, nodes = _split_bytes(events)
    values = values.ravel().astype(np.float32)
    inputs = np.ones((_NUM_INPUTS, len(values)), np.float32)
    num_seen, confidence = np.zeros((2, len(values)), np.uint8)
    for order, packed in enumerate(predictions.reshape(MAX_ORDER + 1, -1)):
        inputs[order] = (packed & ~_CONFIDENCE_MASK).view(np.float32)
        order_confidence = packed.astype(np.uint8) & _CONFIDENCE_MASK
        num_seen += order_confidence > 0
        confidence = confidence * (order_confidence == 0) + order_confidence
    gates = (num_seen * (len(_CONFIDENCE_STEPS) + 1) + confidence).astype(np.intp) * 8
    return _BitPredictions(
        values, nodes.ravel(), inputs, gates + np.repeat(np.arange(8), len(events))
    )


def _mix_logits(weights: np.ndarray, bits: _BitPredictions) -> np.ndarray:
    logits = sum(
        row.take(bits.gates) * values for row, values in zip(weights, bits.inputs)
    )
    return logits.clip(-_MAX_STRETCH, _MAX_STRETCH - 1e-3)


def _locate_map_points(
    bits: _BitPredictions, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prediction's lower probability map index and interpolation fraction."""
    lower = np.floor(logits)
    return (
        bits.nodes * _MAP_POINTS + lower.astype(np.intp) + _MAX_STRETCH,
        logits - lower,
    )


def _interpolate_map(
    refinements: np.ndarray, points: np.ndarray, fractions: np.ndarray
) -> np.ndarray:
    return (
        refinements.take(points) * (1 - fractions)
        + refinements.take(points + 1) * fractions
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _init_parameters() -> tuple[np.ndarray, np.ndarray]:
    """Return mixer weights that average the predictors, and an identity probability map."""
    weights = np.full((_NUM_INPUTS, _NUM_GATES), 1 / (MAX_ORDER + 1), np.float32)
    weights[-1] = 0
    identity = _sigmoid(np.arange(-_MAX_STRETCH, _MAX_STRETCH + 1, dtype=np.float32))
    return weights, np.tile(identity, 256)


def _train_stream(stream: pa.Table) -> pa.Table:
    """Train on one stream's events in mini-batches, ordered by hash.

    Mixer weights are updated with AdaGrad, and each map point tracks the running mean of the bits
    whose predictions fall near it. The returned parameters are weighted by their usage counts.
    """
    events = stream["value"].to_numpy()
    frequencies = stream["count"].to_numpy()
    packed = b"".join(b"".join(chunk.to_pylist()) for chunk in stream["result"].chunks)
    predictions = np.frombuffer(packed, np.int32).reshape(-1, 8, MAX_ORDER + 1)
    weights, refinements = _init_parameters()
    squared_gradient_sums = np.ones(weights.shape)
    gate_counts = np.zeros(_NUM_GATES)
    map_counts = np.full(len(refinements), _MAP_INERTIA)
    for batch_indices in np.array_split(
        np.argsort(mix64(events)), min(1000, len(events) // 8 + 1)
    ):
        bits = _build_mixer_inputs(events[batch_indices], predictions[batch_indices].T)
        logits = _mix_logits(weights, bits)
        sample_weights = np.tile(frequencies[batch_indices], 8)
        errors = (bits.values - _sigmoid(logits)) * sample_weights
        gradients = np.array(
            [np.bincount(bits.gates, errors * row, _NUM_GATES) for row in bits.inputs]
        )
        squared_gradient_sums += gradients**2
        weights += _LEARNING_RATE * gradients / np.sqrt(squared_gradient_sums)
        gate_counts += np.bincount(bits.gates, sample_weights, _NUM_GATES)

        points, fractions = _locate_map_points(bits, logits)
        errors = bits.values - _interpolate_map(refinements, points, fractions)
        for indices, point_weights in (
            (points, (1 - fractions) * sample_weights),
            (points + 1, fractions * sample_weights),
        ):
            map_counts += np.bincount(indices, point_weights, len(refinements))
            refinements += (
                np.bincount(indices, point_weights * errors, len(refinements))
                / map_counts
            )
        refinements.clip(0, 1, out=refinements)

    usage_counts = np.concatenate([np.tile(gate_counts, _NUM_INPUTS), map_counts])
    sums = np.concatenate([weights.ravel(), refinements]) * usage_counts
    used_indices = np.flatnonzero(usage_counts)
    return pa.table(
        {
            "at": used_indices,
            "sum": sums[used_indices],
            "uses": usage_counts[used_indices],
        }
    )
