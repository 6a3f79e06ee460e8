"""Vectorized SentencePiece BPE encoding and decoding that matches the reference library's ids.

The distinct words in a chunk are stored in one flat symbol array. Each pass finds the best-ranked
pair in every word, merges its leftmost occurrence in all words at once, and compacts the array.
A word is finished when it has no mergeable pair. The library is only used to read the model file.
"""

import heapq
import os
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillproof.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    flattened,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_string_array,
    to_struct_array,
    to_utf8_bytes,
)
from tillproof.llm.columns import valid_text, with_struct_fields
from tillproof.llm.tasks import chunked_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# Each pass merges one pair per word, so the rare words still longer than this use a heap instead.
_MAX_PASSES = 128
# Maps Python's surrogate escapes for undecodable bytes to the replacement character.
_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceModel(NamedTuple):
    """A BPE model stored as lookup arrays. Its size depends only on the vocabulary."""

    surfaces: pa.Array  # decoded bytes for each id
    ranks: (
        np.ndarray
    )  # merge rank by id, lowest first; the last entry is a sentinel for id -1
    characters: np.ndarray  # sorted code points
    character_ids: np.ndarray  # id of each code point
    pairs: np.ndarray  # sorted keys of mergeable id pairs
    pair_ids: np.ndarray  # merged id of each pair
    neighbours: np.ndarray  # keys of character pairs that are adjacent in some piece
    byte_ids: np.ndarray
    unknown_id: int
    end_id: int


def load_model(path: str | None = None) -> PieceModel:
    """Load a BPE model, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``.

    Raises ValueError unless the model uses byte fallback, has no pieces that cross word boundaries,
    and applies no normalization other than prepending a space.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    ids, byte_ids, surfaces = {}, {}, []
    for token_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(token_id):
            byte_ids[int(piece[1:-1], 16)] = token_id
            surfaces.append(bytes([int(piece[1:-1], 16)]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            ids[piece] = token_id
            surfaces.append(piece.encode())

    probe = "A  ﬁ\tＡ "
    if (
        processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        or len(byte_ids) < 256
        or any(
            " " in piece.lstrip(" ") or not set(piece) <= ids.keys() for piece in ids
        )
    ):
        raise ValueError(
            f"{path} is not a byte-fallback BPE model that keeps texts unchanged"
        )

    characters = sorted((ord(piece), ids[piece]) for piece in ids if len(piece) == 1)
    pairs = sorted(
        (ids[piece[:split]] << 32 | ids[piece[split:]], ids[piece])
        for piece in ids
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    )
    scores = np.array(
        [processor.get_score(token_id) for token_id in range(len(surfaces))]
    )
    return PieceModel(
        pa.array(surfaces, pa.binary()),
        np.append(np.unique(-scores, return_inverse=True)[1], _NO_MERGE).astype(
            np.int32
        ),
        *np.array(characters).T.copy(),
        *np.array(pairs).T.copy(),
        np.unique([ids[a] << 32 | ids[b] for piece in ids for a, b in pairwise(piece)]),
        np.array([byte_ids[value] for value in range(256)]),
        processor.unk_id(),
        processor.eos_id(),
    )


def encode(
    docs: DataFrame, model: PieceModel, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add a token ``ids`` column and, if ``round_trip`` is set, the ``decoded`` text.

    Null or empty text yields no tokens other than EOS. Ties in merge rank go to the leftmost pair.
    Rows are encoded independently, without a shuffle.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = _encode(model, add_end, texts)
        return (
            to_struct_array(ids=ids, decoded=_decode(model, ids))
            if round_trip
            else to_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(docs, chunked_udf(encode_chunk, schema)(valid_text()))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped, and each
    byte token that isn't part of a valid UTF-8 sequence becomes U+FFFD.
    """
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(model.surfaces) - 1)
    )
    return df.withColumn(
        "decoded", chunked_udf(partial(_decode, model), "string")(valid_ids)
    )


def _encode(model: PieceModel, add_end: bool, texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)

    # A word is a run of spaces plus everything up to the next space.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_string_array(data, boundaries).dictionary_encode()

    ids, word_offsets = flattened(
        _encode_words(model, words.dictionary).take(words.indices)
    )
    offsets = word_offsets[boundaries.searchsorted(offsets)]
    if add_end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + np.arange(len(offsets))
    return to_list_array(ids, offsets)


def _encode_words(model: PieceModel, words: pa.Array) -> pa.Array:
    code_points, word_offsets = to_code_points(words)
    # Out-of-vocabulary characters are stored as negative values, which never merge.
    symbols = _lookup_values(model.characters, model.character_ids, code_points)
    symbols = np.where(symbols < 0, ~code_points.astype(np.int64), symbols)

    offsets = _split_long_words(model, symbols, word_offsets)
    first_segments = offsets.searchsorted(word_offsets)
    word_ids = parent_indices(offsets)
    is_long = np.diff(offsets) > _MAX_PASSES
    results = _merge_in_passes(
        model, symbols[~is_long[word_ids]], word_ids[~is_long[word_ids]]
    )
    for word_id in np.flatnonzero(is_long):
        merged = _merge_with_heap(
            model, symbols[offsets[word_id] : offsets[word_id + 1]]
        )
        results.append((merged, np.full(len(merged), word_id)))
    symbols, word_ids = map(np.concatenate, zip(*results))
    symbols = symbols[np.argsort(word_ids, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(is_long)))[
        first_segments
    ]

    fallback_bytes = [chr(code_point).encode() for code_point in ~symbols[symbols < 0]]
    token_counts = np.ones(len(symbols), np.int64)
    token_counts[symbols < 0] = list(map(len, fallback_bytes))
    ids = np.repeat(symbols, token_counts).astype(np.int32)
    ids[ids < 0] = model.byte_ids[np.frombuffer(b"".join(fallback_bytes), np.uint8)]
    return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])


def _split_long_words(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Add offsets that split long words (e.g. in unspaced scripts) at points no piece can span."""
    is_long = np.diff(offsets) > _MAX_PASSES
    candidates = concat_ranges(offsets[:-1][is_long] + 1, np.diff(offsets)[is_long] - 1)
    may_merge = np.isin(
        symbols[candidates - 1] << 32 | symbols[candidates], model.neighbours
    )
    return np.sort(np.concatenate([offsets, candidates[~may_merge]]))


def _merge_in_passes(
    model: PieceModel, symbols: np.ndarray, word_ids: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges and return (symbols, word ids) for the words finished in each pass."""
    results = [(symbols[:0], word_ids[:0])]
    merged = np.empty(len(symbols), np.int64)
    stale = np.ones(len(symbols), bool)
    while len(symbols):
        is_start = run_start_mask(word_ids)
        starts = np.flatnonzero(is_start)
        is_last = np.roll(is_start, -1)
        idx = np.flatnonzero(stale & ~is_last)
        merged[idx], merged[is_last] = (
            _merged_ids(model, symbols[idx], symbols[idx + 1]),
            -1,
        )

        ranks = model.ranks[merged]
        best_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
        )
        is_active = best_ranks != _NO_MERGE
        results.append((symbols[~is_active], word_ids[~is_active]))

        idx = np.flatnonzero(is_active & (ranks == best_ranks))
        idx = idx[run_start_mask(word_ids[idx])]
        symbols[idx], is_active[idx + 1] = merged[idx], False
        stale = np.zeros(len(symbols), bool)
        stale[idx] = stale[idx - 1] = True
        remaining = np.flatnonzero(is_active)
        symbols = symbols[remaining]
        word_ids = word_ids[remaining]
        merged = merged[remaining]
        stale = stale[remaining]
    return results


def _merge_with_heap(model: PieceModel, word: np.ndarray) -> np.ndarray:
    """Apply BPE merges to a single long word in ``O(n log n)`` time."""
    symbols = [*word.tolist(), -1]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(word)))
    heap, merge_cache = [], {}

    def push_candidate(pos: int) -> None:
        pair = symbols[pos], symbols[next_pos[pos]]
        if pair not in merge_cache:
            merge_cache[pair] = int(_merged_ids(model, *np.array(pair)))
        if merge_cache[pair] >= 0:
            heapq.heappush(heap, (int(model.ranks[merge_cache[pair]]), pos, pair))

    for pos in range(len(word)):
        push_candidate(pos)
    while heap:
        _, pos, pair = heapq.heappop(heap)
        if (symbols[pos], symbols[next_pos[pos]]) == pair:
            symbols[pos], symbols[next_pos[pos]] = merge_cache[pair], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(pos)
            if pos:
                push_candidate(prev_pos[pos])
    return np.array([symbol for symbol in symbols[:-1] if symbol is not None])


def _merged_ids(model: PieceModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _lookup_values(model.pairs, model.pair_ids, left << 32 | right)


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or -1 if it is missing."""
    idx = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[idx] == query_keys, values[idx], -1)


def _decode(model: PieceModel, token_ids: pa.Array) -> pa.Array:
    ids, offsets = flattened(token_ids)
    data, piece_offsets = to_utf8_bytes(model.surfaces.take(ids).view(pa.string()))
    data, is_piece = data.tobytes(), ~np.isin(ids, [*model.byte_ids, model.unknown_id])
    # Control tokens decode to nothing, but a multi-byte character must not span one.
    control_offsets = np.unique(piece_offsets[:-1][np.diff(piece_offsets) == 0])

    def decode_span(start: int, end: int) -> str:
        if data.startswith(b" ", start, end):
            # Strip the space prepended by encoding, which can only come from a regular piece.
            start += int(is_piece[piece_offsets.searchsorted(start, "right") - 1])
        splits = [
            start,
            *control_offsets[slice(*control_offsets.searchsorted([start, end]))],
            end,
        ]
        return "".join(_characters(data[a:b]) for a, b in pairwise(splits))

    text_offsets = piece_offsets[offsets].tolist()
    return pa.array(map(decode_span, text_offsets, text_offsets[1:]), pa.string())


def _characters(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_REPLACEMENTS)
