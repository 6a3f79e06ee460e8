"""One-permutation MinHash fingerprints, as plain column expressions.

Each shingle is hashed once. The top bits of the hash choose a bin and each bin keeps its least
hash (Li, Owen and Zhang, 2012). An empty bin borrows from the first filled one along a probe
sequence of its own (optimal densification, Shrivastava, 2017). Only the lowest bits of each bin
are stored, and estimates are corrected for their chance agreement (Li and König, 2010).

All of it happens within a row, so fingerprinting needs no shuffle and no Python worker.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillproof.llm.columns import let

_HASH_BITS = 62
_HASHED_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """A kind of fingerprint: ``bins`` values of ``bits`` bits over shingles of lower-case words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "shingles need a word or more, and bits must be 1, 2, 4, 8 or 16"
            )
        if self.bins < 64 or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, 64 or more")

    def fingerprint(self, text: Column) -> Column:
        """A text's fingerprint, packed into an array of 64-bit integers.

        A text with too few words for a shingle has its whole word sequence as the only one. Null,
        empty and blank texts therefore share one fingerprint, which is unlike all others.
        """
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        hashes = let(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        return let(let(self._bin_minima(hashes), self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate from two fingerprints the Jaccard similarity of their shingles, from 0 to 1."""
        lowest_bits = sum(1 << place for place in range(0, 64, self.bits))
        mask = int.from_bytes(lowest_bits.to_bytes(8), signed=True)

        def differing_bins(one: Column, other: Column) -> Column:
            shifted = (
                shiftrightunsigned(one.bitwiseXOR(other), n) for n in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        counts = zip_with(left, right, differing_bins)
        differing = aggregate(counts, lit(0), lambda total, count: total + count)
        # Unequal minima still agree in their stored bits once in 2**bits times.
        estimate = 1 - differing / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, self.shingle_words)), 64 - _HASH_BITS
            ),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Each bin's least hash, or null.

        The greatest value of each bin is sorted in as its end mark. What follows an end mark is
        then the next bin's minimum, or that bin's own mark if it is empty.
        """
        width = (1 << _HASH_BITS) // self.bins
        marks = sequence(lit(width - 1), lit((1 << _HASH_BITS) - 1), lit(width))

        def is_mark(value: Column) -> Column:
            return value.bitwiseAND(width - 1) == width - 1

        def firsts(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, at: (at == 0) | is_mark(get(ordered, at - 1))
            )

        minima = let(sort_array(concat(hashes, marks)), firsts)
        return transform(minima, lambda value: when(~is_mark(value), value))

    def _densified(self, minima: Column) -> Column:
        """Fill the empty bins.

        A bin's probe sequence is the same for all texts: a few hashed probes, then every bin in a
        hashed order, so it always ends. A borrowed value is hashed with the borrowing bin, or the
        few bits of one shingle would decide for all of its borrowers at once.
        """
        bin_shift = _HASH_BITS - (self.bins.bit_length() - 1)

        def borrowed(at: Column, filled: Column) -> Column:
            probes = (
                get(
                    minima,
                    xxhash64(at, lit(attempt)).bitwiseAND(self.bins - 1).cast("int"),
                )
                for attempt in range(_HASHED_PROBES)
            )
            ranked = transform(
                filled,
                lambda value: struct(
                    xxhash64(at, shiftright(value, bin_shift)), value.alias("value")
                ),
            )
            return xxhash64(coalesce(*probes, array_min(ranked)["value"]), at)

        return let(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda filled: transform(
                minima, lambda v, at: coalesce(v, borrowed(at, filled))
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_word = 64 // self.bits

        def append(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(per_word)),
            lambda at: aggregate(
                F.slice(values, at, per_word), lit(0).cast("bigint"), append
            ),
        )


def add_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add each text's ``fingerprint``. It is never null, and equal texts have equal ones."""
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))
