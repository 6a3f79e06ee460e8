import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    brute_force_components,
    generate_text,
)
from tests.support import to_multiset
from tests.task_sizes import finished_tasks
from tillproof.llm import edit_join
from tillproof.llm.arrays import item_sums
from tillproof.llm.edit_distance import edit_distance, pairs_within_edits, within_edits
from tillproof.llm.edit_join import _Shelf
from tillproof.llm.line_dedup import remove_duplicate_lines, find_duplicate_lines
from tillproof.llm.words import normalize_texts, split_words
from tillproof.sources.scratch import materialize


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for i, b in enumerate(right):
            row.append(min(row[i] + 1, prev_row[i + 1] + 1, prev_row[i] + (a != b)))
    return row[-1]


def add_typos(line, count, rng):
    """Apply ``count`` random character substitutions to a line."""
    for _ in range(count):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice("qxz") + line[pos + 1 :]
    return line


def apply_edits(line, positions, edit_types, rng):
    """Randomly substitute (s), insert (i) or delete (d) a character at each position."""
    for pos in sorted(positions, reverse=True):
        replacement = {"s": "ж", "i": "ж" + line[pos], "d": ""}[rng.choice(edit_types)]
        line = line[:pos] + replacement + line[pos + 1 :]
    return line


def brute_force_line_components(lines, percent):
    """Map each line index to the smallest in its component, using all-pairs edit distance."""
    normalized = [" ".join(re.findall(r"\w+", line)) for line in lines]

    def are_linked(a, b):
        shorter, longer = sorted((len(normalized[a]), len(normalized[b])))
        limit = percent * longer // 100
        return (
            longer - shorter <= limit
            and edit_distance(normalized[a], normalized[b]) <= limit
        )

    return brute_force_components(range(len(lines)), are_linked)


@settings(deadline=None)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    originals = [generate_text(n, rng.choice([2, 8, 30, 300])) for n in range(25)]
    lines = [
        add_typos(rng.choice(originals), rng.randrange(4), rng) for _ in range(240)
    ]
    roots = brute_force_line_components(lines, 15)
    docs = make_corpus(
        spark, ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    )
    expected = [
        (*divmod(n, 4), divmod(root, 4)) for n, root in roots.items() if n != root
    ]
    assert to_multiset(find_duplicate_lines(docs)) == to_multiset(expected)
    assert len(expected) > len(lines) - len(set(lines)) + 50


@pytest.mark.parametrize(
    "percent, block_chars", [(15, 1 << 20), (15, 400), (40, 1 << 20)]
)
def test_edit_threshold_is_exact_for_any_line_length(spark, percent, block_chars):
    rng = random.Random(2)
    lines = ["a", "b", "ab" * 100, "ba" * 95, "x" * 300, "x" * 256]
    for length in (5, 7, 14, 20, 47, 60, 100, 200, 600):
        for edit_types in ("s", "i", "d", "sid"):
            edits = length * percent // (100 - percent if edit_types == "i" else 100)
            evenly_spaced = [n * length // edits for n in range(edits)]
            random_positions = [
                rng.sample(range(length), n) for n in (edits, edits + 1)
            ]
            for positions in (evenly_spaced, range(edits), *random_positions):
                line = generate_text(len(lines), length).replace(" ", "e")[:length]
                lines += [line, apply_edits(line, positions, edit_types, rng)]
    roots = brute_force_line_components(lines, percent)
    expected = [(n, 0, (root, 0)) for n, root in roots.items() if n != root]
    duplicates = find_duplicate_lines(
        make_corpus(spark, lines), 1 - percent / 100, block_chars
    )
    assert to_multiset(duplicates) == to_multiset(expected)
    assert len(expected) >= 9 * 4 * 3


def test_removes_near_duplicates_and_keeps_unrelated_or_reordered_lines(spark):
    rng = random.Random(1)
    lines = [generate_text(n, 70) for n in range(100)]
    near_duplicates = [add_typos(line, 1, rng) for line in lines]
    long_words = [f"longword{n * 7919}" for n in range(0, 9000, 300)]
    reordered = [" ".join(long_words), " ".join(reversed(long_words))]
    docs = make_corpus(spark, map("\n".join, (lines, near_duplicates, reordered)))
    result = index_by_doc_id(remove_duplicate_lines(docs))
    assert result[0].removed_lines == result[2].removed_lines == []
    assert len(result[1].removed_lines) == len(near_duplicates)


def test_keeps_first_occurrence_with_original_formatting(spark):
    texts = [
        "Read more!\r\n\n---\nfirst\nread  MORE",
        "---\n\nread more.\nsecond\n",
        "First",
    ]
    result = index_by_doc_id(remove_duplicate_lines(make_corpus(spark, texts)))
    assert [
        (result[doc_id].text, result[doc_id].removed_lines) for doc_id in range(3)
    ] == [
        ("Read more!\r\n\n---\nfirst", [4]),
        ("---\n\nsecond\n", [2]),
        ("", [0]),
    ]


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_corpus(spark)
    assert to_multiset(
        remove_duplicate_lines(docs).drop("removed_lines")
    ) == to_multiset(docs)
    assert remove_duplicate_lines(make_corpus(spark, [])).count() == 0


def test_line_index_uses_at_most_six_bytes_per_character():
    lines = [generate_text(n, 200)[:199] + "\U00020000" for n in range(300)]
    bucket = _Shelf(pa.record_batch({"node": range(300), "line": lines}), 0.85, 0)
    assert sum(part.nbytes for part in bucket.index(bucket.width)) <= 6 * sum(
        map(len, lines)
    )
    assert [bucket.line(n) for n in range(300)] == lines


def test_lines_probing_many_blocks_are_compressed_in_shuffle(spark):
    # Synthetic lines of equal length, so each probes half of all blocks on average.
    rng = random.Random(3)
    n_blocks = 4 * spark.sparkContext.defaultParallelism
    lines = [rng.randbytes(100).hex() for _ in range(4_000)]
    with finished_tasks(spark) as tasks:
        duplicates = to_multiset(
            find_duplicate_lines(make_corpus(spark, ["\n".join(lines), lines[7][1:]]))
        )
    assert duplicates == to_multiset([(1, 0, (0, 7))])
    probe_chars = sum(map(len, lines)) * (n_blocks + 1) / 2
    assert sum(task.bytes_to_shuffle for task in tasks) < 0.75 * probe_chars


def test_lines_probing_many_blocks_are_written_to_disk_once(spark):
    # Synthetic lines of equal length, so each probes half of all blocks on average.
    rng = random.Random(6)
    lines = [rng.randbytes(200).hex() for _ in range(3_000)]
    docs = materialize(make_corpus(spark, ["\n".join(lines), lines[7][1:]]), "docs")
    total_chars = sum(map(len, lines))
    with finished_tasks(spark) as tasks:
        duplicates = to_multiset(
            find_duplicate_lines(docs, block_chars=total_chars // 40)
        )
    assert duplicates == to_multiset([(1, 0, (0, 7))])
    assert (
        sum(task.bytes_to_shuffle + task.bytes_written for task in tasks) < total_chars
    )


def test_blocks_run_in_separate_tasks_without_losing_links_across_jobs(
    spark, monkeypatch
):
    # Synthetic lines, each with a near-duplicate that is missing some leading characters.
    rng = random.Random(7)
    n_blocks = 10 * spark.sparkContext.defaultParallelism
    lines = [rng.randbytes(50).hex() for _ in range(2_000)]
    lines += [line[1 + n % 15 :] for n, line in enumerate(lines)]
    node_ids = {line: n for n, line in enumerate(lines)}
    texts = make_corpus(spark, lines).select("text")

    def to_line_batch(text_array):
        return pa.record_batch(
            {
                "node": [node_ids[line] for line in text_array.to_pylist()],
                "line": text_array,
            }
        )

    monkeypatch.setattr(edit_join, "_BLOCKS_PER_JOB", 1)
    lengths = texts.selectExpr("length(text) AS length")
    block_chars = len("".join(lines)) // n_blocks
    with finished_tasks(spark) as tasks:
        links = to_multiset(
            edit_join.find_similar_links(
                texts, to_line_batch, lengths, 0.85, block_chars
            )
        )
    assert links == to_multiset([(n, n + 2_000) for n in range(2_000)])
    assert 0 < max(task.rows_written for task in tasks) < 500


def make_length_bucket(lines, first=0):
    return _Shelf(
        pa.record_batch({"node": range(len(lines)), "line": lines}), 0.85, first
    )


@pytest.mark.parametrize("length, edits", [(3, 2), (40, 6), (430, 75), (900, 250)])
def test_batch_verification_respects_per_pair_edit_limits(length, edits):
    rng, pairs = random.Random(length), []
    for n in range(120):
        line = "".join(rng.choices(["a", "ab", "abcdefé\U00020000"][n % 3], k=length))
        positions = range(edits) if n % 5 == 0 else rng.sample(range(length), edits)
        edited = apply_edits(line, positions, ["s", "i", "d", "sid"][n % 4], rng)
        pairs.append(sorted((line, edited), key=len))
    shorter, longer = (
        make_length_bucket(side).spans(np.arange(len(side))) for side in zip(*pairs)
    )
    distances = np.array([edit_distance(*pair) for pair in pairs])
    for slack in (0, -1, np.arange(len(pairs)) % 7 - 3):
        limits = distances + slack
        assert (
            pairs_within_edits(longer, shorter, limits) == (distances <= limits)
        ).all()


def test_unrelated_lines_share_few_segments(monkeypatch):
    # Synthetic lines built from only 12 syllables, so spurious matches are common.
    rng = random.Random(4)
    syllables = "an er ing tion th re ou st ble ly en ment".split()
    lines = ["".join(rng.choices(syllables, k=160))[:320] for _ in range(2_000)]
    totals = []

    def spy_item_sums(values, bounds):
        totals.append(values.sum())
        return item_sums(values, bounds)

    monkeypatch.setattr(edit_join, "item_sums", spy_item_sums)
    assert find_links_in_block(lines) == []
    assert 0 < sum(totals) < 0.6 * len(lines) ** 2


def test_spurious_segment_matches_produce_few_candidate_pairs(monkeypatch):
    # Synthetic lines built from only 12 syllables, so spurious matches are common.
    rng = random.Random(8)
    syllables = "an er ing tion th re ou st ble ly en ment".split()
    lines = ["".join(rng.choices(syllables, k=160))[:320] for _ in range(2_000)]
    candidate_counts = []
    original_screened = edit_join._screened

    def spy_screened(longer, shorter, left_indices, right_indices):
        candidate_counts.append(len(left_indices))
        return original_screened(longer, shorter, left_indices, right_indices)

    monkeypatch.setattr(edit_join, "_screened", spy_screened)
    assert find_links_in_block(lines) == []
    assert 0 < sum(candidate_counts) < 5 * len(lines)


@pytest.mark.parametrize("percent", [5, 15, 22, 30])
@pytest.mark.parametrize("shortest", [20, 100, 400])
def test_index_finds_all_near_duplicates_at_threshold(percent, shortest):
    # Synthetic lines, each with a near-duplicate that has the maximum allowed number of edits.
    rng, lines = random.Random(shortest), []
    alphabet = "abcdefghijklmnopqrstuvwxyzé語\U00020000"
    for n in range(400):
        length = rng.randrange(shortest, shortest * 13 // 10)
        edit_types = ["s", "i", "d", "sid"][n % 4]
        edits = length * percent // (100 - percent if edit_types == "i" else 100)
        evenly_spaced = [i * length // edits for i in range(edits)]
        mirrored = [length - 1 - pos for pos in evenly_spaced]
        adjacent_pairs = [evenly_spaced[i // 2 * 2] + i % 2 for i in range(edits)]
        positions = rng.choice(
            [evenly_spaced, mirrored, adjacent_pairs, rng.sample(range(length), edits)]
        )
        line = "".join(rng.choices(alphabet, k=length))
        lines += [line, apply_edits(line, positions, edit_types, rng)]
    links = find_links_in_block(lines, 1 - percent / 100)
    assert sorted(sorted(link.values()) for link in links) == [
        [n, n + 1] for n in range(0, 800, 2)
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aZ9É İ.-_\0\t\r\x1c\xa0\u0301“語"), max_size=8))
def test_text_normalization_matches_per_word_normalization(texts):
    texts = pa.array(texts, pa.string())
    words = split_words(texts).folded()
    normalized_words = words.vocabulary.take(words.codes).to_pylist()
    expected = [
        " ".join(normalized_words[start:end]) for start, end in pairwise(words.bounds)
    ]
    assert normalize_texts(texts).to_pylist() == expected


def test_links_large_near_duplicate_group_with_few_comparisons(monkeypatch):
    rng = random.Random(5)
    line = generate_text(0, 200)[:200]
    comparison_counts = []
    lines = sorted({add_typos(line, 3, rng) for _ in range(1_500)})

    def spy_pairs_within_edits(longer, shorter, limits):
        comparison_counts.append(len(limits))
        return pairs_within_edits(longer, shorter, limits)

    monkeypatch.setattr(edit_join, "pairs_within_edits", spy_pairs_within_edits)
    assert len(find_links_in_block(lines)) == len(lines) - 1
    assert sum(comparison_counts) < 20 * len(lines)


def find_links_in_block(lines, min_similarity=0.85):
    serialized = pa.record_batch({"node": range(len(lines)), "line": lines}).serialize()
    compressed = pa.compress(serialized, "zstd", asbytes=True)
    block = pa.record_batch(
        {"block": [0], "home": [0], "size": [serialized.size], "parcel": [compressed]}
    )
    link_batches = edit_join._link_blocks(min_similarity, [block])
    return [link for batch in link_batches for link in batch.to_pylist()]
