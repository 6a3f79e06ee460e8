import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    generate_text,
)
from tests.support import to_multiset
from tillproof.llm import queries
from tillproof.llm.arrays import mix64
from tillproof.llm.decontamination import (
    find_benchmark_matches,
    greedy_tiles,
    remove_contaminated,
)


def brute_force_tiles(item, doc, min_tile):
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_start, doc_start):
        pairs = enumerate(zip([*item[item_start:], None], [*doc[doc_start:], None]))
        return next(n for n, (a, b) in pairs if a is None or a != b)

    while item and doc:
        matches = (
            (a, b, match_length(a, b))
            for a in range(len(item))
            for b in range(len(doc))
        )
        item_start, doc_start, length = max(matches, key=lambda tile: tile[2])
        if length < min_tile:
            break
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))
    return tiles


def benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_tile):
    hashed = (mix64(np.array(words, np.int64)) for words in (item, doc))
    assert greedy_tiles(*hashed, min_tile) == brute_force_tiles(item, doc, min_tile)


def test_benchmark_coverage_matches_brute_force(spark):
    rng = random.Random(0)
    template = "which of the following is true".split()

    def random_words(limit):
        return template * rng.randrange(2) + rng.choices("abcd", k=rng.randrange(limit))

    items = [random_words(16) for _ in range(90)]
    docs = [random_words(40) for _ in range(30)]
    expected = [
        (doc_id, item_id, covered / len(item))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if 2 * (covered := sum(t[2] for t in brute_force_tiles(item, doc, 4)))
        >= len(item)
        > 0
    ]
    matches = find_benchmark_matches(
        make_corpus(spark, map(" ".join, docs)), benchmark(spark, map(" ".join, items))
    )
    assert to_multiset(matches, "doc_id", "item_id", "coverage") == to_multiset(
        expected
    )


def test_detects_reordered_item_and_ignores_short_quotation(spark):
    a, b, c = (generate_text(seed, 10) for seed in "abc")
    docs = make_corpus(spark, [f"{c.upper()}! so {a}, and\n{b}", f"{a} {a} {a}"])
    (row,) = find_benchmark_matches(docs, benchmark(spark, [f"{a} {b} {c}"])).collect()
    assert row == (0, 0, 1.0, [(0, 11, 10), (10, 22, 10), (20, 0, 10)])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    quoted_text = generate_text("repeated", 80)
    suffix = " ".join(generate_text("long", 60_000).split()[-20:])
    rows = [
        (1, quoted_text),
        (1, quoted_text),
        (2, suffix),
        (3, None),
        (4, "one"),
        (None, suffix),
    ]
    items = benchmark(spark, rows)
    assert to_multiset(
        find_benchmark_matches(docs, items), "doc_id", "item_id"
    ) == to_multiset([(300, 1), (200, 2)])
    clean_docs = docs.filter("doc_id IS NULL OR doc_id < 200")
    assert to_multiset(remove_contaminated(docs, items)) == to_multiset(clean_docs)
    assert find_benchmark_matches(docs, benchmark(spark, [])).count() == 0
    assert find_benchmark_matches(make_corpus(spark, []), items).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    def read_texts(table):
        rows = queries.read_table(spark, medium_dir, table).collect()
        return {row[0]: " ".join(row.text.split()) for row in rows}

    items = read_texts("benchmark").values()
    docs = read_texts("documents")
    verbatim_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    result = index_by_doc_id(queries.benchmark_contamination(spark, medium_dir))
    flagged_ids = {doc_id for doc_id, row in result.items() if row.contaminated}
    assert result.keys() == docs.keys()
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
