import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    generate_text,
    run_duckdb_query,
    write_documents,
)
from tillproof.llm import queries, queries_sql
from tillproof.llm.shared_keys import pack_keys
from tillproof.llm.substring_dedup import remove_repeated_passages


def brute_force_removals(texts, window):
    seen, removed = set(), []
    for words in map(str.split, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed.append(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram in seen
                for n in range(window)
            }
        )
        seen.update(ngrams)
    return removed


@pytest.mark.parametrize("window", [1, 7])
def test_removed_words_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abA", k=rng.randrange(40))) for _ in range(120)]
    actual = index_by_doc_id(
        remove_repeated_passages(make_corpus(spark, texts), window)
    )
    for doc_id, positions in enumerate(brute_force_removals(texts, window)):
        words = texts[doc_id].split()
        mask = "".join("x" if i in positions else "." for i in range(len(words)))
        assert actual[doc_id].removed == [
            match.span() for match in re.finditer("x+", mask)
        ]
        assert actual[doc_id].text.split() == [
            w for i, w in enumerate(words) if i not in positions
        ]
        assert (actual[doc_id].n_words, actual[doc_id].n_removed) == (
            len(words),
            len(positions),
        )


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    texts = ["a b c a b c", "Intro:\n\ta  b\nc outro\n\nend a b c "]
    actual = index_by_doc_id(remove_repeated_passages(make_corpus(spark, texts), 3))
    assert [actual[doc_id].text for doc_id in (0, 1)] == [
        texts[0],
        "Intro:\n\toutro\n\nend ",
    ]


def test_pack_keys_spreads_hot_key_across_partitions():
    packed = pack_keys(np.full(4000, 7, np.uint64), np.arange(4000), 20).to_pylist()
    assert sorted(holder for row in packed for holder in row["holder"]) == list(
        range(4000)
    )
    assert max(len(row["holder"]) for row in packed) < 300


def test_handles_edge_case_rows_and_empty_corpus(spark):
    docs = make_edge_case_corpus(spark)
    before = index_by_doc_id(docs)
    after = index_by_doc_id(remove_repeated_passages(docs))
    assert {
        doc_id: (row.text, row.n_removed, row.key) for doc_id, row in after.items()
    } == {doc_id: (row.text, 0, "mine") for doc_id, row in before.items()}
    assert [after[doc_id].n_words for doc_id in (100, 102, 105, 200)] == [
        0,
        0,
        3,
        60_000,
    ]
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0


def test_passage_removal_digests_match_reference_sql(spark, small_dir, tmp_path):
    passage = generate_text("passage", 55)
    edge_case_docs = make_edge_case_corpus(
        spark, [passage, f"\tbefore\n\n{passage}\x0b after\r", passage]
    )
    for data_dir in (
        small_dir,
        write_documents(edge_case_docs.filter("doc_id < 200"), tmp_path),
    ):
        actual = sorted(queries.passage_removal_digests(spark, data_dir).collect())
        assert actual == run_duckdb_query(queries_sql.PASSAGE_REMOVAL_DIGESTS, data_dir)
        assert any(row.n_removed for row in actual)
