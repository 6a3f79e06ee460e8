import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    generate_text,
    run_duckdb_query,
    write_documents,
)
from tillproof.llm import context_mixing, queries, queries_sql, unigrams
from tillproof.llm.context_counts import count_contexts, map_counts
from tillproof.llm.context_mixing import add_event_costs, extract_events


def make_event_counts(spark, events):
    columns = np.unique(events, return_counts=True)
    return spark.createDataFrame(pa.table(list(columns), ["value", "count"]))


@pytest.fixture(scope="module")
def model(spark):
    phrases = [
        f"{generate_text(n, 30)} one two three four {generate_text(-n, 30)}"
        for n in range(1, 300)
    ]
    return context_mixing.train(make_corpus(spark, phrases))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB \t\nÉ\x00", max_size=12), min_size=1, max_size=5)
)
def test_events_encode_each_byte_with_five_byte_context(texts):
    events, bounds = extract_events(pa.array(texts, pa.string()))
    for text, text_events in zip(texts, np.split(events, bounds[1:-1])):
        words = (text or "").encode().lower().split()
        encoded = b"\xff" * 5 + b"".join(word + b" " for word in words) + b"\xff"
        expected = [
            int.from_bytes(encoded[i : i + 6], "little")
            for i in range(len(encoded) - 5)
        ]
        assert text_events.tolist() == expected


@pytest.mark.parametrize("context", [b"\xff" * 5, b"kalo ", b"e two", b"qqqqq"])
def test_next_byte_probabilities_sum_to_one(spark, model, context):
    events = np.arange(256) << 40 | int.from_bytes(context, "little")
    costs = (
        add_event_costs(model, make_event_counts(spark, events))
        .toArrow()["cost"]
        .to_numpy()
    )
    assert (2**-costs).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_contexts_do_not_reuse_seen_context_counts(spark, model):
    # None of these bytes occur in the training data, so the suffix costs the same after each one.
    texts = [
        chr(byte) + suffix for byte in range(0x10, 0x1C) for suffix in ("", " ka lo mi")
    ]
    scores = index_by_doc_id(context_mixing.score(make_corpus(spark, texts), model))
    suffix_bits = [scores[n + 1].bits - scores[n].bits for n in range(0, len(texts), 2)]
    assert suffix_bits == pytest.approx([suffix_bits[0]] * len(suffix_bits), abs=1e-4)


def test_context_counts_match_brute_force(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    train_events, query_events = (
        extract_events(pa.array([generate_text(n, 200), "é語" * n]))[0] for n in (1, 2)
    )

    def get_contexts(event):
        *history, byte = event.to_bytes(6, "little")
        return [
            (*history[5 - k :], n, byte >> 8 - n) for k in range(6) for n in range(9)
        ]

    def to_count_lists(events, context_counts):
        return context_counts.reshape(-1, len(events)).T.tolist()

    expected_counts = Counter(
        context for event in train_events.tolist() for context in get_contexts(event)
    )
    counts = count_contexts(make_event_counts(spark, train_events))
    rows = map_counts(
        make_event_counts(spark, query_events), counts, to_count_lists, "array<bigint>"
    ).collect()
    assert {row.value: row.result for row in rows} == {
        event: [expected_counts[context] for context in get_contexts(event)]
        for event in query_events.tolist()
    }


def test_context_mixing_scores_are_independent_of_broadcast_limit(spark, model):
    docs = make_corpus(
        spark, [None, "é 語", *(generate_text(n % 4, 100) for n in range(6))]
    )
    results = (
        index_by_doc_id(context_mixing.score(docs, model, limit))
        for limit in (0, 500, 1 << 20)
    )
    joined, hybrid, broadcast = (
        [rows[doc_id].bits for doc_id in range(8)] for rows in results
    )
    assert joined == pytest.approx(broadcast) and hybrid == pytest.approx(broadcast)


def test_held_out_text_costs_near_entropy_and_noise_costs_much_more(spark, model):
    text = generate_text("held out", 2000)
    noise = "".join(random.Random(0).sample(text, len(text)))
    phrases = ["ka one two three four ka", "ka four three one two ka"]
    scores = index_by_doc_id(
        context_mixing.score(make_corpus(spark, [text, noise, *phrases]), model)
    )
    entropy = 2000 * (2 + 2.5 * math.log2(10))
    assert 0.97 * entropy < scores[0].bits < 1.1 * entropy
    assert scores[1].bits_per_byte > 3 * scores[0].bits_per_byte
    assert scores[2].bits + 10 < scores[3].bits


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    docs = make_edge_case_corpus(spark)
    scores, single_partition_scores = (
        index_by_doc_id(context_mixing.score(df, model))
        for df in (docs, docs.repartition(1))
    )
    assert {doc_id: row.bits for doc_id, row in scores.items()} == pytest.approx(
        {doc_id: row.bits for doc_id, row in single_partition_scores.items()}
    )
    assert all(-math.inf < row.log10_probability < 0 for row in scores.values())
    assert (
        scores[100].bits
        == scores[101].bits
        == scores[102].bits
        == scores[100].bits_per_byte
    )


def test_untrained_model_costs_eight_bits_per_byte(spark):
    empty_docs = make_corpus(spark, [])
    docs = make_corpus(spark, ["any text"])
    (row,) = context_mixing.score(docs, context_mixing.train(empty_docs)).collect()
    assert row.bits_per_byte == pytest.approx(8)
    (row,) = unigrams.score(docs, unigrams.count_tokens(empty_docs)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0)
    assert unigrams.score(empty_docs, unigrams.count_tokens(docs)).count() == 0


def test_unigram_scores_are_independent_of_broadcast_limit(spark):
    docs = make_edge_case_corpus(spark)
    counts = unigrams.count_tokens(docs.filter("doc_id % 2 = 0"))
    joined, hybrid = (
        unigrams.score(docs, counts, limit).sort("doc_id").collect()
        for limit in (0, 500)
    )
    assert len(joined) == docs.count()
    assert [row.n_known for row in joined] == [row.n_known for row in hybrid]
    assert [row.base_score for row in joined] == pytest.approx(
        [row.base_score for row in hybrid]
    )


def test_query_unigram_columns_match_reference_sql(spark, small_dir, tmp_path):
    for data_dir in (
        small_dir,
        write_documents(make_edge_case_corpus(spark).filter("doc_id < 300"), tmp_path),
    ):
        result = sorted(queries.language_model_scores(spark, data_dir).collect())
        held_out_ids = [
            row.doc_id for row in result if zlib.crc32(b"%d" % row.doc_id) % 5 == 1
        ]
        assert [row.doc_id for row in result if row.held_out] == held_out_ids
        expected = run_duckdb_query(queries_sql.UNIGRAM_SCORES, data_dir, held_out_ids)
        assert [(row.doc_id, *row[2:6]) for row in result] == [
            pytest.approx(row, rel=1e-9) for row in expected
        ]
