"""Tests for toxicity scoring. All insults and their obfuscations are synthetic test data."""

import re
from functools import partial
from itertools import product

import pytest

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    generate_text,
)
from tests.support import to_multiset
from tillproof.llm import queries, toxicity
from tillproof.llm.deobfuscation import best_reading, build_lattice, deobfuscate
from tillproof.llm.spelling import character_log_probability

INSULTS = ["nitwit", "dullard", "blockhead"]
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "n!7w!7": "nitwit",
    "du11@rd": "dullard",
    "duuuulllllard": "dullard",
    "b l o c k h e a d": "blockhead",
    "8.l.0.c.k.h.3.4.d": "blockhead",
    "n i t w i t d u l l a r d": "nitwit dullard",
}


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{generate_text(n, 40)} {INSULTS[n % 3]} {generate_text(-n, 9)}"
        for n in range(1, 61)
    ]
    docs = make_corpus(
        spark, toxic_texts + [generate_text(f"clean {n}", 50) for n in range(200)]
    )
    labels = [(n, int(n < 60)) for n in range(260)] + [
        (0, 0),
        (None, 1),
        (70, None),
        (999, 1),
    ]
    return toxicity.train(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )


@pytest.mark.parametrize(
    "stretch", ["n1tw!t", "d u 1 1", "1o0o!", "k.4-l 0", "miii$h4"]
)
def test_best_reading_is_the_most_likely_lattice_path(model, stretch):
    log_probability = partial(character_log_probability, model.spelling)

    def decode_path(path):
        return "".join(segment for segment, _ in path)

    def log_likelihood(path):
        words = [f"{word} " for word in re.findall("[a-z]+", decode_path(path))]
        spelling_score = sum(
            log_probability(w[:i], w[i]) for w in words for i in range(len(w))
        )
        return spelling_score + sum(channel_score for _, channel_score in path)

    best_path = max(product(*build_lattice(stretch)), key=log_likelihood)
    assert best_reading(log_probability, stretch) == decode_path(best_path)


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    plain = "Kalo, mitu! Rensha 1984 dor 3.14 + vo.\n"
    expected = {
        f"{plain}{text}, ka": f"{plain}{word}, ka"
        for text, word in OBFUSCATIONS.items()
    }
    restored_df = deobfuscate(make_corpus(spark, [*expected, None]), model.spelling)
    assert {row.text: row.restored for row in restored_df.collect()} == expected | {
        None: None
    }


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{generate_text('new', 30)} {word}"
        for word in ("kalo", *OBFUSCATIONS, *OBFUSCATIONS.values())
    ]
    rows_by_id = index_by_doc_id(toxicity.score(make_corpus(spark, texts), model))
    clean_score, *toxic_scores = (
        rows_by_id[doc_id].score for doc_id in range(len(texts))
    )
    assert clean_score < 0.05 < 0.9 < min(toxic_scores)
    assert toxic_scores[: len(OBFUSCATIONS)] == toxic_scores[len(OBFUSCATIONS) :]


def test_detects_insult_at_end_of_long_document(spark, model):
    docs = make_corpus(spark, [f"{generate_text('long', 60_000)} nitwit"])
    assert toxicity.remove_toxic(docs, model).count() == 0


def test_edge_case_rows_are_not_flagged_as_toxic(spark, model):
    docs = make_edge_case_corpus(spark)
    scores = {
        doc_id: row.score
        for doc_id, row in index_by_doc_id(toxicity.score(docs, model)).items()
    }
    assert 0 < scores[100] == scores[101] == min(scores.values())
    assert to_multiset(toxicity.remove_toxic(docs, model)) == to_multiset(docs)
    assert toxicity.score(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize("label", ["NULL", "0"])
def test_model_trained_without_positive_labels_removes_nothing(spark, label):
    docs = make_edge_case_corpus(spark)
    model = toxicity.train(docs, docs.selectExpr("doc_id", f"int({label}) AS toxic"))
    assert toxicity.remove_toxic(docs, model).count() == docs.count()


def test_held_out_recall_and_precision(spark, large_dir, compiled):
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labels_df = queries.read_table(spark, large_dir, "labels")
    confusion = to_multiset(held_out_df.join(labels_df, "doc_id"), "toxic", "predicted")
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])
