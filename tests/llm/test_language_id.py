from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    generate_text,
)
from tillproof.llm import queries
from tillproof.llm.language_id import viterbi_decode, identify_languages, train

# Syllables of synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo ip nel dor",
    "bb": "gré zu pfa oux cy wé",
    "cc": "жи ко на ду",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 60, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    return train(
        spark.createDataFrame([*rows, (None, "dd"), ("text", None)], ["text", "lang"])
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    bounds = np.cumsum([0, *rng.integers(0, 7, 8)])
    scores = rng.normal(size=(bounds[-1], 3))
    labels = viterbi_decode(scores, bounds, 0.7)
    for start, end in pairwise(bounds):

        def score_path(path):
            switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(scores[start + n, label] for n, label in enumerate(path))
                - 0.7 * switches
            )

        best_score = max(map(score_path, product(range(3), repeat=end - start)))
        assert score_path(labels[start:end]) == pytest.approx(best_score)


def test_splits_mixed_language_text_into_spans(spark, model):
    span_specs = [("bb", 12), ("aa", 40), ("cc", 1), ("bb", 10)]
    parts = [
        generate_text(f"new {n}", n, SYLLABLES[lang]) + " 42 " for lang, n in span_specs
    ]
    bounds = np.cumsum([0, *map(len, parts)]).tolist()
    foreign_word_text = f"{generate_text('x', 9)} grézu {generate_text('y', 9)}"
    result = index_by_doc_id(
        identify_languages(
            make_corpus(spark, [foreign_word_text, "".join(parts)], partitions=1), model
        )
    )
    assert result[0].spans == [(0, len(foreign_word_text), "aa")]
    assert result[1].spans == [
        (*span, lang) for span, (lang, _) in zip(pairwise(bounds), span_specs)
    ]
    assert result[1].lang_pred == "aa" and 0.5 < result[1].score < 0.8 < result[0].score


def test_falls_back_to_script_for_unseen_letters(spark, model):
    (row,) = identify_languages(make_corpus(spark, ["щэф"]), model).collect()
    assert (row.lang_pred, row.score) == ("cc", 1.0)


def test_handles_edge_case_rows(spark, model):
    result = index_by_doc_id(
        identify_languages(make_edge_case_corpus(spark, ["語 한", "́ ½"]), model)
    )
    for doc_id in (1, 100, 101, 102, 107):
        assert (
            result[doc_id].lang_pred,
            result[doc_id].score,
            result[doc_id].spans,
        ) == ("und", 0.0, [])
    assert (result[0].lang_pred, result[0].score) == ("aa", pytest.approx(1 / 3))
    assert result[200].lang_pred == result[None].lang_pred == "aa"
    assert all(0 <= row.score <= 1 for row in result.values())
    assert identify_languages(make_corpus(spark, []), model).count() == 0


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_corpus(spark, ["some text"]).selectExpr("*", "string(NULL) AS lang")
    assert identify_languages(docs, train(docs)).first().lang_pred == "und"


def test_held_out_accuracy(spark, medium_dir):
    predictions = queries.predicted_languages(spark, medium_dir).filter("held_out")
    predictions = predictions.join(queries.read_table(spark, medium_dir), "doc_id")
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
