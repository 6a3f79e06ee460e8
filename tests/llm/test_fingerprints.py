import statistics

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    generate_text,
    replace_random_words,
)
from tests.support import get_physical_plan
from tillproof.llm.fingerprints import MinHash, add_fingerprints, to_hex


def jaccard(left, right):
    a, b = (
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        for w in (left.split(), right.split())
    )
    return len(a & b) / len(a | b)


def estimates(spark, minhash, pairs):
    df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = df.select(
        *(minhash.fingerprint(col(name)).alias(name) for name in df.columns)
    )
    return [
        row[0]
        for row in fingerprints.select(
            minhash.similarity(*map(col, df.columns))
        ).collect()
    ]


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize(
    "n_words", [12, 900], ids=["mostly borrowed bins", "mostly filled bins"]
)
def test_jaccard_estimates_are_accurate_and_unbiased(spark, bits, n_words):
    texts = [generate_text(seed, n_words) for seed in range(40)]
    pairs = [
        (t, replace_random_words(t, 1 + n * n_words // 400, n))
        for n, t in enumerate(texts)
    ]
    similarities = estimates(spark, MinHash(bits=bits), pairs)
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(similarities, pairs)]
    assert max(map(abs, errors)) < 0.2
    assert abs(statistics.mean(errors)) < 0.025


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(60)] + [("", "word")]
    assert all(0 <= estimate < 0.1 for estimate in estimates(spark, MinHash(), pairs))


def test_ignores_case_and_whitespace_differences(spark):
    pairs = [("A b  C d\ne É", " a B c\td e é "), (None, " ")]
    assert estimates(spark, MinHash(), pairs) == [1.0, 1.0]


def test_handles_edge_case_rows(spark):
    df = add_fingerprints(make_edge_case_corpus(spark)).withColumn(
        "hex", to_hex(col("fingerprint"))
    )
    result = index_by_doc_id(df)
    assert {len(row.hex) for row in result.values()} == {256}
    assert result[100].hex == result[101].hex == result[102].hex != result[103].hex
    assert result[None].hex == result[300].hex
    assert add_fingerprints(make_corpus(spark, [])).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        add_fingerprints(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))


def test_rejects_invalid_parameters():
    for invalid_kwargs in ({"bins": 100}, {"bits": 3}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            MinHash(**invalid_kwargs)
