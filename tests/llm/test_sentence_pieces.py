import os
import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import make_edge_case_corpus, index_by_doc_id, make_corpus
from tillproof.llm import queries
from tillproof.llm.sentence_pieces import DEFAULT_MODEL, decode, encode, load_model


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def test_round_trip_matches_sentencepiece_on_edge_cases_and_random_text(
    spark, model, library
):
    rng = random.Random(0)
    fragments = [
        *"  \n\r\t▁aeinrst.=-_0é語🙂\x00�\U0010ffff",
        "<s>",
        "</s>",
        "<0x41>",
        "the",
        "    ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(99)]
    long_words = [
        " " * 1000 + "x",
        "ab" * 3000,
        "=" * 777,
        "語𠀀" * 200,
        "interest" * 100,
    ]
    docs = make_edge_case_corpus(spark, texts).unionByName(
        make_corpus(spark, long_words), True
    )
    for row in encode(docs, model, round_trip=True).collect():
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)


def test_decode_matches_sentencepiece_on_random_ids(spark, model, library):
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        *(3 + byte for byte in "é語🙂".encode()),
        3 + 0xFF,
        262,
    ]
    id_rows = [(rng.choices(id_pool, k=rng.randrange(8)),) for _ in range(2000)]
    for row in decode(
        spark.createDataFrame(id_rows, "ids array<int>"), model
    ).collect():
        assert row.decoded == library.decode(row.ids), row.ids


def test_decode_skips_null_and_out_of_range_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 272, 10**6],)], "ids array<int>"
    )
    assert [row.decoded for row in decode(ids_df, model).collect()] == ["", "the"]


def test_invalid_utf8_bytes_become_replacement_characters(spark, model):
    corrupt_df = spark.sql(
        "SELECT string(X'61FF62') AS text"
    )  # Synthetic invalid UTF-8
    assert encode(corrupt_df, model, round_trip=True).first().decoded == "a\ufffdb"


def test_handles_null_text_without_eos_and_empty_corpus(spark, model):
    assert encode(make_corpus(spark, [None]), model, add_end=False).first().ids == []
    assert decode(encode(make_corpus(spark, []), model), model).count() == 0


def test_token_digests_match_sentencepiece(spark, small_dir, library):
    actual = index_by_doc_id(queries.token_digests(spark, small_dir))
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        assert actual[row["doc_id"]] == (row["doc_id"], len(ids), *digests)
