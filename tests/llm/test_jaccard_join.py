import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_edge_case_corpus,
    index_by_doc_id,
    make_corpus,
    brute_force_components,
    generate_text,
    run_duckdb_query,
    replace_random_words,
)
from tests.support import to_multiset, collect_as_dict
from tillproof.llm import queries, queries_sql
from tillproof.llm.jaccard_join import (
    Similarity,
    remove_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)


def make_text_variants():
    """Yield texts of varying length, with variants above and below any similarity threshold."""
    rng = random.Random(0)
    boilerplate = generate_text("boilerplate", 30)
    for n_words in (1, 3, 6, 9, 12, 14, 20, 29, 42, 64, 95, 200):
        text = generate_text(n_words, n_words)
        yield from (text, f"{boilerplate} {text}")
        for seed in range(12):
            variant = replace_random_words(
                text, rng.randint(0, 1 + n_words // 40), seed
            )
            yield f"{variant} {generate_text(f'{n_words} {seed}', rng.randint(0, 1 + n_words // 3))}"


def shingles(words, width):
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_similar_groups_match_brute_force(spark, width, threshold):
    texts = list(make_text_variants())
    sets = [shingles(text.split(), width) for text in texts]
    roots = brute_force_components(
        range(len(sets)),
        lambda a, b: len(sets[a] & sets[b])
        >= Fraction(threshold) * len(sets[a] | sets[b]),
    )
    result = find_similar_groups(
        make_corpus(spark, texts), Similarity(width, float(threshold))
    )
    assert to_multiset(result) == to_multiset(
        [(n, len(sets[n]), roots[n]) for n in roots]
    )


def test_similar_pairs_match_brute_force(spark):
    texts = list(make_text_variants())
    sets = [shingles(text.split(), 5) for text in texts]
    representative_ids = [sets.index(shingle_set) for shingle_set in sets]
    pairs = combinations(sorted(set(representative_ids)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    result = find_similar_pairs(make_corpus(spark, texts))
    assert to_multiset(result.links) == to_multiset(links)
    assert collect_as_dict(result.membership, "doc_id", "representative_id") == dict(
        enumerate(representative_ids)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_sets_at_threshold_pass_key_overlap_and_bitmap_filters(threshold):
    similarity = Similarity(1, threshold)
    for n_shared in range(1, 150):
        n_unshared = int(n_shared / threshold + 1e-9) - n_shared
        for n_left_only in {0, n_unshared // 2}:
            words = [f"{n_shared}-{n}" for n in range(n_shared + n_unshared)]
            texts = pa.array(
                [
                    " ".join(words[: n_shared + n_left_only]),
                    " ".join(words[n_left_only:]),
                ]
            )
            sketches = similarity.sketches(*similarity.shingle_sets(texts))
            left, right = np.flatnonzero(
                sketches.band == sketches.band[sketches.resident].max()
            )
            keys = np.split(sketches.keys, sketches.key_bounds[1:-1])
            bits = sketches.bits.to_pylist()
            assert (
                len(np.intersect1d(keys[left], keys[right]))
                > sketches.spare[[left, right]].max()
            )
            differing_bits = np.bitwise_xor(bits[left], bits[right]).view("u8")
            assert np.bitwise_count(differing_bits).sum() <= n_unshared


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark, ["one TWO three", None, " "])
    result = {
        doc_id: row[1:]
        for doc_id, row in index_by_doc_id(find_similar_groups(docs)).items()
    }
    assert result[0] == result[104] == (1, 0)
    assert all(result[doc_id] == (0, doc_id) for doc_id in (1, 2, 100, 101, 102))
    assert (result[300], result[None], result[200][1]) == ((76, 300), (76, None), 200)
    assert to_multiset(remove_near_duplicates(docs)) == to_multiset(
        docs.filter("NOT doc_id <=> 104")
    )
    assert find_similar_groups(make_corpus(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir, compiled):
    result = sorted(queries.near_duplicate_groups(spark, medium_dir).collect())
    assert result == run_duckdb_query(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
