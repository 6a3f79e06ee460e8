from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tests.llm.corpora import make_edge_case_corpus, make_corpus, generate_text
from tests.support import to_multiset
from tillproof.llm import sharding
from tillproof.llm.min_cost_flow import solve_min_cost_flow


def get_shard_sizes(df):
    return Counter(
        dict(df.groupBy("shard").agg(F.sum(sharding.document_size())).collect())
    )


@pytest.fixture
def reshard(spark, tmp_path):
    def write_and_reshard(docs, shard_expr, *reshard_args):
        old_path = f"{tmp_path}/old shards"
        new_path = f"{tmp_path}/new shards"
        sharding.write_shards(docs, shard_expr, old_path)
        transfers = sharding.reshard(spark, old_path, new_path, *reshard_args)
        return (
            sharding.read_shards(spark, old_path),
            sharding.read_shards(spark, new_path),
            transfers,
        )

    return write_and_reshard


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_is_feasible_and_optimal(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(0, 4, 3)
    capacities = rng.integers(3, 5, 3)
    costs = rng.integers(0, 9, (3, 3))
    allocations = (
        [row for row in product(range(4), repeat=3) if sum(row) == n] for n in supplies
    )
    feasible_flows = [
        flow
        for flow in map(np.array, product(*allocations))
        if all(flow.sum(0) <= capacities)
    ]
    solution = solve_min_cost_flow(supplies, capacities, costs)
    assert any(np.array_equal(solution, flow) for flow in feasible_flows)
    assert (solution * costs).sum() == min(
        (flow * costs).sum() for flow in feasible_flows
    )


def test_reshard_moves_only_surplus_and_reuses_unchanged_files(spark, reshard):
    docs = make_corpus(spark, [generate_text(n, 5 + n % 40) for n in range(900)])
    old_df, new_df, transfers = reshard(docs, least(col("doc_id") % 10, lit(2)), 4)

    target_size = get_shard_sizes(old_df).total() / 4
    assert get_shard_sizes(new_df) == pytest.approx(
        dict.fromkeys(range(4), target_size), rel=0.02
    )
    assert to_multiset(new_df, "doc_id", "text") == to_multiset(docs)
    moved_df = new_df.join(old_df, ["doc_id", "shard"], "left_anti")
    assert get_shard_sizes(moved_df).total() == sum(
        transfer.size for transfer in transfers
    )
    assert get_shard_sizes(moved_df).total() == pytest.approx(
        get_shard_sizes(old_df)[2] - target_size, rel=0.01
    )
    unchanged_files = {path for path in old_df.inputFiles() if "shard=2" not in path}
    assert set(new_df.inputFiles()) & set(old_df.inputFiles()) == unchanged_files


def test_retired_shards_move_to_lowest_cost_target(spark, reshard):
    docs = make_corpus(spark, [generate_text(n, 20) for n in range(100)])
    _, new_df, _ = reshard(
        docs, col("doc_id") % 4, {0: 10**6, 3: 10**6}, lambda a, b: abs(a - b)
    )
    assert to_multiset(new_df, "doc_id", "shard") == to_multiset(
        [(n, 0 if n % 4 < 2 else 3) for n in range(100)]
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, reshard):
    hot_text = generate_text("hot", 20)
    repeated_text = generate_text("modest", 20)
    docs = make_corpus(
        spark,
        [hot_text] * 2000
        + [repeated_text] * 50
        + [generate_text(n, 20) for n in range(2000)],
    )
    _, new_df, _ = reshard(docs, lit(0), 8)
    assert get_shard_sizes(new_df) == pytest.approx(
        dict.fromkeys(range(8), get_shard_sizes(new_df).total() / 8), rel=0.15
    )
    assert len(get_shard_sizes(new_df.filter(col("text") == repeated_text))) == 1


def test_reshard_rejects_insufficient_capacity(spark, reshard):
    with pytest.raises(ValueError, match="can't hold"):
        reshard(make_corpus(spark, ["four"]), lit(0), {0: 4})


def test_edge_case_rows_are_preserved_and_get_contiguous_indexes(spark, reshard):
    docs = make_edge_case_corpus(spark)
    _, new_df, _ = reshard(docs, col("doc_id") % 2, 3)
    assert to_multiset(new_df.drop("shard")) == to_multiset(docs.drop("shard"))
    counts = new_df.groupBy("shard").agg(F.count("*")).collect()
    expected = [(shard, slot) for shard, count in counts for slot in range(count)]
    assert to_multiset(
        sharding.add_shard_row_index(new_df), "shard", "slot"
    ) == to_multiset(expected)


def test_reshard_handles_empty_corpus(spark, reshard):
    _, new_df, transfers = reshard(make_corpus(spark, []), lit(0), 8)
    assert new_df.columns == ["doc_id", "text", "shard"]
    assert (sharding.add_shard_row_index(new_df).count(), transfers) == (0, [])
