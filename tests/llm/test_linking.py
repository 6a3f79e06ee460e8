import random

from pyspark.sql.functions import lit

from tests.llm.corpora import brute_force_components
from tests.support import collect_as_dict
from tillproof.llm.linking import connect_buckets


def run_connect_buckets(spark, members, link_condition):
    """Return the connected components and the number of candidate pairs verified."""
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter(link_condition).select("node", "other")

    members_df = spark.createDataFrame(members, ["bucket", "node"]).withColumn(
        "trait", lit(0)
    )
    components_df = connect_buckets(
        members_df, lambda left, right: left == right, verify
    )
    return collect_as_dict(components_df, "node", "least"), sum(pair_counts)


def test_finds_all_sparse_links_in_buckets_larger_than_a_tile(spark):
    nodes = random.Random(0).sample(range(3000), 600)
    expected_roots = brute_force_components(
        nodes, lambda left, right: right - left <= 3
    )
    components, _ = run_connect_buckets(
        spark, [(0, node) for node in nodes], "abs(node - other) <= 3"
    )
    assert components == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_large_component_needs_linear_comparisons_despite_unrelated_pivot(spark):
    members = [(0, node) for node in range(3001)]
    components, pair_count = run_connect_buckets(spark, members, "node * other > 0")
    assert components == dict.fromkeys(range(2, 3001), 1)
    assert pair_count < 5 * len(members)
