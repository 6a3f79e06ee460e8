"""Small synthetic corpora for the tests."""

import random

import duckdb
import pyarrow as pa

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = """bucket count component end fingerprint first holder ids key least line_no n_words node
    other removed restored row score shard size spans start value""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  two\tThree\n",
    "no break  wide \u0085next",
    "nul\x00byte é ß İ 語 🙂 ▁",
    "!!! --- 123",
    "x" * 5000,
]


def generate_text(seed, n_words, syllables="ka lo mi tu ren sha vo ip nel dor"):
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.getrandbits(24):x}"
    return " ".join(words)


def make_corpus(spark, texts, partitions=3):
    """Build a documents DataFrame from (doc_id, text) pairs, or from texts numbered by position."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_corpus(spark, texts=()):
    """Build a corpus of the given texts, edge case texts (IDs from 100), a very long text (200), a
    duplicated row (300), a copy of its text with a null ID, and columns with conflicting names.
    """
    duplicate_text = generate_text("repeated", 80)
    rows = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, generate_text("long", 60_000)),
    ]
    rows += [(300, duplicate_text), (300, duplicate_text), (None, duplicate_text)]
    return make_corpus(spark, rows).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def index_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that rows sharing an ID are equal."""
    rows_by_id = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row.doc_id, row) == row
    return rows_by_id


def write_documents(docs, output_dir):
    """Write the ``documents`` table to a directory and return the directory's path."""
    output_dir.mkdir(exist_ok=True)
    duckdb.from_arrow(docs.toArrow()).write_parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def run_duckdb_query(statement, data_dir, *parameters):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.execute(statement, parameters).fetchall())


def brute_force_components(nodes, are_linked):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    roots = {node: node for node in nodes}
    for left in nodes:
        for right in nodes:
            if left < right and roots[left] != roots[right] and are_linked(left, right):
                low, high = sorted((roots[left], roots[right]))
                roots = {
                    node: low if root == high else root for node, root in roots.items()
                }
    return roots
