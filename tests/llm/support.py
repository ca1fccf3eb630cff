"""Helpers for building small test corpora. All text is synthetic."""

import random

from embergrid.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc_key group salt n_rows score label digest node block row shard position seed words kept count
    address _metadata file stretch bitmap sort_key mask form cuts draws n_units high low number dropped links
""".split()


def random_words(seed, n_words):
    """Generate synthetic words. Different seeds produce sequences with no passage in common."""
    rng = random.Random(seed)
    return [
        "".join(
            rng.choices(("ba", "ke", "li", "mo", "nu", "rä", "sé"), k=rng.randint(2, 3))
        )
        for _ in range(n_words)
    ]


def random_sentences(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice([""] * 10 + [",", ".", ".\n"])
        for word in random_words(seed, n_words)
    )


def make_docs_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Create a DataFrame from `rows`, with extra columns whose names collide with the operators' internal ones."""
    return create_small_df(spark, rows, schema).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def collect_doc_ids(docs):
    return sorted(
        (row.doc_id for row in docs.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def shuffled_columns(frame):
    """Return the names of all columns shuffled by an exchange in the physical plan of `frame`."""
    nodes = [frame._jdf.queryExecution().executedPlan()]
    column_names = set()
    for node in nodes:
        nodes += (
            [node.executedPlan()]
            if node.nodeName() == "AdaptiveSparkPlan"
            else _seq_to_list(node.children())
        )
        if node.nodeName() == "Exchange":
            column_names.update(column.name() for column in _seq_to_list(node.output()))
    return column_names


def _seq_to_list(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
