"""Test the query plans against their reference SQL, and test the corpus pipeline stages."""

from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from embergrid.llm import plans, plans_sql
from embergrid.llm.tables import SCHEMAS, read_table
from embergrid.runtime import materialize, get_shared_dir, create_small_df
from tests.llm.support import (
    make_docs_df,
    collect_doc_ids,
    random_words,
    shuffled_columns,
)
from tests.support.compare import assert_same_rows

# Synthetic corpus: labelled texts (odd IDs contain the placeholder toxic word "zorp"), plus a test case for each stage.
BENCHMARK_ITEM = random_words(900, 20)
TEXTS = {
    n: " ".join([*random_words(n, 20), ("fine", "zorp")[n % 2]]) for n in range(200)
}
TEXTS |= {
    300: "a copy",
    301: "A COPY",
    302: None,
    303: "",
    None: "no id",
    330: " ".join(map(str, range(100_000))),
}
TEXTS |= {
    310: " ".join(random_words(901, 50)),
    311: " ".join(random_words(901, 48)),
    320: " ".join(["quoting", *BENCHMARK_ITEM]),
}
ROWS = [
    (doc_id, text, None, None, None)
    for doc_id, text in [*TEXTS.items(), (301, "A COPY")]
]
EXPECTED_KEPT_IDS = [*range(0, 200, 2), 301, 303, 310, 330, None]


@pytest.fixture(scope="module")
def small_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ROWS,
        "labels": [(n, 1, n % 2) for n in range(200)],
        "benchmark": [(1, " ".join(BENCHMARK_ITEM))],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_words", "common_lines", "infill_examples"]
)
def test_plan_matches_sql(spark, corpus_dir, name):
    plan = getattr(plans, name)
    sql = getattr(plans_sql, name.upper())
    conn = duckdb.connect()
    conn.sql(
        f"CREATE VIEW documents AS SELECT * FROM read_parquet('{corpus_dir}/documents.parquet')"
    )
    actual = plan(spark, corpus_dir)
    expected = conn.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_each_filter_removes_only_expected_documents(spark, small_corpus):
    docs_df = make_docs_df(spark, ROWS, SCHEMAS["documents"])
    columns = docs_df.columns
    remaining_ids = collect_doc_ids(docs_df)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (range(1, 200, 2), [300, 301, 302], [311], [320])
    ):
        docs_df = materialize(stage(spark, docs_df, small_corpus), as_table=True)
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.columns == columns and collect_doc_ids(docs_df) == remaining_ids


def test_filters_do_not_shuffle_text_when_broadcast_is_disabled(
    spark, small_corpus, no_broadcast, stored_frames
):
    docs_df = read_table(spark, small_corpus, "documents")
    results = [
        stage(spark, docs_df, small_corpus) for _, stage in corpus_pipeline.STAGES[:4]
    ]
    shuffled = set().union(*map(shuffled_columns, results + stored_frames))
    assert "address" in shuffled and shuffled.isdisjoint({"text", "words"})
    assert not any(map(shuffled_columns, results))


def test_pipeline_packs_retained_documents_and_removes_intermediate_files(
    spark, small_corpus
):
    shared_dir = Path(get_shared_dir(spark))
    files_before = set(shared_dir.rglob("*.parquet"))
    packed_df = corpus_pipeline.run(spark, small_corpus)
    assert collect_doc_ids(packed_df.filter("start = 0")) == EXPECTED_KEPT_IDS
    assert {
        file.as_uri() for file in set(shared_dir.rglob("*.parquet")) - files_before
    } == set(packed_df.inputFiles())


@pytest.mark.filterwarnings("ignore:there is no text with toxic")
def test_every_stage_handles_empty_input(spark, small_corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark,
                read_table(spark, small_corpus, "documents").limit(0),
                small_corpus,
            ).count()
            == 0
        )
