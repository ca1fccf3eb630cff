"""Tests for selecting rows by address (file and row position) and for the Bloom filter."""

import pytest
from pyspark.sql.functions import expr, lit, rand

from embergrid.llm import addresses, bloom
from embergrid.llm.addresses import (
    row_address,
    ensure_addressable,
    select_one_per_key,
    select_by_address,
    exclude_by_address,
)
from tests.llm.support import make_docs_df, collect_doc_ids, shuffled_columns


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a table of six Parquet files with 70,000 rows each, so every file spans more than two bitmaps."""
    path = f"{tmp_path_factory.mktemp('addresses')}/docs"
    spark.range(0, 420_000, numPartitions=6).selectExpr(
        "id AS doc_id", "'made up' AS text"
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("bytes_per_pass", [2**27, 20_000])
def test_filters_by_address_without_shuffle(
    stored, monkeypatch, no_broadcast, bytes_per_pass
):
    monkeypatch.setattr(addresses, "BITMAP_BYTES_PER_PASS", bytes_per_pass)
    is_selected = expr(
        "pmod(xxhash64(doc_id), 10) = 0 OR doc_id % 70000 IN (0, 32767, 32768, 69999)"
    )
    address_df = stored.filter(is_selected).select(row_address(stored))
    checksum_exprs = ("count(1)", "bit_xor(xxhash64(doc_id))")
    for result_df, condition in (
        (select_by_address(stored, address_df), is_selected),
        (exclude_by_address(stored, address_df), ~is_selected),
    ):
        assert (
            result_df.selectExpr(*checksum_exprs).first()
            == stored.filter(condition).selectExpr(*checksum_exprs).first()
        )
        assert result_df.columns == stored.columns and not shuffled_columns(result_df)


def test_each_pass_prunes_unrelated_files(stored):
    def count_scanned_files(pass_index):
        pass_df = stored.select(row_address(stored)).filter(
            f"pmod(address.file, 3) = {pass_index}"
        )
        scan = pass_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.selectedPartitions().totalNumberOfFiles()

    assert sum(map(count_scanned_files, range(3))) == 6


def test_only_simple_scans_skip_materialization(stored):
    scan_df = stored.filter("doc_id < 3").withColumn("extra", lit(1))
    assert ensure_addressable(scan_df) is scan_df
    for derived_df in (
        scan_df.unionAll(scan_df),
        scan_df.selectExpr("*", "explode(array(1, 2))"),
        scan_df.withColumn("lot", rand()),
    ):
        docs = ensure_addressable(derived_df)
        assert (
            docs is not derived_df
            and docs.select(row_address(docs)).distinct().count() == derived_df.count()
        )


def test_duplicate_rows_get_distinct_addresses(spark):
    edge_case_columns = ("1 AS twin", "2 AS twin", "NULL AS `no.type`")
    docs = ensure_addressable(
        make_docs_df(spark, [(1, "same")] * 3 + [(None, None)] * 2).selectExpr(
            "*", *edge_case_columns
        )
    )
    deduplicated_df = select_one_per_key(
        docs, docs.select("doc_id", row_address(docs)), "doc_id"
    )
    assert deduplicated_df.columns == docs.columns and collect_doc_ids(
        deduplicated_df
    ) == [1, None]


@pytest.mark.parametrize(("max_bytes", "most_strays"), [(2**27, 30), (20_000, 800)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bytes, most_strays
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    df = spark.range(400_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = bloom.bloom_prefilter(df, df.filter("id < 10000"), "key", 10_000)
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < most_strays
