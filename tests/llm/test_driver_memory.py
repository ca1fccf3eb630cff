"""Tests that the Spark driver releases freed memory to the operating system."""

from embergrid.llm import driver_memory
from embergrid.llm.exact_dedup import DigestIndex, drop_exact_duplicates


def test_trims_jvm_native_heap(spark):
    assert driver_memory.release_driver_memory(spark).startswith("Trim native heap")


def test_deduplication_releases_memory_between_steps(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(
        driver_memory, "release_memory", lambda: release_calls.append(True)
    )
    docs = spark.range(4).selectExpr("id AS doc_id", "STRING(id div 2) AS text")
    assert sorted(
        row.doc_id
        for row in drop_exact_duplicates(docs, DigestIndex.temporary(spark)).collect()
    ) == [1, 3]
    assert len(release_calls) == 2
