"""Exact deduplication against a persistent digest index, in pure Spark SQL.

Texts are duplicates if they are identical after ASCII lower-casing. Only their SHA-256 digests are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)

from embergrid.llm.addresses import row_address, ensure_addressable, select_one_per_key
from embergrid.llm.frames import (
    bucketed_table,
    join_summary,
    select_keyed_texts,
    summarize_groups,
    text_or_empty,
)
from embergrid.runtime import (
    materialize,
    materialize_with_metric,
    repartition_if_small,
    create_scratch_dir,
    task_count,
)
from embergrid.sources.filesystem import Storage

_INDEX_ENTRY_SCHEMA = "digest BINARY, keep_id BIGINT"


class DigestIndex:
    """Maps every digest seen so far to the `keep_id` of its canonical document, stored as Parquet in `directory`.

    The files are bucketed and sorted by digest, so a join shuffles only the incoming side, regardless of index size.
    `n_buckets` applies only to a new index; an existing one keeps its bucket count. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, directory: str, n_buckets: int | None = None
    ) -> None:
        self._spark = spark
        existing_paths = Storage(spark).glob(f"{directory}/buckets-*")
        self.n_buckets = (
            int(existing_paths[0].rpartition("-")[2])
            if existing_paths
            else n_buckets or task_count(spark)
        )
        self._files = f"{directory}/buckets-{self.n_buckets}"
        if not existing_paths:
            self._write(spark.sql("SELECT X'' AS digest, 0L AS keep_id WHERE false"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "digests"))

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with bucketed_table(
            self._spark, self._files, _INDEX_ENTRY_SCHEMA, "digest", self.n_buckets
        ) as table_name:
            return self._spark.table(table_name)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the `entries` whose digest is not in the index, using a sort-merge anti-join."""
        repartitioned_df = entries.repartition(self.n_buckets, "digest")
        return repartitioned_df.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def add(self, entries: DataFrame) -> None:
        """Append the `entries` not yet in the index. Expects one row per digest. Safe to retry after a failure."""
        self._write(self.unseen(entries))

    def compacted(self, directory: str, n_buckets: int | None = None) -> "DigestIndex":
        """Copy the index to another directory with one file per bucket. Useful after many incremental loads."""
        compacted_index = DigestIndex(
            self._spark, directory, n_buckets or self.n_buckets
        )
        compacted_index.add(self.entries())
        return compacted_index

    def _write(self, entries: DataFrame) -> None:
        with bucketed_table(
            self._spark, self._files, _INDEX_ENTRY_SCHEMA, "digest", self.n_buckets
        ) as table_name:
            entries.select("digest", "keep_id").write.insertInto(table_name)


def text_digest(text_col: str) -> Column:
    """Return the 32-byte SHA-256 of a column with A to Z lower-cased. Pure ASCII text uses `lower` as a fast path."""
    translated = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(
        sha2(
            when(octet_length(text_col) == length(text_col), lower(text_col)).otherwise(
                translated
            ),
            256,
        )
    )


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, loads: int = 1
) -> DataFrame:
    """Add the new texts in `docs` to `index`, and map every row to the canonical document for its text.

    The canonical document is the one already in the index, or else the one with the largest id. A backfill can be
    committed in several `loads`, which process id ranges in descending order and so match the result of a single load.

    Returns `doc_id`, `keep_id`, `group_size` (rows of `docs` with this text), `kept`, `text_sha256` and `doc_key`.
    Null texts are treated as empty, and long texts are compared in full. Null ids have the lowest priority. Duplicate
    rows are counted and get the same result. Other columns are ignored regardless of name. Rerunning on the same
    documents is idempotent, and empty input produces empty output.
    """
    return _load(
        select_keyed_texts(docs).selectExpr("*", "doc_key.doc_id"),
        "doc_key",
        index,
        loads,
    ).selectExpr(
        "doc_id",
        "keep_id",
        "n_rows AS group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, loads: int = 1
) -> DataFrame:
    """Return one row per text among those `find_exact_duplicates` keeps, preserving all columns regardless of name."""
    docs = ensure_addressable(docs)
    texts = docs.select(row_address(docs), text_or_empty(), col("doc_id").cast("long"))
    return select_one_per_key(
        docs,
        _load(texts, "address", index, loads).filter("doc_id <=> keep_id"),
        "digest",
    )


def _load(texts: DataFrame, row_key: str, index: DigestIndex, loads: int) -> DataFrame:
    """Add the texts to `index`, and replace each text with its `digest`, `keep_id` and group size `n_rows`."""
    hashed_df = repartition_if_small(texts).select(
        row_key, "doc_id", text_digest("text").alias("digest")
    )
    digests, (min_id, max_id) = materialize_with_metric(
        hashed_df, "struct(min(doc_id), max(doc_id))", as_table=True
    )
    digests_with_load = digests.withColumn(
        "load", _id_range_index(min_id or 0, max_id or 0, loads)
    )
    entries = materialize(
        summarize_groups(
            digests_with_load, ["digest", "load"], "max(doc_id) AS keep_id"
        ),
        as_table=True,
    )
    for load_index in range(loads):
        index.add(entries.filter(f"load = {load_index}"))
    group_sizes = entries.groupBy("digest").agg(F.sum("n_rows").alias("n_rows"))
    groups = group_sizes.join(index.entries().hint("merge"), "digest")
    return join_summary(digests, groups, ["digest"], spread_by=row_key)


def _id_range_index(min_id: int, max_id: int, loads: int) -> Column:
    """Assign `doc_id` to one of `loads` equal-width ranges, numbered from the highest. Null ids go to the last range."""
    if loads < 1:
        raise ValueError("there must be at least one load")
    boundaries = [
        max_id - (max_id - min_id) * step // loads for step in range(1, loads)
    ]
    return sum(
        (when(col("doc_id") > boundary, 0).otherwise(1) for boundary in boundaries),
        lit(0),
    )
