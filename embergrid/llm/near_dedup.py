"""Near-duplicate detection using BagMinHash LSH banding and exact multiset overlap.

Documents with identical shingle bags collapse into one *node*. Nodes that match in a band share a bucket, and the
connected components over shared buckets are the candidate groups, so a node is in one group no matter how many bands
match. Only candidate texts are reread, and only their shingle hashes are passed to `verification`, which splits each
group into verified clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.llm import bloom
from embergrid.llm.addresses import (
    row_address,
    ensure_addressable,
    select_one_per_key,
    select_by_address,
)
from embergrid.llm.bag_minhash import compute_signatures
from embergrid.llm.frames import (
    join_summary,
    select_keyed_texts,
    small_batches,
    summarize_groups,
    text_or_empty,
)
from embergrid.llm.shingles import Bags
from embergrid.llm.verification import JaccardVerifier, with_cluster_id
from embergrid.llm.words import slice_batches, mix64
from embergrid.operators.components import connected_components
from embergrid.runtime import materialize, materialize_with_metric, repartition_if_small

INITIAL_BANDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the weighted Jaccard similarity of their shingle bags is at least `threshold`.

    A pair with similarity s shares a bucket with probability 1 - (1 - s ** band_slots) ** bands. With the defaults,
    that is 0.99994 at the threshold and 0.9999997 at 0.85. Every match is verified against the full texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with the digest and size of its shingle bag, and its LSH bucket for each band."""
        for batch in slice_batches(batches):
            bags = Bags.of(batch["text"], self.shingle_words)
            signatures = compute_signatures(
                bags.shingles, bags.weights, bags.bounds, self.bands * self.band_slots
            )
            buckets = (
                mix64(signatures)
                .reshape(-1, self.band_slots)
                .sum(axis=1)
                .view(np.int64)
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(0, len(buckets) + 1, self.bands), buckets
            )
            columns = {
                "digest": bags.digests(),
                "size": bags.totals(),
                "buckets": buckets,
            }
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "address": batch["address"], **columns}
            )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with its serialized shingle bag."""
        for batch in slice_batches(batches):
            bags = Bags.of(batch["text"], self.shingle_words)
            yield pa.record_batch({"address": batch["address"], "bag": bags.packed()})


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by transitive near-duplicate matches, marking the lowest id in each cluster as kept.

    Returns `doc_id`, `class_id` (the kept id), `class_size`, `kept` and `doc_key` for each row. A text shorter than
    one shingle only matches texts with the same words, so null and empty texts form one cluster. Long texts are not
    truncated, and the threshold is inclusive. Null ids rank last. Duplicate rows count toward the cluster size and get
    the same result. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    return _cluster_documents(
        ensure_addressable(docs.select("doc_id", "text")), config
    ).drop("address")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of `docs` per `find_near_duplicates` cluster, preserving all columns regardless of name."""
    docs = ensure_addressable(docs)
    return select_one_per_key(
        docs, _cluster_documents(docs, config).filter("kept"), "doc_key"
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs, row_address(docs))
    schema = f"{texts.drop('text').schema.toDDL()}, digest BINARY, size BIGINT, buckets ARRAY<BIGINT>"
    signatures = repartition_if_small(texts).mapInArrow(
        lambda batches: config.sign(batches), schema
    )
    with small_batches(docs.sparkSession):
        signatures = materialize(
            signatures.selectExpr("*", "monotonically_increasing_id() AS row"),
            as_table=True,
        )
    rows = join_summary(
        signatures,
        summarize_groups(signatures, ["digest"], "min(row) AS node"),
        ["digest"],
        spread_by="row",
    )
    rows = materialize(rows.drop("digest", "n_rows"), as_table=True)
    nodes = rows.filter("row = node")

    candidates = nodes.select("node", "size", "address").join(
        _find_candidate_groups(nodes.select("node", "buckets")), "node"
    )
    candidates = materialize(candidates, as_table=True)
    verifier = JaccardVerifier(
        _build_shingle_bags(docs, candidates, config),
        candidates.select("node", "address"),
        config.threshold,
    )
    clusters = verifier.classes(candidates.drop("address"))

    rows = materialize(
        with_cluster_id(rows.select("node", "row", "doc_key", "address"), clusters),
        as_table=True,
    )
    canonical_docs = summarize_groups(
        rows,
        ["class"],
        "min(struct(doc_key.doc_id IS NULL, doc_key)).doc_key AS keeper",
    )
    return join_summary(rows, canonical_docs, ["class"], spread_by="row").selectExpr(
        "doc_key.doc_id",
        "keeper.doc_id AS class_id",
        "n_rows AS class_size",
        "doc_key = keeper AS kept",
        "doc_key",
        "address",
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Map each `node` that shares a bucket to its `hub`, the minimum node in its connected component.

    Near duplicates match in most bands, so bucketing every node in every band would generate each edge many times.
    The first bands assign most of them a leader, and nodes with the same leader are then contracted into one.
    """
    initial_buckets = nodes.selectExpr(
        "node", f"explode(slice(buckets, 1, {INITIAL_BANDS})) AS bucket"
    )
    leaders = (
        _with_bucket_min_node(initial_buckets)
        .groupBy("node")
        .agg(expr("min(lowest) AS leader"))
    )
    leaders, n_matched = materialize_with_metric(leaders, as_table=True)
    matched, unmatched = bloom.split(nodes, leaders, "xxhash64(node)", n_matched)
    matched = matched.join(leaders, "node", "left").selectExpr(
        "coalesce(leader, node) AS leader", "explode(buckets) AS bucket"
    )
    contracted = unmatched.unionAll(
        matched.distinct().selectExpr("leader", "array(bucket)")
    )
    node_buckets = materialize(contracted, as_table=True).selectExpr(
        "node", "explode(buckets) AS bucket"
    )
    edges = (
        _with_bucket_min_node(node_buckets)
        .unionAll(leaders)
        .filter("node != lowest")
        .distinct()
    )
    return connected_components(
        edges.toDF("src", "dst"), min_parts=1
    ).withColumnRenamed("component", "hub")


def _with_bucket_min_node(node_buckets: DataFrame) -> DataFrame:
    """Pair each `node` in a shared `bucket` with that bucket's minimum node, as `lowest`."""
    shared_buckets = summarize_groups(
        node_buckets, ["bucket"], "min(node) AS lowest"
    ).filter("n_rows > 1")
    return join_summary(
        node_buckets, shared_buckets, ["bucket"], spread_by="node", is_sparse=True
    ).select("node", "lowest")


def _build_shingle_bags(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = select_by_address(docs, candidates, row_address(docs), text_or_empty())
    schema = f"{texts.drop('text').schema.toDDL()}, bag BINARY"
    return materialize(
        texts.mapInArrow(lambda batches: config.shingle(batches), schema), as_table=True
    )
