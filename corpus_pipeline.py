"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage consumes the full output of the previous one. The first four are filters: they preserve all input columns,
regardless of name, and select rows by file position, so retained text is never shuffled. The last stage ignores extra
columns. Every stage treats null text as empty, never truncates long texts, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from embergrid.llm.decontamination import drop_contaminated
from embergrid.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from embergrid.llm.near_dedup import drop_near_duplicates
from embergrid.llm.packing import pack, explode_pieces
from embergrid.llm.tables import read_table, read_training_labels
from embergrid.llm.tokens import Encoder
from embergrid.llm.toxicity import drop_toxic
from embergrid.runtime import materialize, owned_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Duplicate rows are all kept or all dropped."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id (nulls last).

    The upper half of the ids is indexed first, and the lower half is then deduplicated against that index.
    """
    return drop_exact_duplicates(docs, DigestIndex.temporary(spark), loads=2)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences. Return each document piece with its position and token ids."""
    return explode_pieces(pack(docs, Encoder(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage.

    Once an output is written, the stage's temporary tables and the previous output are deleted, so at most two copies
    of the corpus exist in addition to the input.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratches = []
    for _, stage in STAGES:
        with owned_scratch(spark) as stage_scratch:
            stage_output = stage(spark, docs, sf_dir)
        with owned_scratch(spark) as output_scratch:
            docs = materialize(stage_output, as_table=True)
        for scratch in (*previous_scratches, stage_scratch):
            scratch.remove_temporary()
        previous_scratches = [output_scratch]
    return docs
