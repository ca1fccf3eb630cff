"""Plans that run each text operator with production settings on its full input table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from embergrid.llm.decontamination import flag_contaminated
from embergrid.llm.exact_dedup import DigestIndex, find_exact_duplicates
from embergrid.llm.fill_in_middle import fill_in_middle, restore_text
from embergrid.llm.line_dedup import remove_common_lines
from embergrid.llm.main_text import extract_main_text
from embergrid.llm.near_dedup import find_near_duplicates
from embergrid.llm.packing import pack, explode_pieces
from embergrid.llm.pieces import SentencePieceEncoder
from embergrid.llm.quality import score_quality
from embergrid.llm.repeated_passages import remove_repeated_passages
from embergrid.llm.tables import HOLDOUT_PREDICATE, read_table, read_training_labels
from embergrid.llm.token_alignment import GROUP_DIGEST_VIEW, align_tokens, score_links
from embergrid.llm.tokens import Encoder
from embergrid.llm.toxicity import classify_toxicity


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so `source` and `lang` are used as the host and path."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, read_training_labels(spark, data_dir), levels=("source", "lang")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, and classify it at both 0.5 and its per-language threshold."""
    classified = classify_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return classified.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    return explode_pieces(
        pack(read_table(spark, data_dir, "documents"), Encoder(spark))
    ).drop("token_ids")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-word passage, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive words with a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one with the same text, after backfilling a new index in two loads."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DigestIndex.temporary(spark), loads=2
    ).drop("doc_key")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for appearing in five or more documents, and hash the remaining text."""
    cleaned = remove_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and score the links by frequency."""
    byte_encoder = Encoder(spark, plain_specials=True)
    piece_encoder = SentencePieceEncoder(spark)
    scored = score_links(
        align_tokens(
            read_table(spark, data_dir, "documents"),
            byte_encoder,
            piece_encoder,
            GROUP_DIGEST_VIEW,
        )
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
