"""Predefined corpus queries over a directory of tables. Each reports on every row, with digests for large values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    to_json,
    transform,
)

from ebbwatch.llm.bpe import round_trip
from ebbwatch.llm.main_text import extract_main_text
from ebbwatch.llm.minhash import SimilarityConfig
from ebbwatch.llm.near_duplicates import near_duplicate_groups
from ebbwatch.llm.packing import tokenize_and_split, pack_pieces
from ebbwatch.llm.personal_data import find_personal_data
from ebbwatch.llm.quality import assess_quality
from ebbwatch.llm.search import quantise, top_k
from ebbwatch.llm.secret_scan import find_secrets
from ebbwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ebbwatch.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% holdout set, which must not be trained on. Null ids aren't held out."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _span_report(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns with a count per base kind, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it passes the rules, and how much text they remove."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        size("removed_lines").alias("n_removed_lines"),
        "lost_chars",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding id, quantising vectors to 1/64 steps."""
    vectors = quantise(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64
    )
    return top_k(
        vectors.filter(col("id") % 20 == 0), vectors, 20, skip_own=True
    ).withColumnRenamed("id", "vec_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents"), WORD_TOKENIZER).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, from a model trained without the held-out labels."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("toxic_terms", " ").alias("toxic_terms"),
        to_json("evidence").alias("evidence"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), BYTE_TOKENIZER
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (85% similarity on five-word shingles) and whether it is kept."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(min_percent=85)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", *_span_report("secrets", ("assign", "access", "hex"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", *_span_report("personal_data", ("email", "ip", "card", "phone"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"), separator=" ")
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
