"""Build packed training sequences from raw documents.

The stages are quality filtering, toxicity filtering, near-duplicate removal, secret masking and sequence packing.
Each stage takes the previous stage's output and the input table directory. Run the pipeline with
``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.packing import pack_documents
from ebbwatch.llm.quality import filter_by_quality
from ebbwatch.llm.queries import BYTE_TOKENIZER, toxicity_model
from ebbwatch.llm.scratch import spill_to_scratch
from ebbwatch.llm.secret_scan import mask_secrets
from ebbwatch.llm.toxicity import drop_toxic
from ebbwatch.session import build_session
from ebbwatch.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that fail a quality rule, and documents that are null, short, repetitive or too heavily filtered."""
    return filter_by_quality(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic using the examples in ``sf_dir``. No-op if there are no toxic examples."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Rows with a null ID or no words are retained.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the document text, preserving all rows and leaving null text unchanged."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per token chunk with its sequence ID and offset.

    Null text produces only the end-of-sequence (EOS) token.
    """
    return pack_documents(docs, BYTE_TOKENIZER).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = spill_to_scratch(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
