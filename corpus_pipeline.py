"""Preprocess raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last filters rows and preserves all columns of ``docs``, regardless of their
names. Empty input produces empty output.

    spark-submit corpus_pipeline.py SNAPSHOT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.chunked_bpe import encode_documents
from hourmill.llm.decontamination import drop_contaminated, find_benchmark_items
from hourmill.llm.exact_dedup import find_duplicates
from hourmill.llm.frames import apply_dedup_decisions
from hourmill.llm.language_id import drop_unidentified, train_language_model
from hourmill.llm.near_dedup import find_near_duplicates
from hourmill.llm.queries import read_table
from hourmill.session import build_session, configure
from hourmill.sources.scratch import materialize, scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents it cannot confidently classify.

    Drops null texts, texts with no letters and texts in a script no known language uses. Rows with
    a null ``lang`` are only excluded from training, but if no row is labeled, the result is empty.
    """
    configure(spark)
    return drop_unidentified(docs, train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ``doc_id``. Null text is treated as empty.

    Duplicate rows are kept once, and rows with a null ``doc_id`` are dropped.
    """
    return apply_dedup_decisions(docs, find_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster.

    Texts with no words are all kept. Duplicate rows are kept once, and rows with a null ``doc_id``
    are dropped.
    """
    return apply_dedup_decisions(docs, find_near_duplicates(docs))


def drop_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the snapshot's ``benchmark`` table.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and rows with a null
    ``doc_id`` are dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_items(docs, benchmark))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row.

    Null or empty text produces no tokens.
    """
    return encode_documents(docs).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_contamination),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's ``documents`` table.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and deleted once
    the next stage's output has been written, so at most two copies exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize documents."
    )
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.snapshot).write.parquet(
        arguments.output
    )
