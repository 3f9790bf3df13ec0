"""Exact deduplication of Parquet document files using stateful streaming.

State is stored in RocksDB and never expires. For each digest it holds the ``doc_id`` and location
(file and row) of the first occurrence, plus an occurrence count. It holds no text: when a digest
repeats, the first text is read back from its source file and compared byte for byte.

The state is a streaming aggregation, so duplicates are partially aggregated before the shuffle,
and a heavily duplicated text costs only one update per task.
"""

import re
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.frames import prepare_filter_keys
from hourmill.operators.skew import salted_join
from hourmill.session import configure
from hourmill.sources import filesystem
from hourmill.sources.filesystem import WorkFolder
from hourmill.sources.scratch import materialize, scratch_folder
from hourmill.streaming.runner import run_batches

Digest = Callable[[Column], Column]

_GLOB_SIGN = re.compile(r"[][{}*?\\]")
_DOCUMENTS = "doc_id long, text string"
_DECISIONS = (
    "doc_id long, digest string, first_id long, colliding_text string, batch_id long"
)
_UNLOAD_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return F.sha2(text, 256)


def _with_digest_and_location(docs: DataFrame, digest: Digest) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        text.alias("text"),
        digest(text).alias("digest"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _compute_state_updates(new_docs: DataFrame) -> DataFrame:
    """Return the state entries a micro-batch updates: one per digest and one per ``new_file``."""
    null_key = F.lit(None).cast("string")
    keys = F.array(
        F.struct("digest", null_key.alias("new_file")),
        F.struct(null_key.alias("digest"), F.col("file").alias("new_file")),
    )
    # In a stream this is the micro-batch timestamp, so later batches never replace the first occurrence.
    occurrence = F.struct(
        F.current_timestamp().alias("seen_at"), "file", "row", "doc_id"
    )
    return (
        new_docs.select(F.inline(keys), occurrence.alias("claim"))
        .groupBy("digest", "new_file")
        .agg(F.min("claim").alias("first"), F.count("*").alias("n_seen"))
        .select(
            "digest", "new_file", "first.doc_id", "first.file", "first.row", "n_seen"
        )
    )


def _read_files(uris: DataFrame, digest: Digest) -> DataFrame:
    """Read the files listed in the single column of ``uris``, collecting only their paths."""
    paths = [
        _GLOB_SIGN.sub(r"\\\g<0>", unquote(uri)) for (uri,) in uris.distinct().collect()
    ]
    return _with_digest_and_location(
        uris.sparkSession.read.schema(_DOCUMENTS).parquet(*paths), digest
    )


def _resolve_duplicates(
    updates: DataFrame, digest: Digest, folder: WorkFolder
) -> DataFrame:
    digest_entries = updates.filter("digest IS NOT NULL")
    unique_docs = digest_entries.filter("n_seen = 1").selectExpr(
        "doc_id", "digest", "doc_id AS first_id"
    )
    repeated_digests = digest_entries.filter("n_seen > 1")

    location_key = F.xxhash64("file", "row").alias("key")
    first_occurrences = (
        _read_files(repeated_digests.select("file"), digest)
        .select("file", "row", F.col("text").alias("first_text"), location_key)
        .join(
            prepare_filter_keys(repeated_digests.select(location_key), folder),
            "key",
            "left_semi",
        )
        .join(repeated_digests, ["file", "row"])
        .select("digest", F.col("doc_id").alias("first_id"), "first_text")
    )
    digest_key = F.xxhash64("digest").alias("key")
    candidates = (
        _read_files(updates.select("new_file").dropna(), digest)
        .select("doc_id", "digest", "text", digest_key)
        .join(
            prepare_filter_keys(repeated_digests.select(digest_key), folder),
            "key",
            "left_semi",
        )
    )
    # Both sides come straight from a shuffle, so adaptive query execution splits skewed digests.
    is_exact_match = F.col("text") == F.col("first_text")
    compared_docs = candidates.join(first_occurrences, "digest").select(
        "doc_id",
        "digest",
        F.when(is_exact_match, F.col("first_id")).alias("first_id"),
        F.when(~is_exact_match, F.col("text")).alias("colliding_text"),
    )
    return compared_docs.unionByName(unique_docs, allowMissingColumns=True)


def _record_batch(
    spark: SparkSession,
    decisions: str,
    digest: Digest,
    updates: DataFrame,
    batch_id: int,
) -> None:
    """Write a micro-batch's decisions idempotently: a replayed batch overwrites its own partition."""
    with scratch_folder(spark, "dedup_batch") as folder:
        # Reading the updates back moves them from the stream's session to the caller's.
        updates.write.parquet(f"{folder.path}/updates")
        staged_updates = spark.read.schema(updates.schema).parquet(
            f"{folder.path}/updates"
        )
        batch_decisions = _resolve_duplicates(
            staged_updates, digest, folder
        ).withColumn("batch_id", F.lit(batch_id))
        writer = batch_decisions.write.partitionBy("batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(decisions, mode="overwrite")


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    digest: Digest = sha256,
    bytes_per_batch: int = sys.maxsize,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate new files under ``source`` against the state in ``folder``.

    ``source`` is a directory or glob whose files must never change or move. Without ``every``, this
    processes the available files and returns the decisions from this and all earlier calls, one per
    input row: ``doc_id``, ``digest``, ``batch_id`` and ``first_id`` (the first document with
    identical bytes, possibly the row itself). On a hash collision, a text that differs from the
    first with its digest gets a null ``first_id`` and is stored in ``colliding_text``, which
    ``build_duplicate_groups`` uses to distinguish such texts.

    Each micro-batch rereads every earlier file containing the first occurrence of one of its
    repeated digests, so by default all available files go into one batch. Null text is treated as
    empty.
    """
    configure(spark)
    decisions_path = f"{folder}/decisions"
    filesystem.make_folder(spark, decisions_path)
    reader = spark.readStream.schema(_DOCUMENTS)
    docs = reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(source)
    record_batch = partial(_record_batch, spark, decisions_path, digest)
    run_batches(
        _compute_state_updates(_with_digest_and_location(docs, digest)),
        f"{folder}/state",
        record_batch,
        "update",
        every,
    )
    return spark.read.schema(_DECISIONS).parquet(decisions_path)


def build_duplicate_groups(decisions: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each decision.

    The largest ``doc_id`` in each group of identical texts is kept. Repeated rows each count
    towards ``group_size`` and share the same ``kept`` value. Rows with a null ``doc_id`` are never
    kept.
    """
    variant = F.coalesce(F.concat(F.lit("="), "colliding_text"), F.lit(""))
    keyed_docs = decisions.select("doc_id", "digest", variant.alias("variant"))
    groups = keyed_docs.groupBy("digest", "variant").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return salted_join(keyed_docs, groups, ["digest", "variant"], ["doc_id"]).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


@contextmanager
def _unload_state_on_commit(spark: SparkSession) -> Iterator[None]:
    """Unload each state store when its task ends, unless the caller has already set this option.

    Otherwise executors keep every partition's store in memory for the next micro-batch.
    """
    if spark.conf.get(_UNLOAD_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_UNLOAD_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_UNLOAD_SETTING)


def find_duplicates_in_files(
    spark: SparkSession, source: str, digest: Digest = sha256
) -> DataFrame:
    """Return duplicate groups for the Parquet files under ``source``, using fresh streaming state.

    See ``build_duplicate_groups`` for the output columns.
    """
    with scratch_folder(spark, "dedup_state") as folder, _unload_state_on_commit(spark):
        return materialize(
            build_duplicate_groups(
                deduplicate_stream(spark, source, folder.path, digest)
            )
        )


def find_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return duplicate groups for a DataFrame (see ``build_duplicate_groups``).

    The input is first staged as Parquet so that each text has a file and row location.
    """
    with scratch_folder(docs.sparkSession, "dedup_input") as staging_folder:
        docs.select(F.col("doc_id").cast("long"), "text").write.parquet(
            staging_folder.path, "append"
        )
        return find_duplicates_in_files(docs.sparkSession, staging_folder.path, digest)
