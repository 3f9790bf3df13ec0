"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.sources.filesystem import WorkFolder
from hourmill.sources.scratch import materialize_and_count

MAX_BROADCAST_KEYS = 1_000_000

_BINS_PER_DOUBLING = 16


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the full, sanitized ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def prepare_filter_keys(keys: DataFrame, folder: WorkFolder | None = None) -> DataFrame:
    """Prepare a single column of integer keys as the right side of a semi or anti join.

    The distinct keys are materialized and counted. Small key sets are broadcast to avoid
    shuffling the document text.
    """
    distinct_keys, n_keys = materialize_and_count(keys.distinct(), folder)
    return F.broadcast(distinct_keys) if n_keys <= MAX_BROADCAST_KEYS else distinct_keys


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions``, which has a ``doc_id`` and ``kept`` flag for each row.

    Only dropped or repeated ids are joined, so the text is not shuffled when there are few of them.
    If any row for an id is kept, one row is retained per distinct text: the one whose JSON sorts
    first. Rows with a null ``doc_id`` are dropped.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_ids = decisions_by_id.filter("NOT kept OR n > 1")
    flagged_ids, n_repeated = materialize_and_count(flagged_ids, where=F.col("kept"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        keys = prepare_filter_keys(ids.select("doc_id"))
        return docs.join(keys, docs["doc_id"] == keys["doc_id"], how)

    unique_docs = filter_by_ids(flagged_ids, "left_anti").filter(
        F.col("doc_id").isNotNull()
    )
    if not n_repeated:
        return unique_docs
    repeated_docs = filter_by_ids(flagged_ids.filter("kept"), "left_semi").select(
        "doc_id",
        F.sha2(sanitize_text(), 256).alias("digest"),
        F.struct("*").alias("row"),
    )
    deduplicated = repeated_docs.groupBy("doc_id", "digest").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def select_top_within_budget(
    rows: DataFrame, score: Column, size: Column, budget: int
) -> DataFrame:
    """Select the rows with the highest positive ``score`` whose total ``size`` fits in ``budget``.

    The cutoff comes from a histogram of at most about a thousand bins, which avoids sorting the
    rows. Rows with nearly equal scores share a bin and are kept or dropped together.
    """
    score_bin = F.floor(F.log2(score) * _BINS_PER_DOUBLING)
    histogram = rows.groupBy(score_bin.alias("grade")).agg(F.sum(size)).collect()
    for bin_index, bin_size in sorted(histogram, reverse=True):
        budget -= bin_size
        if budget < 0:
            return rows.filter(score_bin > bin_index)
    return rows
