"""Near-duplicate detection with MinHash LSH (Broder 1997), verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. Documents whose signatures match in a
band share a bucket, and two members of a bucket end up in the same connected component whenever
they meet the similarity threshold. Buckets are never truncated or expanded into all pairs:

1. Compare members with their bucket's pivot, first by signature and then by full set. The pivot is
   the most representative member, so a cluster of n near duplicates is linked in O(n) comparisons.
2. Buckets that still span several components may contain more edges. Apply prefix filtering (Xiao
   et al. 2008): reindex their members by their rarest shingles, at least one of which any matching
   pair must share. Prune members that cannot reach the threshold with another component. This
   eliminates the large buckets caused by boilerplate shared between unrelated documents.
3. Compare the remaining members with more pivots each round, and prune again, until none remain.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    releases_memory,
    run_starts,
    slice_batches,
)
from hourmill.llm.frames import select_id_and_text, prepare_filter_keys
from hourmill.llm.star_components import star_components
from hourmill.llm.words import SHINGLE_WORDS, hash_strings, shingle_hashes, split_words
from hourmill.operators.skew import reshuffle_for_skew_join
from hourmill.sources.filesystem import WorkFolder
from hourmill.sources.scratch import materialize, materialize_and_count, scratch_folder

_PIVOT_GROWTH = 32
_SIZE_CLASSES_PER_DOUBLING = 256
_SHINGLES_AT_ONCE = 512
# A pair exactly at the threshold fails the signature test with probability about 1 in 100,000.
_SIGNATURE_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. Sets match if their Jaccard similarity is at least ``percent`` / 100.

    With the defaults, a pair exactly at the threshold shares no band with probability about 5e-6.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    n_bands: int = 32
    band_size: int = 4
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @property
    def min_agreement(self) -> float:
        """The number of equal MinHash values a pair needs before its full sets are compared."""
        expected = self.n_hashes * self.percent / 100
        return expected - _SIGNATURE_DEVIATIONS * math.sqrt(
            expected * (1 - self.percent / 100)
        )

    def reached_by(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            size_a.cast("long") + size_b - overlap
        )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    word_hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    hashes, offsets = shingle_hashes(word_hashes, offsets, shingle_words)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def _hash_shingle_sets(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _compute_signature(
    shingles: np.ndarray, multipliers: np.ndarray, addends: np.ndarray
) -> np.ndarray:
    """Compute a MinHash signature using multiply-add-shift (strongly universal on 32-bit keys)."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        hashes = multipliers * (shingles[start : start + _SHINGLES_AT_ONCE] >> 32)
        hashes += addends
        np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
    return (min_hashes >> 32).astype(np.int32)


def _sketch_documents(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    shape = (2, settings.n_hashes, 1)
    multipliers, addends = np.random.default_rng(settings.seed).integers(
        1 << 64, size=shape, dtype="u8"
    )

    @releases_memory
    def sketch_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], settings.shingle_words)
            min_hashes = np.concatenate(
                [
                    _compute_signature(shingles, multipliers, addends)
                    for shingles in sets
                ]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "set_digest": _hash_shingle_sets(sets),
                "signature": to_list_array(
                    min_hashes, settings.n_hashes * np.arange(len(sets) + 1)
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, size long, set_digest binary, signature array<int>"
    return docs.mapInArrow(sketch_partition, schema)


def _shingle_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    @releases_memory
    def shingle_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], shingle_words)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
            yield pa.record_batch(
                {"set_digest": _hash_shingle_sets(sets), "shingles": shingles}
            )

    return docs.select("text").mapInArrow(
        shingle_partition, "set_digest binary, shingles array<long>"
    )


def _find_candidate_buckets(
    unique_sketches: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, with the bucket size as ``count``."""
    signature = F.col("signature")
    band_size = settings.band_size
    band_hashes = (
        F.xxhash64(F.lit(band), F.slice(signature, 1 + band * band_size, band_size))
        for band in range(settings.n_bands)
    )
    members = unique_sketches.select(
        "doc_id", "size", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    candidate_buckets = members.groupBy("bucket").count().filter("count > 1")
    return members.join(reshuffle_for_skew_join(candidate_buckets), "bucket")


def _typical_pivots(members: DataFrame) -> DataFrame:
    """Select each bucket's pivot as the member whose buckets have the largest total size."""
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    pivots = members.withColumn("company", total_bucket_size).groupBy("bucket")
    pivots = pivots.agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot"))
    return members.join(reshuffle_for_skew_join(pivots), "bucket").selectExpr(
        "bucket",
        "doc_id",
        "size",
        "size AS max_overlap",
        "doc_id AS component",
        "doc_id = pivot AS is_pivot",
    )


def _select_pivots(members: DataFrame, round_number: int) -> DataFrame:
    """Sample pivots by a bucket-independent hash, so a document's buckets yield the same pairs."""
    uniform_hash = F.xxhash64("doc_id", F.lit(round_number)) / 2.0**64 + 0.5
    is_sampled = uniform_hash * F.col("count") <= float(_PIVOT_GROWTH**round_number)
    with_counts = members.join(
        reshuffle_for_skew_join(members.groupBy("bucket").count()), "bucket"
    )
    return with_counts.withColumn("is_pivot", is_sampled).drop("count")


def _can_reach_threshold(a: Column, b: Column, settings: MinHashConfig) -> Column:
    return settings.reached_by(
        F.least(a["max_overlap"], b["max_overlap"]), a["size"], b["size"]
    )


def _build_pivot_pairs(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Pair each member ``a`` with the pivots ``b`` in its buckets that could yield a new edge."""
    a, b = F.col("a"), F.col("b")
    member_structs = members.select(
        "bucket", F.struct(*members.drop("bucket").columns).alias("a")
    )
    pivots = member_structs.filter(a["is_pivot"]).toDF("bucket", "b")
    return (
        member_structs.join(pivots, "bucket")
        .filter(a["component"] != b["component"])
        .filter(~a["is_pivot"] | (a["doc_id"] > b["doc_id"]))
        .filter(_can_reach_threshold(a, b, settings))
        .select(a["doc_id"].alias("a"), b["doc_id"].alias("b"))
        .distinct()
    )


def _confirm(
    pairs: DataFrame, profiles: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Verify candidate pairs by signature agreement and then by exact Jaccard similarity.

    The pivot side is joined last to avoid shuffling its arrays once per member.
    """

    def join_both_sides(rows: DataFrame, column: str) -> DataFrame:
        values = profiles.select("doc_id", column)
        return rows.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b")

    n_equal = F.size(F.array_remove(F.zip_with("x", "y", lambda x, y: x == y), False))
    candidates = join_both_sides(pairs, "signature").filter(
        n_equal >= settings.min_agreement
    )
    is_match = settings.reached_by(
        F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y")
    )
    return (
        join_both_sides(candidates.select("a", "b"), "shingles")
        .filter(is_match)
        .select("a", "b")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _filter_multi_component_buckets(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` spans multiple components, adding the bucket size as ``count``."""
    buckets = rows.groupBy("bucket").agg(
        F.count("*").alias("count"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    return rows.join(
        reshuffle_for_skew_join(buckets.filter("is_mixed").drop("is_mixed")), "bucket"
    )


def _build_prefix_index(
    members: DataFrame, profiles: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Index documents by every shingle that could be the rarest one shared with a near duplicate.

    ``max_overlap`` counts that shingle plus the more frequent ones shared with other components.
    """
    shingles = profiles.join(members, "doc_id").selectExpr(
        "doc_id", "component", "size(shingles) AS size", "shingles"
    )
    shingles = shingles.withColumn("bucket", F.explode("shingles")).drop("shingles")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    return (
        _filter_multi_component_buckets(shingles)
        .withColumn("max_overlap", F.row_number().over(frequency_window))
        .filter(
            settings.reached_by(
                F.col("max_overlap"), F.col("max_overlap"), F.col("size")
            )
        )
        .drop("count")
    )


def _filter_linkable_members(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Keep members that could match a member of another component in the same bucket.

    The check compares classes of similar-sized members, since even a huge bucket has few classes.
    """
    log_bins = (
        F.floor(F.log2(c) * _SIZE_CLASSES_PER_DOUBLING) for c in ("size", "max_overlap")
    )
    members = members.withColumn("class", F.xxhash64(*log_bins))
    bounds = F.struct(
        F.min("size").alias("size"),
        F.max("max_overlap").alias("max_overlap"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
    )
    classes = members.groupBy("bucket", "class").agg(bounds.alias("a"))
    a, b = F.col("a"), F.col("b")
    can_link = _can_reach_threshold(a, b, settings) & (
        (a["first"] < b["last"]) | (b["first"] < a["last"])
    )
    right_classes = classes.select("bucket", "a").toDF("same_bucket", "b")
    linkable = classes.join(
        right_classes, (F.col("bucket") == F.col("same_bucket")) & can_link, "left_semi"
    )
    return members.join(
        reshuffle_for_skew_join(linkable), ["bucket", "class"], "left_semi"
    ).drop("class")


def _compare_with_pivots(
    members: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    settings: MinHashConfig,
    folder: WorkFolder,
) -> tuple[DataFrame, DataFrame]:
    """Run one round and return the non-pivot members and components, both updated by new edges."""
    pairs = _build_pivot_pairs(members, settings)
    edges, n_edges = materialize_and_count(_confirm(pairs, profiles, settings), folder)
    if n_edges:
        components = star_components(edges.union(components), folder)
    non_pivots = members.filter("NOT is_pivot").drop("is_pivot", "component")
    return materialize(_with_component(non_pivots, components), folder), components


def _cluster_shingle_sets(
    docs: DataFrame,
    unique_sketches: DataFrame,
    settings: MinHashConfig,
    folder: WorkFolder,
) -> DataFrame:
    """Return the connected components of the distinct sets, in ``star_components`` format."""
    members = materialize(_find_candidate_buckets(unique_sketches, settings), folder)
    candidate_ids = prepare_filter_keys(members.select("doc_id"), folder)
    sets = _shingle_documents(
        docs.join(candidate_ids, "doc_id", "left_semi"), settings.shingle_words
    )
    signatures = unique_sketches.join(candidate_ids, "doc_id", "left_semi")
    profiles = sets.dropDuplicates(["set_digest"]).join(signatures, "set_digest")
    profiles = materialize(profiles.select("doc_id", "shingles", "signature"), folder)

    def filter_profiles(rows: DataFrame) -> DataFrame:
        return profiles.join(
            prepare_filter_keys(rows.select("doc_id"), folder), "doc_id", "left_semi"
        )

    components = docs.sparkSession.range(0).selectExpr("id AS node", "id AS parent")
    members = materialize(_typical_pivots(members), folder)
    members, components = _compare_with_pivots(
        members, components, profiles, settings, folder
    )

    unresolved = (
        _filter_multi_component_buckets(members)
        .select("doc_id", "component")
        .distinct()
    )
    unresolved, n_unresolved = materialize_and_count(unresolved, folder)
    if not n_unresolved:
        return components
    # Full shingle sets dominate each round's shuffle, so drop those of resolved documents.
    profiles = materialize(filter_profiles(unresolved), folder)
    members = materialize(_build_prefix_index(unresolved, profiles, settings), folder)
    for round_number in count(1):
        members, n_members = materialize_and_count(
            _filter_linkable_members(members, settings), folder
        )
        if not n_members:
            return components
        members = materialize(_select_pivots(members, round_number), folder)
        active_profiles = filter_profiles(members)
        members, components = _compare_with_pivots(
            members, components, active_profiles, settings, folder
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each document is represented by its set of 64-bit shingle hashes. Text is split on ASCII
    whitespace and ASCII-lowercased; a text shorter than the shingle size yields a single shingle.
    ``component_id`` is the smallest ``doc_id`` in the connected component of near duplicates, and
    that document is kept.

    Null, empty or blank text has an empty set and matches nothing. A row with a null ``doc_id``
    matches nothing, has no component and is not kept. Duplicate rows each produce an output row.
    Different texts with the same ``doc_id`` are each compared in full; if that id is the smallest
    for several sets, their components are merged.
    """
    docs = select_id_and_text(docs)
    with scratch_folder(docs.sparkSession, "near_copies") as folder:
        sketches = materialize(_sketch_documents(docs, settings), folder)
        can_link = (F.col("size") > 0) & F.col("doc_id").isNotNull()
        representative = F.min(F.struct("doc_id", "size", "signature")).alias("first")
        unique_sketches = (
            sketches.filter(can_link).groupBy("set_digest").agg(representative)
        )
        unique_sketches = materialize(
            unique_sketches.select("set_digest", "first.*"), folder
        )
        components = _cluster_shingle_sets(docs, unique_sketches, settings, folder)

        set_components = _with_component(unique_sketches, components).select(
            "set_digest", "component"
        )
        component_id = F.when(can_link, F.col("component")).otherwise(F.col("doc_id"))
        return materialize(
            sketches.join(set_components, "set_digest", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
            )
        )
