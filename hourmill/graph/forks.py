"""Resolve forks to their root repositories using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.sources.scratch import materialize, materialize_and_count, scratch_folder


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by its ancestor's path. An ``ancestor`` with no path is a root."""
    ancestor_paths = paths.select(
        F.col("repo_id").alias("ancestor"),
        F.struct("ancestor", "depth", "at_root").alias("onward"),
    )
    extended = (
        paths.filter(~F.col("at_root"))
        .join(ancestor_paths, "ancestor", "left")
        .select(
            "repo_id",
            "parent_id",
            F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.at_root", F.lit(True)).alias("at_root"),
        )
    )
    return extended.unionByName(paths.filter("at_root"))


def find_fork_roots(forks: DataFrame) -> DataFrame:
    """Return the ``repo_id``, ``parent_id``, ``root_id`` and ``depth`` of each fork.

    Each iteration doubles the path lengths and resolves at least the shortest remaining path that
    has a root. If none is resolved, the remaining paths lead to cycles and get a null root and depth.
    """
    at_root = F.col("at_root")
    initial_columns = {"ancestor": F.col("parent_id"), "depth": F.lit(1).cast("bigint")}
    with scratch_folder(forks.sparkSession, "forks") as folder:
        paths, n_forks = materialize_and_count(
            forks.withColumns({**initial_columns, "at_root": F.lit(False)}), folder
        )
        n_resolved, prev_n_resolved = 0, None
        while n_resolved not in (n_forks, prev_n_resolved):
            prev_n_resolved = n_resolved
            paths, n_resolved = materialize_and_count(
                _jump_pointers(paths), folder, where=at_root
            )
        return materialize(
            paths.select(
                "repo_id",
                "parent_id",
                F.when(at_root, F.col("ancestor")).alias("root_id"),
                F.when(at_root, F.col("depth")).cast("int").alias("depth"),
            )
        )
