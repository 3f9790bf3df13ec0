"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourmill.session import is_local
from hourmill.sources.filesystem import WorkFolder


def scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Return a new folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = WorkFolder(spark, root, f"hourmill_{label}")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, folder: WorkFolder | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet, in ``folder`` if given, and read them back.

    This truncates the lineage and gives the planner accurate sizes for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{(folder or scratch_folder(spark, 'rows')).path}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, folder: WorkFolder | None = None, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` in one pass, counting only matches of ``where`` if given."""
    observation = Observation()
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized_df = materialize(
        rows.observe(observation, count_expr.alias("n_rows")), folder
    )
    return materialized_df, observation.get["n_rows"]
