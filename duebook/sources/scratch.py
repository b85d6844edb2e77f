"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> Folder:
    """Return the shared scratch folder configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(
    df: DataFrame, output_path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the scratch folder and read it back.

    This truncates the lineage, keeps generated keys stable, and gives later steps accurate size
    statistics and column pruning. The files are kept until the application exits, so a
    long-running job should pass a new folder that it manages itself as ``output_path``.
    """
    with (
        nullcontext(output_path)
        if output_path
        else get_scratch_folder(df.sparkSession).session_entry("rows")
    ) as path:
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
