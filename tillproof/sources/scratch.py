"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillproof.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A Spark local property, so it applies to one thread and the concurrent actions that it launches.
_SCOPED_FOLDER_KEY = "tillproof.scratchFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillproof-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared scratch storage.

    It is deleted when the enclosing ``short_lived_scratch`` block succeeds or, if there is no such
    block, when the application exits.
    """
    if parent := spark.sparkContext.getLocalProperty(_SCOPED_FOLDER_KEY):
        return folders.create_unique_folder(spark, parent, prefix)
    return folders.create_temp_folder(spark, get_shared_folder(spark), prefix)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within the block once it succeeds."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_SCOPED_FOLDER_KEY)
    with folders.folder_until_success(spark, get_shared_folder(spark)) as folder:
        sc.setLocalProperty(_SCOPED_FOLDER_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPED_FOLDER_KEY, previous_folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage. Unlike a checkpoint, the result supports column pruning and gives
    Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, prefix)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
