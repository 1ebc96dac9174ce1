"""Intermediate tables of the text operators.

Results that later steps read more than once are written as Parquet under the
session's checkpoint folder, which all executors share, and read back.  That cuts
the lineage, keeps only the needed columns compressed on disk, and gives Spark the
true sizes when it plans the next join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.session import scratch_path


# Lists of ids up to this length (16 bytes each) are broadcast.
BROADCAST_IDS = 2_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession, rows: int) -> str:
    """Let Spark hand at most so many rows to Python at a time in this session; returns the setting before.

    Whole texts are wide, so Spark's usual 10,000 rows take much memory on both sides.  A smaller setting stays.
    """
    before = spark.conf.get(BATCH_ROWS)
    if not 0 < int(before) <= rows:
        spark.conf.set(BATCH_ROWS, rows)
    return before


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """The same for the jobs that run within this block only."""
    before = limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The same for a large table that nothing reads after this block; its folder is then removed.

    What is computed from it must be saved within the block.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def pick_ids(df: DataFrame, ids: DataFrame, id_col: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose id is in ``ids`` (with ``left_anti``: is not).

    A list of at most ``BROADCAST_IDS`` ids is broadcast, so that wide rows stay where they are; a longer
    one is joined by shuffling both sides.
    """
    ids = saved(ids.select(id_col).distinct(), "ids")
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, how).select(*df.columns)
