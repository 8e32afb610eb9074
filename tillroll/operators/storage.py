"""Intermediate results written to the shared work folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import fresh_work_dir


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Have Spark remove the shuffle files of each query in this block as soon as the query ends.

    Otherwise they fill the executors' disks until the driver collects garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back.

    Like a checkpoint it outlives lost executors. Unlike one it also drops what the
    optimizer has inferred about the rows, which piles up from round to round in loops.
    """
    path = fresh_work_dir(rows.sparkSession, purpose)
    with shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
