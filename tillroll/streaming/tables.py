"""Stream sources and the per-batch versioned tables the streaming jobs write.

A versioned table is a folder of ``batch=<id>`` sub-folders. Each micro-batch
writes the rows it changed (for aggregates, the new running values of the
affected groups) into its own sub-folder with overwrite, so replaying a
batch is harmless. Reading the table takes, per key, the row of the latest
batch.

``fold`` writes the latest rows of all but the newest batch as one snapshot,
so that a reader needs that and the few batches after it, however long the
stream has run. A snapshot counts from the moment its row appears in the
table's list of folds, which is the last step and happens at once or not at
all. A folding that was cut short leaves files that nobody reads, and the
next one starts afresh. Batch folders that a snapshot covers are no longer read
and may be deleted by the store's own rules; the library deletes none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch"
# Names with an underscore are skipped when Spark lists the batches of the table.
_FOLDS = "_folds"
_FOLD_SCHEMA = "upto long, snapshot string"


def whole_table(path: str) -> str:
    """A stream source for a stored table, be it one file or a folder of part files.

    Streams accept a single file only through a pattern, so the last
    character becomes one that matches itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as an unbounded table with a declared schema.

    ``file_glob`` selects which files of the folder belong to the table
    (e.g. ``trans_log.parquet``); files are taken oldest first.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Folding:
    """Fold a table with these keys and columns after every ``every``-th batch."""

    keys: tuple[str, ...]
    schema: StructType
    every: int = 32


def batch_writer(path: str, folding: Folding | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch into ``path/batch=<id>`` (replacing it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if folding and (batch_id + 1) % folding.every == 0:
            fold(batch.sparkSession, path, folding.keys, folding.schema)

    return write


def start_versioned(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ``stream`` writing per-batch folders under ``path`` with progress in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(writer or batch_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()


def _read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet files under ``path``; no rows if there is nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _last_fold(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The newest batch that the latest snapshot covers, and the snapshot's folder name."""
    folds = _read_if_there(spark, f"{path}/{_FOLDS}", _FOLD_SCHEMA)
    last = folds.agg(F.max(F.struct("upto", "snapshot")).alias("last")).first().last
    return (last.upto, last.snapshot) if last else None


def read_versioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a versioned table with their batch id: the latest snapshot's and those of later batches."""
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    batches = _read_if_there(spark, path, full)
    last = _last_fold(spark, path)
    if last is None:
        return batches
    upto, snapshot = last
    return spark.read.schema(full).parquet(f"{path}/{snapshot}").unionByName(batches.where(F.col(BATCH_COLUMN) > upto))


def _latest(table: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key its row of the latest batch, with the batch's id."""
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(BATCH_COLUMN, *columns), BATCH_COLUMN).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*columns, BATCH_COLUMN]])


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Per key, the values written by the latest batch of a versioned table.

    ``schema`` lists the key and value columns the batches wrote.
    """
    columns = [f.name for f in schema.fields if f.name not in keys]
    return _latest(read_versioned(spark, path, schema), keys, columns).select(*keys, *columns)


def all_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row of an append-only versioned table, without the batch column."""
    return read_versioned(spark, path, schema).select(*schema.fieldNames())


def fold(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> None:
    """Write the latest rows of all batches but the newest as one snapshot that readers use from then on.

    The newest batch stays out, since the stream may still be writing it or
    write it again after a restart. Folding changes no row that a reader
    gets, may happen while the stream runs, and does nothing if there is no new batch to fold.
    """
    columns = [f.name for f in schema.fields if f.name not in keys]
    table = read_versioned(spark, path, schema)
    newest = table.agg(F.max(BATCH_COLUMN)).first()[0]
    last = _last_fold(spark, path)
    if newest is None or newest - 1 <= (last[0] if last else -1):
        return
    snapshot = f"_snapshot-{uuid.uuid4().hex}"
    _latest(table.where(F.col(BATCH_COLUMN) < newest), keys, columns).write.parquet(f"{path}/{snapshot}")
    spark.createDataFrame([(newest - 1, snapshot)], _FOLD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{_FOLDS}")
