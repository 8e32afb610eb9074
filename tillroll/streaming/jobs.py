"""Streaming jobs over the transaction log and the landing feed.

Each ``*_stream`` function builds the streaming DataFrame; each ``run_*``
function starts it against a source folder with its own output and
checkpoint folders; each ``read_*`` function reads the result the sink has
accumulated so far. Final results equal the batch jobs of the same name,
whatever the micro-batch boundaries and however often the query was stopped
and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll import schemas
from tillroll.functions import zero_if_null
from tillroll.operators.dedup import TRANSACTION_FACTS
from tillroll.operators.lines import good_trans_lines, quarantine_trans_lines
from tillroll.operators.lookup import with_customer
from tillroll.plans.landing import (
    good_line_facts,
    landing_facts,
    landing_summary_from_facts,
    landings_of,
    late_among,
)
from tillroll.plans.reports import amounts_by_age_and_gender
from tillroll.streaming.tables import (
    BATCH_COLUMN,
    Folding,
    all_rows,
    batch_writer,
    latest_rows,
    read_table_stream,
    read_versioned,
    start_versioned,
)


# Columns of the running results the streams write per batch.
CUSTOMER_TOTALS_SCHEMA = StructType(
    [
        StructField("cid", LongType()),
        StructField("num_trans", LongType()),
        StructField("amount_sum", schemas.MONEY_SUM),
        StructField("min_items", IntegerType()),
    ]
)
CUSTOMER_EXTREMES_SCHEMA = StructType(
    [
        StructField("cid", LongType()),
        StructField("min_total", schemas.MONEY),
        StructField("max_total", schemas.MONEY),
    ]
)
CUSTOMER_AMOUNTS_SCHEMA = StructType(
    [
        StructField("cid", LongType()),
        StructField("amount_sum", schemas.MONEY_SUM),
        StructField("num_amounts", LongType()),
        StructField("min_total", schemas.MONEY),
        StructField("max_total", schemas.MONEY),
    ]
)


# Deduplicated log -------------------------------------------------------------------


def dedup_transactions_stream(trans_stream: DataFrame) -> DataFrame:
    """Each tid once over the whole stream; the seen tids live in the state store."""
    return trans_stream.dropDuplicates(["tid"])


def run_dedup_transactions(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append each new tid's row to a Parquet folder (the file sink commits exactly once)."""
    stream = read_table_stream(spark, source, schemas.TRANSACTIONS, file_glob, max_files_per_trigger)
    writer = (
        dedup_transactions_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def read_dedup_transactions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTIONS).parquet(out)


# Running per-customer totals --------------------------------------------------------


def customer_totals_stream(trans_stream: DataFrame) -> DataFrame:
    """Running count, spend and smallest item count per non-null cid, repeats once."""
    facts = trans_stream.select(*TRANSACTION_FACTS).where(F.col("cid").isNotNull()).dropDuplicates(["tid"])
    return facts.groupBy("cid").agg(
        F.count(F.lit(1)).alias("num_trans"),
        F.sum("trans_total").alias("amount_sum"),
        F.min("trans_num_items").alias("min_items"),
    )


def run_customer_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, fold_every: int = 32,
) -> StreamingQuery:
    """Keep the totals in a versioned table, folded into one snapshot every ``fold_every`` batches."""
    stream = read_table_stream(spark, source, schemas.TRANSACTIONS, file_glob, max_files_per_trigger)
    writer = batch_writer(out, Folding(("cid",), CUSTOMER_TOTALS_SCHEMA, fold_every))
    return start_versioned(customer_totals_stream(stream), out, checkpoint, available_now=available_now, writer=writer)


def read_customer_totals(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_rows(spark, out, ["cid"], CUSTOMER_TOTALS_SCHEMA)
    return latest.select("cid", "num_trans", zero_if_null("amount_sum").alias("total_sum"), "min_items")


# Country statistics -----------------------------------------------------------------


def customer_extremes_stream(trans_stream: DataFrame) -> DataFrame:
    """Smallest and largest amount so far per cid, null included.

    Both ignore repeated rows, so this needs no deduplication state. The
    register is left to the reader: a batch costs its own size.
    """
    return trans_stream.groupBy("cid").agg(F.min("trans_total").alias("min_total"), F.max("trans_total").alias("max_total"))


def run_country_stats(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, fold_every: int = 32,
) -> StreamingQuery:
    """Keep each customer's extremes in a versioned table, folded every ``fold_every`` batches."""
    stream = read_table_stream(spark, source, schemas.TRANSACTIONS, file_glob, max_files_per_trigger)
    writer = batch_writer(out, Folding(("cid",), CUSTOMER_EXTREMES_SCHEMA, fold_every))
    return start_versioned(customer_extremes_stream(stream), out, checkpoint, available_now=available_now, writer=writer)


def read_country_stats(spark: SparkSession, out: str, customers: DataFrame) -> DataFrame:
    """Country statistics so far, by the countries that ``customers`` gives now."""
    latest = latest_rows(spark, out, ["cid"], CUSTOMER_EXTREMES_SCHEMA)
    return with_customer(latest, customers, ["country_code"], "left").groupBy("country_code").agg(
        F.count("cid").alias("num_customers"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    )


# Age band and gender statistics -----------------------------------------------------


def customer_amounts_stream(trans_stream: DataFrame) -> DataFrame:
    """Running sum, count, minimum and maximum amount per non-null cid, repeats once."""
    facts = trans_stream.select(*TRANSACTION_FACTS).where(F.col("cid").isNotNull()).dropDuplicates(["tid"])
    return facts.groupBy("cid").agg(
        F.sum("trans_total").alias("amount_sum"),
        F.count("trans_total").alias("num_amounts"),
        F.min("trans_total").alias("min_total"),
        F.max("trans_total").alias("max_total"),
    )


def run_age_gender_stats(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, fold_every: int = 32,
) -> StreamingQuery:
    """Keep each customer's amounts in a versioned table, folded every ``fold_every`` batches."""
    stream = read_table_stream(spark, source, schemas.TRANSACTIONS, file_glob, max_files_per_trigger)
    writer = batch_writer(out, Folding(("cid",), CUSTOMER_AMOUNTS_SCHEMA, fold_every))
    return start_versioned(customer_amounts_stream(stream), out, checkpoint, available_now=available_now, writer=writer)


def read_age_gender_stats(spark: SparkSession, out: str, customers: DataFrame) -> DataFrame:
    """Statistics per age band and gender so far, by the details that ``customers`` gives now."""
    latest = latest_rows(spark, out, ["cid"], CUSTOMER_AMOUNTS_SCHEMA)
    return amounts_by_age_and_gender(latest, customers)


# Landing feed ingestion --------------------------------------------------------------


class QueryGroup:
    """Streaming queries started together for one job."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait until all queries have ended; a failed one raises its error at once."""
        running = list(self.queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def first_lines_stream(lines_stream: DataFrame) -> DataFrame:
    """Per tid, its earliest good line so far, when the stream saw that line and when it last saw the tid.

    The state store keeps one entry per tid. ``current_timestamp()`` is the
    micro-batch's own timestamp (kept in the offset log, so a replayed batch
    sees the same value). Where both times are equal, the earliest line came with this batch.
    """
    good = good_trans_lines(lines_stream).withColumn("seen", F.current_timestamp())
    return good.groupBy("tid").agg(
        F.min(F.struct("loaded_at", "file_name", "line_no", *TRANSACTION_FACTS[1:], "transdesc", "seen")).alias("first"),
        F.max("seen").alias("last_seen"),
    )


def log_rows_writer(log_path: str):
    """foreachBatch function writing the rows of the tids whose earliest line came with the batch.

    A tid has a row in an earlier batch if a later line of it arrived first; the latest batch counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first.seen") == F.col("last_seen")).select(
            "tid", *[F.col(f"first.{c}").alias(c) for c in schemas.TRANSACTIONS.fieldNames()[1:]]
        )
        new.write.mode("overwrite").parquet(f"{log_path}/{BATCH_COLUMN}={batch_id}")

    return write


def run_ingest_trans_lines(
    spark: SparkSession, source: str, log_path: str, quarantine_path: str, checkpoint: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> QueryGroup:
    """Two queries over the landing folder: bad lines appended to the quarantine,
    and the row of each tid's earliest line written to the log.

    Deduplication is streaming state keyed by tid, so a micro-batch costs its
    own size, not the log's. Lines may arrive in any order: if an earlier line
    of a known tid comes later, its row replaces the one before.
    """
    lines = read_table_stream(spark, source, schemas.TRANS_LINES, file_glob, max_files_per_trigger)
    quarantine = start_versioned(
        quarantine_trans_lines(lines), quarantine_path, f"{checkpoint}/quarantine",
        output_mode="append", available_now=available_now,
    )
    log = start_versioned(
        first_lines_stream(lines), log_path, f"{checkpoint}/log",
        output_mode="update", available_now=available_now, writer=log_rows_writer(log_path),
    )
    return QueryGroup(quarantine, log)


def read_ingested(spark: SparkSession, log_path: str) -> DataFrame:
    return latest_rows(spark, log_path, ["tid"], schemas.TRANSACTIONS)


# Late lines ----------------------------------------------------------------------------

GOOD_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("tid", LongType()),
        StructField("shard", StringType()),
    ]
)
LANDINGS_SCHEMA = StructType(
    [StructField("shard", StringType()), StructField("loaded_at", TimestampType()), StructField("max_tid", LongType())]
)
LATE_LINES_SCHEMA = StructType([*GOOD_LINES_SCHEMA.fields[:4], StructField("delay_seconds", LongType())])


def late_lines_writer(path: str):
    """foreachBatch function keeping the late lines among all that arrived so far.

    Three versioned tables lie under ``path``: the good lines, the largest tid of each
    landing, and the late lines. A batch is judged against all landings known by then. It may
    also hold lines that landed before others already judged; those are judged
    again if they landed later than the batch's earliest landing of their shard and have a smaller
    tid than its largest. When lines arrive about as they landed, there are few of those.
    """
    lines_path, landings_path, late_path = f"{path}/lines", f"{path}/landings", f"{path}/late"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{BATCH_COLUMN}={batch_id}"
        good_line_facts(landing_facts(batch)).write.mode("overwrite").parquet(f"{lines_path}/{folder}")
        # A batch that is written again must not see later ones.
        known = read_versioned(spark, lines_path, GOOD_LINES_SCHEMA).where(F.col(BATCH_COLUMN) <= batch_id)
        new = known.where(F.col(BATCH_COLUMN) == batch_id)
        landings_of(new).write.mode("overwrite").parquet(f"{landings_path}/{folder}")
        landings = read_versioned(spark, landings_path, LANDINGS_SCHEMA).where(F.col(BATCH_COLUMN) <= batch_id)
        reach = landings.where(F.col(BATCH_COLUMN) == batch_id).groupBy("shard").agg(
            F.min("loaded_at").alias("since"), F.max("max_tid").alias("below")
        )
        whole = reach.agg(F.min("since").alias("since"), F.max("below").alias("below")).first()
        if whole.since is not None:
            # The literals let Parquet skip the files and row groups of lines that can't change.
            old = known.where((F.col(BATCH_COLUMN) < batch_id) & (F.col("loaded_at") > F.lit(whole.since)) & (F.col("tid") < whole.below))
            again = old.join(reach, "shard").where("loaded_at > since AND tid < below")
            judged = new.select(*GOOD_LINES_SCHEMA.fieldNames()).unionByName(again.select(*GOOD_LINES_SCHEMA.fieldNames()))
            landings = landings.groupBy("shard", "loaded_at").agg(F.max("max_tid").alias("max_tid"))
            late_among(judged, landings).write.mode("overwrite").parquet(f"{late_path}/{folder}")

    return write


def run_late_trans_lines(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the list of late transaction lines up to date as landing files arrive, in any order."""
    stream = read_table_stream(spark, source, schemas.TRANS_LINES, file_glob, max_files_per_trigger)
    return start_versioned(
        stream, out, checkpoint, output_mode="append", available_now=available_now, writer=late_lines_writer(out)
    )


def read_late_trans_lines(spark: SparkSession, out: str) -> DataFrame:
    """The late lines by all lines that arrived so far, equal to ``late_trans_lines`` over them."""
    late = latest_rows(spark, f"{out}/late", ["file_name", "line_no"], LATE_LINES_SCHEMA)
    return late.select("file_name", "line_no", "tid", "loaded_at", "delay_seconds")


LANDING_FACTS_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("tid", LongType()),
        StructField("bad", BooleanType()),
    ]
)


def run_land_trans_lines(
    spark: SparkSession, source: str, landed_path: str, checkpoint: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving landing lines per micro-batch and keep their monitoring facts
    (where and when each line landed, bad or not, its tid) in a per-batch table."""
    stream = read_table_stream(spark, source, schemas.TRANS_LINES, file_glob, max_files_per_trigger)
    return start_versioned(
        landing_facts(stream), landed_path, checkpoint, output_mode="append", available_now=available_now,
        writer=batch_writer(landed_path),
    )


def read_daily_landing_summary(spark: SparkSession, landed_path: str) -> DataFrame:
    return landing_summary_from_facts(all_rows(spark, landed_path, LANDING_FACTS_SCHEMA))
