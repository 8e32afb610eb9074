"""Web pages written to WARC archives, and archives read back in parallel.

A payload may itself hold text that looks like the start of a record, so a
task that begins in the middle of a file cannot trust what it sees. Reading
therefore takes every such place as a candidate that says where the record
after it would start, and keeps only candidates that the chain of records
from the file's start reaches. Neighbouring candidates that point to each
other form runs; the chain jumps from run to run in steps that double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read
from tillroll.operators.storage import stored
from tillroll.session import fresh_work_dir

MAGIC = "WARC/1."
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000, compression: str = "gzip") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to files under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one with the
    largest page_id is a response with the payload; the others are revisits
    that refer to it. Smaller payloads are always responses. A null html is
    an empty payload, a null url leaves out its header. Rows with a null page_id are dropped; other
    columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    repeated = pages.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    work = fresh_work_dir(spark, "repeated-payloads")
    repeated.write.parquet(work)
    pages = pages.join(spark.read.parquet(work), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.lit(MAGIC + "1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(f">\r\nWARC-Profile: {PROFILE}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # The text writer adds the last line feed of each record.
    lines = pages.select(F.concat(header, F.lit(END), block, F.lit(END[:-1])))
    lines.write.option("lineSep", END[-1]).option("compression", compression).text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut before every magic word; ``place`` orders the chunks of one block of a file."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value")


def _candidates(chunks: DataFrame) -> DataFrame:
    """Chunks that look like records: where each starts and where its successor would."""
    head = F.substring_index("value", END, 1)
    fields = chunks.select(
        "file", "block", "place",
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.when(F.col("value").rlike(r"^\d\r\n") & F.col("value").contains(END), F.octet_length(head) + F.regexp_extract(head, r"(?i)\r\nContent-Length:\s*(\d+)", 1).try_cast("long")).alias("inside"),
    )
    blocks = fields.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("begin"))
    earlier = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("begin") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) - len(MAGIC)
    placed = fields.join(blocks, ["file", "block"]).withColumn("start", start)
    return placed.select("file", "block", "place", "start", "size", (F.col("start") + len(MAGIC) + F.col("inside") + 2 * len(END)).alias("next"))


def verified_records(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` (file, block, place, start, next) on the chain from each file's start."""
    order = Window.partitionBy("file", "block").orderBy("start")
    breaks = F.coalesce(F.lag("next").over(order) != F.col("start"), F.lit(True)).cast("int")
    nodes = candidates.where("next IS NOT NULL").withColumn("new", breaks)
    nodes = nodes.withColumn("run", F.struct("file", "block", F.sum("new").over(order).alias("number"))).drop("new")
    nodes = stored(nodes, "candidates")
    exits = nodes.groupBy("run").agg(F.max_by("next", "start").alias("exit"))
    entries = nodes.select("file", F.col("start").alias("exit"), F.col("run").alias("to"))
    jumps = stored(exits.withColumn("file", F.col("run.file")).join(entries, ["file", "exit"]).select("run", "to", F.col("exit").alias("entry")), "jumps")
    reached = nodes.where("start = 0").select("run", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        ahead = reached.select("run").join(jumps, "run").select(F.col("to").alias("run"), "entry")
        reached = stored(reached.unionByName(ahead), "reached")
        onward = jumps.select(F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("at"))
        jumps = stored(jumps.join(onward, "to").select("run", F.col("last").alias("to"), F.col("at").alias("entry")), "jumps")
    return nodes.join(reached, "run").where("start >= entry").drop("run", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``: page_id, record_type, url, payload, payload_bytes, payload_digest, refers_to.

    The digest of a response is taken from its payload, that of a revisit
    (whose payload is null) from its header. An archive folder without records gives no rows.
    """
    # Stored once: a second scan could be cut into other tasks, which would number the chunks anew.
    chunks = stored(_chunks(spark, path), "chunks")
    candidates = stored(_candidates(chunks), "chunk-places")
    records = verified_records(candidates)
    # Records with a magic word inside lie in several chunks; each of those goes to the record before it.
    whole = (F.col("next") - F.col("start") == F.col("size")) | F.col("next").isNull()
    work = fresh_work_dir(spark, "broken-records")
    records.where(~whole).select("file", "start", "next").write.parquet(work)
    broken = spark.read.parquet(work).withColumnsRenamed({"start": "first", "next": "last"})
    parts = candidates.join(broken, "file").where("start >= first AND start < last").select("file", "block", "place", "start", "first")
    parts = chunks.join(parts, ["file", "block", "place"]).groupBy("file", "first").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.transform("parts", lambda p: p.value), MAGIC).alias("value"))
    complete = chunks.join(records.where(whole).select("file", "block", "place"), ["file", "block", "place"]).select("value")

    found = complete.unionByName(joined)
    head = F.substring_index("value", END, 1)
    body = F.expr(f"substring(value, length(substring_index(value, '{END}', 1)) + {len(END) + 1})")
    found = found.select(head.alias("head"), F.expr("CAST(value AS BINARY)").alias("bytes"), F.octet_length(head).alias("skip"), F.octet_length(F.substring_index(body, END, 1)).alias("http"))

    def field(name: str, value: str = "(.*?)"):
        return F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:\s*{value}\s*(\r\n|$)", 1), F.lit(""))

    size = field("Content-Length", r"(\d+)").cast("long") - F.col("http") - len(END)
    payload = F.substring("bytes", (F.col("skip") + F.col("http") + 2 * len(END) + 1).cast("int"), size.cast("int"))
    sent = F.decode(F.substring("bytes", (F.col("skip") + len(END) + 1).cast("int"), F.col("http")), "utf-8")
    revisit = field("WARC-Type") == "revisit"
    return found.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        F.when(~revisit, payload.cast("string")).alias("payload"),
        F.when(revisit, F.regexp_extract(sent, r"(?i)\r\nContent-Length:\s*(\d+)", 1).try_cast("long")).otherwise(size).alias("payload_bytes"),
        F.when(revisit, field("WARC-Payload-Digest", "sha1:(.*?)")).otherwise(F.sha1(payload)).alias("payload_digest"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that reading the archives back gives."""
    path = fresh_work_dir(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
