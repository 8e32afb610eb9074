"""Exact duplicates, found by a stream that remembers every text it has seen.

The stream keys its state by the digest of a text's normalised form. The state
lives on disk (RocksDB with changelog checkpoints) and never expires; per digest it keeps the number
of rows and, of the best row, its id and where its content lies. Digests seen
more than once are then checked on the full bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import SESSION_DEFAULTS, fresh_work_dir
from tillroll.sources.tables import table_path
from tillroll.streaming.tables import whole_table

BITMAP_BITS = 27
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def track(spark: SparkSession, path: str, state_dir: str, digest_chars: int = 64) -> DataFrame:
    """Feed the rows of ``path`` that ``state_dir`` has not seen yet to the stream; return its state.

    One row per digest: digest, group_size and best (n_chars, minus_id, file, row), the row with the
    most code points, then the smallest doc_id. A later call with the same
    ``state_dir`` continues where the last one ended, also after a failure.
    """
    session = spark.newSession()
    for key, value in SESSION_DEFAULTS.items():
        if "stateStore" in key:
            session.conf.set(key, value)
    # Many small stores would otherwise reserve megabytes each.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    rows = session.readStream.schema(spark.read.parquet(path).select("doc_id", "text").schema).parquet(whole_table(path))
    seen = (
        rows.where("doc_id IS NOT NULL")
        .select(
            F.substring(F.sha2(normalised(F.col("text")), 256), 1, digest_chars).alias("digest"),
            F.struct(
                F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                (-F.col("doc_id").cast("long")).alias("minus_id"),
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ).alias("best"),
        )
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max("best").alias("best"))
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/groups/batch={number}")

    query = seen.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).foreachBatch(store).start()
    query.awaitTermination()
    schema = "digest string, group_size long, best struct<n_chars: int, minus_id: long, file: string, row: long>, batch int"
    groups = spark.read.schema(schema).parquet(f"{state_dir}/groups")
    return groups.groupBy("digest").agg(F.max_by(F.struct("group_size", "best"), "batch").alias("latest")).select("digest", "latest.*")


def _likely_in(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose digest is in ``repeated``, and a few others.

    Each digest has a bit in a bitmap of 16 MB, whose blocks are broadcast, so that texts that occur once are
    dropped where they are read and never shuffled.
    """
    place = F.shiftrightunsigned(F.xxhash64("digest"), 64 - BITMAP_BITS)
    block, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit((1 << 15) - 1))
    bitmap = repeated.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit.bitwiseAND(F.lit(7)) + 1).cast("int"))
    found = docs.withColumn("block", block).join(F.broadcast(bitmap), "block")
    return found.where(byte.bitwiseAND(mask) != 0).select(*docs.columns)


def exact_duplicates(spark: SparkSession, path: str, digest_chars: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of the Parquet table ``path``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of equal ones the row with the most code points stays, then the smallest
    doc_id. Rows with a null doc_id are dropped, other columns ignored. ``digest_chars`` shortens the
    digests that the state keeps; results don't depend on it.
    """
    work = fresh_work_dir(spark, "exact-dedup")
    track(spark, path, f"{work}/state", digest_chars).where("group_size > 1").write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    plain = normalised(F.col("text"))
    docs = spark.read.parquet(path).where("doc_id IS NOT NULL")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.sha2(plain, 256).alias("text_sha256"))
    docs = docs.withColumn("digest", F.substring("text_sha256", 1, digest_chars))

    # Full bytes: a digest whose smallest and largest text differ stands for several texts.
    hits = _likely_in(docs, repeated).select("digest", plain.alias("plain")).join(repeated.select("digest"), "digest", "left_semi")
    mixed = hits.groupBy("digest").agg(F.min("plain").alias("low"), F.max("plain").alias("high")).where("low != high")
    mixed.select("digest").write.parquet(f"{work}/mixed")
    mixed = spark.read.parquet(f"{work}/mixed")
    settled = repeated.join(mixed, "digest", "left_anti").select("digest", (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    apart = docs.join(mixed, "digest", "left_semi").select("doc_id", "text_sha256", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), plain.alias("plain"))
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id")))
    groups = apart.groupBy("plain").agg((-best.minus_id).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    apart = apart.join(groups, "plain").select("doc_id", "text_sha256", "keep_id", "group_size")

    single = docs.select("doc_id", "text_sha256", "digest").join(mixed, "digest", "left_anti").join(settled, "digest", "left")
    single = single.select("doc_id", "text_sha256", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    found = single.unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(spark, table_path(data_dir, "documents"))
