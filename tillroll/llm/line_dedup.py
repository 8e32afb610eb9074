"""Boilerplate lines, told by how many of a site's pages carry them.

A menu or footer stands on a large share of one site's pages, whatever the
size of the site, while a common phrase spread over many sites does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read
from tillroll.session import fresh_work_dir


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _filled(line: Column) -> Column:
    return F.trim(line) != ""


def boilerplate(docs: DataFrame, ratio: float = 0.1, least_pages: int = 5) -> DataFrame:
    """(source, boilerplate): hashes of the lines on more than ``ratio`` of a source's pages.

    Pages of one source with the same text count once, so that copies of a page
    don't turn its text into boilerplate; so do repeats of a line on one
    page. ``least_pages`` keeps lines of very small sources. A source has at most
    (lines on a page) / ``ratio`` such lines.
    """
    hashes = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), _filled), lambda line: F.xxhash64(line)))
    pages = docs.select(F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("text", F.length("text")).alias("page"), hashes.alias("lines"))
    pages = pages.groupBy("source", "page").agg(F.first("lines").alias("lines"))
    # The page itself counts as line null, which gives the number of pages in the same pass.
    marks = F.concat(F.col("lines"), F.array(F.lit(None).cast("long")))
    counts = pages.select("source", F.explode(marks).alias("line")).groupBy("source", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.where("line IS NULL").select("source", F.col("n").alias("pages"))
    common = counts.where(F.col("line").isNotNull() & (F.col("n") >= least_pages)).join(totals, "source")
    return common.where(F.col("n") > ratio * F.col("pages")).groupBy("source").agg(F.collect_list("line").alias("boilerplate"))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def drop_boilerplate(docs: DataFrame, ratio: float = 0.1, least_pages: int = 5, counts: bool = True) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) without boilerplate lines; with ``counts`` also n_lines and n_dropped.

    The other lines keep their text and order. A page that has nothing but boilerplate is
    a copy rather than a page with a frame, and stays as it is. Null sources
    count as one source of their own together with empty ones; a null text stays null; blank lines are kept.
    Repeated rows stay and are treated alike. n_lines and n_dropped replace columns of these names.
    """
    work = fresh_work_dir(docs.sparkSession, "boilerplate")
    boilerplate(docs, ratio, least_pages).write.parquet(work)
    site, known, kept = (_unused(docs, name) for name in ("_site", "_known", "_kept"))
    found = docs.sparkSession.read.parquet(work).select(F.col("source").alias(site), F.col("boilerplate").alias(known))
    docs = docs.join(found, F.coalesce(docs["source"], F.lit("")) == F.col(site), "left").drop(site)
    others = F.filter(_lines(F.col("text")), lambda line: ~(_filled(line) & F.array_contains(F.col(known), F.xxhash64(line))))
    docs = docs.withColumn(kept, F.when(F.col(known).isNull(), _lines(F.col("text"))).otherwise(others))
    docs = docs.withColumn(kept, F.when(F.exists(kept, _filled), F.col(kept)).otherwise(_lines(F.col("text"))))
    n_lines, n_kept = F.size(_lines(F.col("text"))), F.size(kept)
    text = F.when(n_kept < n_lines, F.array_join(kept, "\n")).otherwise(F.col("text"))
    new = {"text": text} | ({"n_lines": n_lines, "n_dropped": n_lines - n_kept} if counts else {})
    return docs.withColumns(new).drop(kept, known)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines taken out that stand on over a tenth of their source's pages."""
    return drop_boilerplate(read(spark, data_dir, "documents")).select("doc_id", "source", "n_lines", "n_dropped", "text")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the boilerplate lines of each source; n_chars follows the new text."""
    columns = docs.columns
    return drop_boilerplate(docs, counts=False).withColumn("n_chars", F.length("text").cast("long")).select(*columns)
