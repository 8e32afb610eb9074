"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, sf_dir). Its result is written as
Parquet and read again as the next stage's ``docs``, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.jaccard_join import keep_one_per_group
from tillroll.llm.line_dedup import drop_boilerplate_lines
from tillroll.llm.packing import pack_corpus
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.substring_dedup import drop_repeated_passages
from tillroll.llm.tables import read
from tillroll.session import fresh_work_dir

STAGES = [
    ("quality", drop_low_quality),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_per_group),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, sf_dir, "documents")
    work = fresh_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
