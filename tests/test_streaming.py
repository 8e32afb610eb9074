"""Streaming jobs equal their batch counterparts, whatever the batch boundaries,
including a stop and restart half way through the input."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.activity import per_customer_aggregate
from tillroll.operators.dedup import dedup_transactions
from tillroll.plans import landing, reports
from tillroll.sources.tables import read_customers, read_trans_lines, read_trans_log
from tillroll.streaming import jobs as streams

from .conftest import normalise


def _write_chunks(pdf, folder, chunks, arrow_schema, start=0):
    """Write consecutive slices of ``pdf`` as files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // chunks)
    for i in range(start, chunks):
        part = pdf.iloc[i * size : (i + 1) * size]
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


TRANS_ARROW = pa.schema(
    [("tid", pa.int64()), ("cid", pa.int64()), ("trans_total", pa.decimal128(12, 2)),
     ("trans_num_items", pa.int32()), ("transdesc", pa.string())]
)
LINES_ARROW = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("loaded_at", pa.timestamp("us", tz="UTC")),
     ("line", pa.string())]
)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _stream_twice(spark, pdf, arrow_schema, run, chunks=6):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    source = os.path.join(work, "source")
    size = -(-len(pdf) // chunks)
    first = pdf.iloc[: size * (chunks // 2)]
    _write_chunks(first, source, chunks // 2, arrow_schema)
    run(source, work).awaitTermination()
    rest_dir = os.path.join(work, "rest")
    _write_chunks(pdf, rest_dir, chunks, arrow_schema, start=chunks // 2)
    for name in sorted(os.listdir(rest_dir)):
        os.rename(os.path.join(rest_dir, name), os.path.join(source, name))
    run(source, work).awaitTermination()
    return work


def test_stream_dedup_and_totals(spark, odd_dir):
    trans = read_trans_log(spark, odd_dir)
    pdf = trans.toPandas().sample(frac=1.0, random_state=3)  # copies land in different batches
    work = _stream_twice(
        spark, pdf, TRANS_ARROW,
        lambda src, w: streams.run_dedup_transactions(spark, src, f"{w}/dedup", f"{w}/ck1", max_files_per_trigger=1),
    )
    assert normalise(streams.read_dedup_transactions(spark, f"{work}/dedup").collect()) == normalise(
        dedup_transactions(trans).collect()
    )
    work = _stream_twice(
        spark, pdf, TRANS_ARROW,
        lambda src, w: streams.run_customer_totals(spark, src, f"{w}/totals", f"{w}/ck2", max_files_per_trigger=1),
    )
    assert normalise(streams.read_customer_totals(spark, f"{work}/totals").collect()) == normalise(
        per_customer_aggregate(trans).collect()
    )


def test_stream_country_and_age_gender(spark, odd_dir):
    trans = read_trans_log(spark, odd_dir)
    customers = read_customers(spark, odd_dir)
    pdf = trans.toPandas().sample(frac=1.0, random_state=5)
    work = _stream_twice(
        spark, pdf, TRANS_ARROW,
        lambda src, w: streams.run_country_stats(spark, src, f"{w}/c", f"{w}/ck", max_files_per_trigger=1),
    )
    assert normalise(streams.read_country_stats(spark, f"{work}/c", customers).collect()) == normalise(
        reports.country_stats(customers, trans).collect()
    )
    work = _stream_twice(
        spark, pdf, TRANS_ARROW,
        lambda src, w: streams.run_age_gender_stats(spark, src, f"{w}/a", f"{w}/ck", max_files_per_trigger=1),
    )
    assert normalise(streams.read_age_gender_stats(spark, f"{work}/a", customers).collect()) == normalise(
        reports.age_gender_stats(customers, trans).collect()
    )


def _arrivals(lines, order):
    """The landed lines as they landed, the other way round, or in an order drawn from a seed."""
    pdf = lines.toPandas().sort_values(["loaded_at", "file_name", "line_no"])
    if order == "landed":
        return pdf
    return pdf[::-1] if order == "reversed" else pdf.sample(frac=1.0, random_state=order)


@pytest.mark.parametrize("order", ["landed", "reversed", 11])
def test_stream_ingest_in_any_order(spark, odd_dir, order):
    lines = read_trans_lines(spark, odd_dir)
    # Two good lines of one tid that differ, made up for the test.
    again = lines.where("line RLIKE '^[0-9]+,[0-9]+,[0-9.]+,[0-9]+,[^,]*$'").limit(40)
    again = again.withColumns({"loaded_at": F.expr("loaded_at - INTERVAL 1 DAY"), "file_name": F.lit("landing/again.csv"), "line": F.expr("regexp_replace(line, '[^,]*$', 'earlier')")})
    lines = spark.createDataFrame(lines.unionByName(again).toPandas(), lines.schema)
    pdf = _arrivals(lines, order)
    work = _stream_twice(
        spark, pdf, LINES_ARROW,
        lambda src, w: streams.run_ingest_trans_lines(
            spark, src, f"{w}/log", f"{w}/quarantine", f"{w}/ck", max_files_per_trigger=1
        ),
    )
    assert normalise(streams.read_ingested(spark, f"{work}/log").collect()) == normalise(
        landing.ingest_trans_lines(lines).collect()
    )
    quarantined = spark.read.parquet(f"{work}/quarantine").select("file_name", "line_no", "reason")
    from tillroll.operators.lines import quarantine_trans_lines

    assert normalise(quarantined.collect()) == normalise(
        quarantine_trans_lines(lines).select("file_name", "line_no", "reason").collect()
    )


@pytest.mark.parametrize("order", ["landed", "reversed", 12])
def test_stream_late_lines_in_any_order(spark, odd_dir, order):
    lines = read_trans_lines(spark, odd_dir)
    work = _stream_twice(
        spark, _arrivals(lines, order), LINES_ARROW,
        lambda src, w: streams.run_late_trans_lines(spark, src, f"{w}/late", f"{w}/ck", max_files_per_trigger=1),
        chunks=5,
    )
    expected = normalise(landing.late_trans_lines(lines).collect())
    assert expected and normalise(streams.read_late_trans_lines(spark, f"{work}/late").collect()) == expected


def test_folding_keeps_what_readers_get(spark, monkeypatch):
    from pyspark.sql.types import StructType

    from tillroll.streaming import tables

    path = tempfile.mkdtemp(prefix="tillroll-fold-") + "/t"
    schema = StructType.fromDDL("k long, v long")
    write = tables.batch_writer(path)
    expected = {}

    def check():
        rows = tables.latest_rows(spark, path, ["k"], schema).collect()
        assert {r.k: r.v for r in rows} == expected and len(rows) == len(expected)

    check()
    tables.fold(spark, path, ["k"], schema)  # nothing there yet
    for batch in range(7):
        rows = {k: 10 * batch + k for k in range(batch, 9, batch + 1)}
        expected |= rows
        write(spark.createDataFrame(list(rows.items()), schema), batch)
        check()
        if batch % 2:
            tables.fold(spark, path, ["k"], schema)
            tables.fold(spark, path, ["k"], schema)
            check()
            write(spark.createDataFrame(list(rows.items()), schema), batch)  # the newest batch once more
            check()
    # A folding that ends after its snapshot is written, but before it counts.
    write(spark.createDataFrame([(100, 1)], schema), 7)
    expected[100] = 1
    with monkeypatch.context() as broken:
        broken.setattr(tables, "_FOLD_SCHEMA", "no such type")
        broken.setattr(tables, "_last_fold", lambda *_: None)
        with pytest.raises(Exception):
            tables.fold(spark, path, ["k"], schema)
    check()
    tables.fold(spark, path, ["k"], schema)
    check()
    # Batches under a snapshot are no longer read.
    covered, _ = tables._last_fold(spark, path)
    assert covered == 6
    plan = tables.read_versioned(spark, path, schema)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan


def test_replayed_batch_does_not_duplicate(spark):
    from tillroll.streaming.tables import batch_writer, latest_rows

    path = tempfile.mkdtemp(prefix="tillroll-replay-") + "/t"
    write = batch_writer(path)
    df = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    write(df, 0)
    write(df, 0)
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    schema = "k long, v long"
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema)
    assert sorted(map(tuple, latest_rows(spark, path, ["k"], struct).collect())) == [(1, 11), (2, 20)]


def test_landing_monitor_stream_restarts(spark, odd_dir):
    lines = read_trans_lines(spark, odd_dir)
    pdf = lines.toPandas().sort_values(["loaded_at", "file_name", "line_no"])
    work = _stream_twice(
        spark, pdf, LINES_ARROW,
        lambda src, w: streams.run_land_trans_lines(spark, src, f"{w}/landed", f"{w}/ck", max_files_per_trigger=1),
    )
    assert normalise(streams.read_daily_landing_summary(spark, f"{work}/landed").collect()) == normalise(
        landing.daily_landing_summary(lines).collect()
    )


STREAM_AND_BATCH = [
    ("stream_dedup_transactions", "dedup_transactions"),
    ("stream_customer_totals", "per_customer_aggregate"),
    ("stream_country_stats", "country_stats"),
    ("stream_age_gender_stats", "age_gender_stats"),
    ("stream_ingest_trans_lines", "ingest_trans_lines"),
    ("stream_late_trans_lines", "late_trans_lines"),
]


@pytest.mark.parametrize("stream, batch", STREAM_AND_BATCH)
def test_streams_read_a_table_of_part_files(spark, data_root, tmp_path_factory, stream, batch):
    source = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("customers", "trans_log", "trans_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    expected = normalise(getattr(jobs, batch)(spark, source).collect())
    assert expected
    for data_dir in (source, folder):
        assert normalise(getattr(jobs, stream)(spark, data_dir).collect()) == expected


def test_landing_summary_of_a_table_of_part_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/trans_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/trans_lines.parquet")
    expected = normalise(jobs.daily_landing_summary(spark, source).collect())
    assert expected and normalise(jobs.daily_landing_summary(spark, str(tmp_path)).collect()) == expected
