"""Command-line entry: run a named job on input paths and write its report.

    python -m tillroll run customer_totals_report \\
        --customers data/customers --transactions data/trans_log --out reports/totals
    python -m tillroll ingest --trans-lines landing/ --log data/trans_log --quarantine q/
    python -m tillroll stream ingest --source landing/ --out log/ --quarantine q/ --checkpoint ck/
    python -m tillroll generate --customers-out data/c --transactions-out data/t
    python -m tillroll benchmark --work /shared/bench

Inputs are Parquet folders or files by default, headerless comma-delimited
text with ``--input-format text``, or catalog tables written ``table:NAME``. Jobs whose result is a ``line`` column are
written as plain text files; others as a Parquet table. An existing output
folder is an error, unless ``--overwrite`` is given and the job allows it.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.generate import generate_customers, generate_transactions, write_dataset
from tillroll.operators import lines as line_ops
from tillroll.plans import landing, maintenance, text_reports
from tillroll.session import build_session
from tillroll.sinks.text import write_lines, write_table
from tillroll.sources.tables import read_table
from tillroll.sources.text import scan_customers, scan_transactions


@dataclass(frozen=True)
class Job:
    run: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    overwrite_allowed: bool = True


# Jobs runnable from the command line, with the inputs they read in order.
JOBS: dict[str, Job] = {
    # The nine core jobs write their text reports.
    "customers_in_age_range": Job(text_reports.names_in_age_range_report, ("customers",)),
    "customer_totals": Job(text_reports.customer_totals_report, ("customers", "transactions")),
    "customer_profile": Job(text_reports.customer_profile_report, ("customers", "transactions")),
    "country_stats": Job(text_reports.country_stats_report, ("customers", "transactions")),
    "age_gender_stats": Job(text_reports.age_gender_report, ("customers", "transactions")),
    "least_active_customer": Job(text_reports.least_active_report, ("customers", "transactions"), False),
    "active_customer_profile": Job(text_reports.active_profile_report, ("customers", "transactions"), False),
    "outlier_countries": Job(text_reports.outlier_countries_report, ("customers",), False),
    "gender_age_stats": Job(text_reports.gender_age_report, ("customers", "transactions"), False),
    "names_in_age_range_report": Job(text_reports.names_in_age_range_report, ("customers",)),
    "customer_totals_report": Job(text_reports.customer_totals_report, ("customers", "transactions")),
    "customer_profile_report": Job(text_reports.customer_profile_report, ("customers", "transactions")),
    "country_stats_report": Job(text_reports.country_stats_report, ("customers", "transactions")),
    "age_gender_report": Job(text_reports.age_gender_report, ("customers", "transactions")),
    "least_active_report": Job(text_reports.least_active_report, ("customers", "transactions"), False),
    "active_profile_report": Job(text_reports.active_profile_report, ("customers", "transactions"), False),
    "outlier_countries_report": Job(text_reports.outlier_countries_report, ("customers",), False),
    "gender_age_report": Job(text_reports.gender_age_report, ("customers", "transactions"), False),
    "ingest_trans_lines": Job(landing.ingest_trans_lines, ("trans_lines",)),
    "quarantine_trans_lines": Job(line_ops.quarantine_trans_lines, ("trans_lines",)),
    "quarantine_customer_lines": Job(line_ops.quarantine_customer_lines, ("customer_lines",)),
    "upsert_customer_register": Job(landing.upsert_customer_register, ("customers", "customer_lines")),
}

# The nine core reports, in the order the benchmark runs them.
CORE_REPORTS = (
    "names_in_age_range_report",
    "customer_totals_report",
    "customer_profile_report",
    "country_stats_report",
    "age_gender_report",
    "least_active_report",
    "active_profile_report",
    "outlier_countries_report",
    "gender_age_report",
)

_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "transactions": schemas.TRANSACTIONS,
    "customer_lines": schemas.CUSTOMER_LINES,
    "trans_lines": schemas.TRANS_LINES,
}


def load_input(spark: SparkSession, kind: str, path: str, input_format: str = "parquet") -> DataFrame:
    """An input by path, or a catalog table written ``table:NAME`` (for instance the
    tid-bucketed log, which spares the per-customer jobs their tid shuffle)."""
    if path.startswith("table:"):
        return spark.table(path.removeprefix("table:"))
    if input_format == "text" and kind == "customers":
        return scan_customers(spark, path)
    if input_format == "text" and kind == "transactions":
        return scan_transactions(spark, path)
    return read_table(spark, path, _SCHEMAS[kind])


def run_job(
    spark: SparkSession,
    name: str,
    paths: dict[str, str],
    out: str,
    overwrite: bool = False,
    input_format: str = "parquet",
) -> DataFrame:
    """Run job ``name`` on ``paths`` (keyed by input kind) and write its output to ``out``."""
    job = JOBS[name]
    if overwrite and not job.overwrite_allowed:
        raise ValueError(f"{name} never replaces an existing output folder")
    frames = [load_input(spark, kind, paths[kind], input_format) for kind in job.inputs]
    result = job.run(*frames)
    if result.columns == ["line"]:
        write_lines(result, out, overwrite)
    else:
        write_table(result, out, overwrite)
    return result


def benchmark(
    spark: SparkSession,
    work: str,
    n_customers: int = 50_000,
    n_transactions: int = 5_000_000,
    seed: int = 1,
    input_format: str = "text",
) -> list[tuple[str, int, float]]:
    """Generate a data set of the given size under ``work`` and time the nine reports.

    Returns (job, lines written, seconds) per report, generation first.
    """
    start = time.perf_counter()
    cpath, tpath = f"{work}/customers", f"{work}/transactions"
    write_dataset(spark, cpath, tpath, n_customers, n_transactions, seed, fmt=input_format)
    timings = [("generate", n_customers + n_transactions, time.perf_counter() - start)]
    for name in CORE_REPORTS:
        start = time.perf_counter()
        run_job(spark, name, {"customers": cpath, "transactions": tpath}, f"{work}/{name}", input_format=input_format)
        lines = spark.read.text(f"{work}/{name}").count()
        timings.append((name, lines, time.perf_counter() - start))
    return timings


def run_stream(spark: SparkSession, args: argparse.Namespace):
    """Start the streaming job named on the command line; returns its query (or queries)."""
    from tillroll.streaming import jobs as streams

    common = {
        "file_glob": args.glob,
        "max_files_per_trigger": args.max_files_per_trigger,
        "available_now": args.once,
    }
    if args.job == "dedup":
        return streams.run_dedup_transactions(spark, args.source, args.out, args.checkpoint, **common)
    if args.job == "customer-totals":
        return streams.run_customer_totals(spark, args.source, args.out, args.checkpoint, **common)
    if args.job in ("country-stats", "age-gender-stats"):
        run = streams.run_country_stats if args.job == "country-stats" else streams.run_age_gender_stats
        return run(spark, args.source, args.out, args.checkpoint, **common)
    if args.job == "ingest":
        if not args.quarantine:
            raise SystemExit("--quarantine is required for ingest")
        return streams.run_ingest_trans_lines(spark, args.source, args.out, args.quarantine, args.checkpoint, **common)
    return streams.run_land_trans_lines(spark, args.source, args.out, args.checkpoint, **common)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a named job and write its output")
    run.add_argument("job", choices=sorted(JOBS))
    for kind in _SCHEMAS:
        run.add_argument(f"--{kind.replace('_', '-')}", dest=kind)
    run.add_argument("--out", required=True)
    run.add_argument("--overwrite", action="store_true")
    run.add_argument("--input-format", choices=["parquet", "text"], default="parquet")

    gen = sub.add_parser("generate", help="write a generated data set")
    gen.add_argument("--customers-out", required=True)
    gen.add_argument("--transactions-out", required=True)
    gen.add_argument("--customers", type=int, default=50_000)
    gen.add_argument("--transactions", type=int, default=5_000_000)
    gen.add_argument("--seed", type=int, default=1)
    gen.add_argument("--format", choices=["parquet", "text"], default="text")

    ingest = sub.add_parser("ingest", help="append new transaction lines to a log table")
    ingest.add_argument("--trans-lines", required=True)
    ingest.add_argument("--log", required=True)
    ingest.add_argument("--quarantine", required=True)
    ingest.add_argument("--strict", action="store_true")

    upsert = sub.add_parser("upsert", help="merge customer feed lines into the register")
    upsert.add_argument("--customers", required=True)
    upsert.add_argument("--customer-lines", required=True)
    upsert.add_argument("--out", required=True)
    upsert.add_argument("--quarantine", required=True)
    upsert.add_argument("--strict", action="store_true")

    validate = sub.add_parser("validate", help="split landed lines into typed good rows and a quarantine")
    validate.add_argument("kind", choices=["customer-lines", "trans-lines"])
    validate.add_argument("--lines", required=True)
    validate.add_argument("--good", required=True)
    validate.add_argument("--quarantine", required=True)
    validate.add_argument("--strict", action="store_true")

    totals = sub.add_parser("merge-totals", help="update stored per-customer totals with landed lines")
    totals.add_argument("--totals", required=True)
    totals.add_argument("--transactions", required=True)
    totals.add_argument("--trans-lines", required=True)
    totals.add_argument("--out", required=True)

    dedup = sub.add_parser("dedup", help="write the log or the register without re-delivered copies")
    dedup.add_argument("--table", choices=["transactions", "customers"], required=True)
    dedup.add_argument("--path", required=True)
    dedup.add_argument("--out", required=True)
    dedup.add_argument("--table-name", help="store the log as this catalog table, bucketed by tid")
    dedup.add_argument("--buckets", type=int, default=512)

    stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument(
        "job", choices=["dedup", "customer-totals", "country-stats", "age-gender-stats", "ingest", "landing-monitor"]
    )
    stream.add_argument("--source", required=True, help="folder the table's Parquet files arrive in")
    stream.add_argument("--glob", default=None, help="file name pattern of the table within the folder")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--quarantine", help="bad lines, for ingest")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")

    bench = sub.add_parser("benchmark", help="generate data and time the nine reports")
    bench.add_argument("--work", required=True)
    bench.add_argument("--customers", type=int, default=50_000)
    bench.add_argument("--transactions", type=int, default=5_000_000)
    bench.add_argument("--seed", type=int, default=1)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "run":
        paths = {kind: getattr(args, kind) for kind in _SCHEMAS if getattr(args, kind)}
        run_job(spark, args.job, paths, args.out, args.overwrite, args.input_format)
    elif args.command == "generate":
        write_dataset(
            spark, args.customers_out, args.transactions_out, args.customers, args.transactions, args.seed, args.format
        )
    elif args.command == "ingest":
        lines = load_input(spark, "trans_lines", args.trans_lines)
        added = maintenance.ingest_into_log(spark, lines, args.log, args.quarantine, args.strict)
        print(f"appended {added} rows")
    elif args.command == "upsert":
        maintenance.upsert_register(
            spark,
            load_input(spark, "customers", args.customers),
            load_input(spark, "customer_lines", args.customer_lines),
            args.out,
            args.quarantine,
            args.strict,
        )
    elif args.command == "validate":
        kind = args.kind.replace("-", "_")
        maintenance.validate_lines(load_input(spark, kind, args.lines), kind, args.good, args.quarantine, args.strict)
    elif args.command == "merge-totals":
        maintenance.merge_totals(
            spark,
            maintenance.stored_totals(spark, args.totals),
            load_input(spark, "transactions", args.transactions),
            load_input(spark, "trans_lines", args.trans_lines),
            args.out,
        )
    elif args.command == "dedup":
        table = load_input(spark, args.table, args.path)
        if args.table_name and args.table == "transactions":
            maintenance.write_bucketed_log(table, args.table_name, args.out, args.buckets)
        else:
            key = "tid" if args.table == "transactions" else "cid"
            maintenance.write_deduplicated(table, args.out, key)
    elif args.command == "stream":
        run_stream(spark, args).awaitTermination()
    else:
        for name, lines, seconds in benchmark(spark, args.work, args.customers, args.transactions, args.seed):
            print(f"{name}\t{lines}\t{seconds:.2f}")


__all__ = ["JOBS", "benchmark", "generate_customers", "generate_transactions", "main", "run_job"]
