"""Jobs over the raw landing feeds.

Transaction lines land in files per feed shard every two hours; customer
lines are newer sign-ups. Lines can be malformed, re-sent verbatim in a
later file, or land hours or days late. These jobs turn the feeds into
register and log rows and monitor them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fields import field, parse_number, split_fields
from tillroll.operators import lines as lines_sql
from tillroll.operators.activity import merge_activity, per_customer_aggregate
from tillroll.operators.dedup import dedup_customers
from tillroll.operators.lines import (
    TRANSACTION_LAYOUT,
    feed_shard,
    good_customer_lines,
    good_trans_lines,
    rejection_reason,
)
from tillroll.operators.ranking import fill_forward
from tillroll.plans.reports import customer_totals
from tillroll.session import checkpoint_root

_TRANSACTION_COLUMNS = ["tid", "cid", "trans_total", "trans_num_items", "transdesc"]
_CUSTOMER_COLUMNS = ["cid", "name", "age", "gender", "country_code", "salary"]
_MICROS_PER_DAY = 86_400_000_000


def ingest_trans_lines(lines: DataFrame) -> DataFrame:
    """New log rows from landed lines: good lines only, one row per tid.

    The row comes from the tid's earliest line by (loaded_at, file_name,
    line_no), so re-sent copies add nothing. Picking the minimum of a struct
    is an ordinary grouped aggregate on tid, which is evenly spread.
    """
    return first_good_lines(lines).select(*_TRANSACTION_COLUMNS)


def first_good_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``ingest_trans_lines``, each with the ``loaded_at`` of its line."""
    good = good_trans_lines(lines)
    first = good.groupBy("tid").agg(
        F.min(F.struct("loaded_at", "file_name", "line_no", *_TRANSACTION_COLUMNS[1:])).alias("first")
    )
    return first.select("tid", *[F.col(f"first.{c}").alias(c) for c in ["loaded_at", *_TRANSACTION_COLUMNS[1:]]])


def upsert_customer_register(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """The register with the good feed lines merged in, one row per cid.

    A cid present in the feed takes the values of its line with the greatest
    (file_name, line_no), nulls included; other register rows are kept as
    they are. Running the merge again on its own output changes nothing.
    """
    feed = latest_feed_rows(lines)
    kept = dedup_customers(customers).join(feed.select("cid"), "cid", "left_anti")
    return kept.unionByName(feed)


def latest_feed_rows(lines: DataFrame) -> DataFrame:
    """Per cid of the good feed lines, the values of its line with the greatest (file_name, line_no)."""
    good = good_customer_lines(lines)
    latest = good.groupBy("cid").agg(
        F.max(F.struct("file_name", "line_no", *_CUSTOMER_COLUMNS[1:])).alias("latest")
    )
    return latest.select("cid", *[F.col(f"latest.{c}").alias(c) for c in _CUSTOMER_COLUMNS[1:]])


def register_changes(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Field-level audit of what merging the feed sets in the register.

    One row per (cid, field) whose merged value differs from the register's
    (nulls compare as values), both values as text. A customer new to the
    register (``is_new``) compares against an absent row, so each of its
    non-null fields appears with a null old value.
    """
    feed = latest_feed_rows(lines).alias("n")
    register = dedup_customers(customers).alias("o")
    both = feed.join(register, F.col("o.cid") == F.col("n.cid"), "left")
    fields = _CUSTOMER_COLUMNS[1:]
    pairs = both.select(
        F.col("n.cid").alias("cid"),
        F.col("o.cid").isNull().alias("is_new"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col(f"o.{c}").cast("string").alias("old_value"),
                        F.col(f"n.{c}").cast("string").alias("new_value"),
                        (~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))).alias("changed"),
                    )
                    for c in fields
                ]
            )
        ).alias("change"),
    )
    return pairs.where("change.changed").select(
        "cid", "is_new", "change.field", "change.old_value", "change.new_value"
    )


def current_customer_totals(
    customers: DataFrame, trans_log: DataFrame, customer_lines: DataFrame, trans_lines: DataFrame
) -> DataFrame:
    """``customer_totals`` as of the latest landings: the register with the feed
    merged in, and the log with the landed transactions it does not hold yet."""
    register = upsert_customer_register(customers, customer_lines)
    new_rows = unseen_transactions(trans_log, ingest_trans_lines(trans_lines))
    log = trans_log.select(*_TRANSACTION_COLUMNS).unionByName(new_rows.select(*_TRANSACTION_COLUMNS))
    return customer_totals(register, log)


def landing_facts(lines: DataFrame) -> DataFrame:
    """What monitoring needs of each landed line: where and when it landed,
    whether a strict read rejects it, and its tid when it is good.

    Columns: file_name, line_no, loaded_at, tid (null for bad lines), bad.
    Much smaller than the raw lines, so streams land these instead.
    """
    checked = lines.select(
        "file_name", "line_no", "loaded_at", "line", rejection_reason(TRANSACTION_LAYOUT).alias("reason")
    )
    tid = parse_number(field(split_fields("line"), 0), "bigint")
    return checked.select(
        "file_name",
        "line_no",
        "loaded_at",
        F.when(F.col("reason").isNull(), tid).alias("tid"),
        F.col("reason").isNotNull().alias("bad"),
    )


def late_trans_lines(lines: DataFrame) -> DataFrame:
    """Good lines that landed after a larger tid of the same shard had landed
    (see ``late_lines_from_facts``)."""
    return late_lines_from_facts(landing_facts(lines))


def late_lines_from_facts(facts: DataFrame) -> DataFrame:
    """Good lines that landed after a larger tid of the same shard had landed.

    Per shard and landing time the largest tid is computed (one row per
    landed file time, not per line). A line is late when its tid is below
    the largest tid of strictly earlier landings. Its delay is measured from
    the earliest landing holding a larger tid: the landings where the
    running maximum rises form an increasing step function, and the answer
    is the first rise whose maximum exceeds the line's tid. That is an as-of
    lookup: late lines and rises are sorted together by (shard, tid), and
    each line takes the nearest following rise (``fill_forward`` over the
    reversed order), so no line is ever paired with several landings.
    """
    # The good lines' facts are checkpointed once, so the feed is read and
    # parsed a single time; everything below reads that compact table.
    checkpoint_root(facts.sparkSession)
    good = good_line_facts(facts).checkpoint(eager=True)
    return late_among(good, landings_of(good))


def good_line_facts(facts: DataFrame) -> DataFrame:
    """The good lines among landing facts, with their feed shard."""
    good = facts.where(~F.col("bad"))
    return good.select("file_name", "line_no", "loaded_at", "tid", feed_shard("file_name").alias("shard"))


def landings_of(good: DataFrame) -> DataFrame:
    """(shard, loaded_at, max_tid): one row per landed file time."""
    return good.groupBy("shard", "loaded_at").agg(F.max("tid").alias("max_tid"))


def late_among(good: DataFrame, landings: DataFrame) -> DataFrame:
    """Those of the ``good`` lines that landed after a larger tid of their shard.

    ``landings`` has one row for every landing of the feed, theirs included (see ``landings_of``).
    """
    earlier = Window.partitionBy("shard").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    landings = landings.withColumn("prior_max", F.max("max_tid").over(earlier))

    late = good.join(landings.select("shard", "loaded_at", "prior_max"), ["shard", "loaded_at"]).where(
        F.col("tid") < F.col("prior_max")
    )
    rises = landings.where(F.col("prior_max").isNull() | (F.col("max_tid") > F.col("prior_max")))

    # Sorted by (shard, key, kind) descending, a line's nearest following rise
    # (greater maximum, same shard) is the last rise seen before it; at equal
    # keys lines sort first in this order, so a rise equal to the tid is skipped.
    events = late.select(
        "shard",
        F.col("tid").alias("key"),
        F.lit(1).alias("kind"),
        "file_name",
        "line_no",
        "tid",
        "loaded_at",
        F.lit(None).cast("struct<shard:string,at:timestamp>").alias("rise"),
    ).unionByName(
        rises.select(
            "shard",
            F.col("max_tid").alias("key"),
            F.lit(0).alias("kind"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("bigint").alias("tid"),
            F.lit(None).cast("timestamp").alias("loaded_at"),
            F.struct(F.col("shard").alias("shard"), F.col("loaded_at").alias("at")).alias("rise"),
        )
    )
    order = [F.col("shard").desc(), F.col("key").desc(), F.col("kind").desc()]
    matched = fill_forward(events, order, "rise", "next_rise").where(
        (F.col("kind") == 1) & (F.col("next_rise.shard") == F.col("shard"))
    )
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros(F.col("next_rise.at"))) / 1_000_000)
    return matched.select(
        "file_name", "line_no", "tid", "loaded_at", delay.cast("bigint").alias("delay_seconds")
    )


def load_date(loaded_at: str = "loaded_at") -> F.Column:
    """UTC calendar date of a landing time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(loaded_at) / _MICROS_PER_DAY).cast("int"))


def first_lines_per_tid(facts: DataFrame) -> DataFrame:
    """(file_name, loaded_at) of each tid's earliest good line, from landing facts."""
    good = facts.where(~F.col("bad"))
    first = good.groupBy("tid").agg(F.min(F.struct("loaded_at", "file_name", "line_no")).alias("first"))
    return first.select(F.col("first.loaded_at").alias("loaded_at"), F.col("first.file_name").alias("file_name"))


def daily_landing_summary(lines: DataFrame) -> DataFrame:
    """Per UTC landing day and shard: files, lines, bad, late and new-tid lines."""
    return landing_summary_from_facts(landing_facts(lines))


def landing_summary_from_facts(facts: DataFrame) -> DataFrame:
    """``daily_landing_summary`` over landing facts.

    Late lines and first lines per tid are counted per (day, shard) before
    being joined to the line counts, so the joins are between small
    per-group tables.
    """
    # Facts are checkpointed once so the three branches below share one parse.
    checkpoint_root(facts.sparkSession)
    facts = facts.checkpoint(eager=True)
    groups = [load_date().alias("load_date"), feed_shard("file_name").alias("shard")]
    base = facts.groupBy(*groups).agg(
        F.count_distinct("file_name").alias("num_files"),
        F.count(F.lit(1)).alias("num_lines"),
        F.count(F.when(F.col("bad"), 1)).alias("num_bad"),
    )
    late = late_lines_from_facts(facts).withColumn("shard", feed_shard("file_name"))
    late_counts = late.groupBy(load_date().alias("load_date"), "shard").agg(
        F.count(F.lit(1)).alias("num_late")
    )
    new_counts = first_lines_per_tid(facts).groupBy(*groups).agg(F.count(F.lit(1)).alias("num_new_tids"))
    summary = base.join(late_counts, ["load_date", "shard"], "left").join(new_counts, ["load_date", "shard"], "left")
    return summary.select(
        "load_date",
        "shard",
        "num_files",
        "num_lines",
        "num_bad",
        F.coalesce(F.col("num_late"), F.lit(0).cast("bigint")).alias("num_late"),
        F.coalesce(F.col("num_new_tids"), F.lit(0).cast("bigint")).alias("num_new_tids"),
    )


def customer_recency(lines: DataFrame) -> DataFrame:
    """Per customer of the good landed lines: first and latest landing time of its
    transactions and how many distinct tids landed for it.

    Null cids are ignored. The distinct count is planned as a two-level
    aggregate (per cid and tid, then per cid), so a very active customer is
    spread over the first exchange.
    """
    good = good_trans_lines(lines).where(F.col("cid").isNotNull())
    return good.groupBy("cid").agg(
        F.min("loaded_at").alias("first_landed_at"),
        F.max("loaded_at").alias("last_landed_at"),
        F.count_distinct("tid").alias("num_tids"),
    )


def unseen_transactions(trans_log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New log rows whose tid the log does not hold yet.

    The log's tids are semi-joined against the (small) set of new tids
    first, which the optimizer can broadcast, so the log is scanned but not
    shuffled; only the tids found in both are then removed from the new rows.
    """
    seen = trans_log.select("tid").join(new_rows.select("tid"), "tid", "left_semi").distinct()
    return new_rows.join(seen, "tid", "left_anti")


def merge_new_transactions_into_totals(trans_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-customer totals of the log updated with newly landed lines.

    Stored totals are combined with the aggregate of only the unseen new
    transactions, so customers without new transactions keep their row and
    merging the same lines again adds nothing once they are in the log.
    """
    new_rows = unseen_transactions(trans_log, ingest_trans_lines(lines))
    return merge_activity(per_customer_aggregate(trans_log), per_customer_aggregate(new_rows))


# DuckDB statements stating the same results (tests compare them).
_SQL_SHARD = "regexp_extract(regexp_extract(file_name, '[^/]*$', 0), 'tx-([^-]*)-', 1)"

INGEST_TRANS_LINES_SQL = f"""
WITH g AS ({lines_sql.GOOD_TRANS_LINES_SQL})
SELECT tid, arg_min(cid, (loaded_at, file_name, line_no)) AS cid,
       arg_min(trans_total, (loaded_at, file_name, line_no)) AS trans_total,
       arg_min(trans_num_items, (loaded_at, file_name, line_no)) AS trans_num_items,
       arg_min(transdesc, (loaded_at, file_name, line_no)) AS transdesc
FROM g GROUP BY tid
"""

UPSERT_CUSTOMER_REGISTER_SQL = f"""
WITH g AS ({lines_sql.GOOD_CUSTOMER_LINES_SQL}),
latest AS (
  SELECT cid, arg_max(name, (file_name, line_no)) AS name, arg_max(age, (file_name, line_no)) AS age,
         arg_max(gender, (file_name, line_no)) AS gender,
         arg_max(country_code, (file_name, line_no)) AS country_code,
         arg_max(salary, (file_name, line_no)) AS salary
  FROM g GROUP BY cid)
SELECT * FROM (SELECT DISTINCT * FROM customers) WHERE cid NOT IN (SELECT cid FROM latest)
UNION ALL SELECT * FROM latest
"""

LATE_TRANS_LINES_SQL = f"""
WITH g AS (SELECT *, {_SQL_SHARD} AS shard FROM ({lines_sql.GOOD_TRANS_LINES_SQL})),
late AS (
  SELECT a.file_name, a.line_no, a.tid, a.loaded_at, MIN(b.loaded_at) AS first_larger_at
  FROM g a JOIN g b ON a.shard = b.shard AND b.loaded_at < a.loaded_at AND b.tid > a.tid
  GROUP BY a.file_name, a.line_no, a.tid, a.loaded_at)
SELECT file_name, line_no, tid, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(first_larger_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM late
"""

MERGE_NEW_TRANSACTIONS_INTO_TOTALS_SQL = f"""
WITH old AS (SELECT DISTINCT tid, cid, trans_total, trans_num_items FROM trans_log),
new AS (SELECT tid, cid, trans_total, trans_num_items FROM ({INGEST_TRANS_LINES_SQL})
        WHERE tid NOT IN (SELECT tid FROM old)),
t AS (SELECT * FROM old UNION ALL SELECT * FROM new)
SELECT cid, COUNT(*) AS num_trans, CAST(COALESCE(SUM(trans_total), 0) AS DECIMAL(22,2)) AS total_sum,
       MIN(trans_num_items) AS min_items
FROM t WHERE cid IS NOT NULL GROUP BY cid
"""

DAILY_LANDING_SUMMARY_SQL = f"""
WITH q AS ({lines_sql.QUARANTINE_TRANS_LINES_SQL}),
late AS ({LATE_TRANS_LINES_SQL}),
g AS ({lines_sql.GOOD_TRANS_LINES_SQL}),
firsts AS (SELECT arg_min(file_name, (loaded_at, file_name, line_no)) AS file_name,
                  arg_min(line_no, (loaded_at, file_name, line_no)) AS line_no FROM g GROUP BY tid)
SELECT CAST(timezone('UTC', l.loaded_at) AS DATE) AS load_date, {_SQL_SHARD.replace('file_name', 'l.file_name')} AS shard,
       COUNT(DISTINCT l.file_name) AS num_files, COUNT(*) AS num_lines,
       COUNT(q.reason) AS num_bad, COUNT(late.tid) AS num_late, COUNT(firsts.line_no) AS num_new_tids
FROM trans_lines l
LEFT JOIN q ON q.file_name = l.file_name AND q.line_no = l.line_no
LEFT JOIN late ON late.file_name = l.file_name AND late.line_no = l.line_no
LEFT JOIN firsts ON firsts.file_name = l.file_name AND firsts.line_no = l.line_no
GROUP BY 1, 2
"""

REGISTER_CHANGES_SQL = f"""
WITH n AS (SELECT * FROM ({UPSERT_CUSTOMER_REGISTER_SQL}) WHERE cid IN (
             SELECT cid FROM ({lines_sql.GOOD_CUSTOMER_LINES_SQL}))),
o AS (SELECT DISTINCT * FROM customers),
b AS (SELECT n.cid, o.cid IS NULL AS is_new,
             o.name AS o_name, n.name AS n_name, o.age AS o_age, n.age AS n_age,
             o.gender AS o_gender, n.gender AS n_gender, o.country_code AS o_country_code,
             n.country_code AS n_country_code, o.salary AS o_salary, n.salary AS n_salary
      FROM n LEFT JOIN o ON o.cid = n.cid)
SELECT cid, is_new, 'name' AS field, o_name AS old_value, n_name AS new_value FROM b
  WHERE o_name IS DISTINCT FROM n_name
UNION ALL SELECT cid, is_new, 'age', CAST(o_age AS VARCHAR), CAST(n_age AS VARCHAR) FROM b
  WHERE o_age IS DISTINCT FROM n_age
UNION ALL SELECT cid, is_new, 'gender', o_gender, n_gender FROM b WHERE o_gender IS DISTINCT FROM n_gender
UNION ALL SELECT cid, is_new, 'country_code', CAST(o_country_code AS VARCHAR), CAST(n_country_code AS VARCHAR)
  FROM b WHERE o_country_code IS DISTINCT FROM n_country_code
UNION ALL SELECT cid, is_new, 'salary', CAST(o_salary AS VARCHAR), CAST(n_salary AS VARCHAR)
  FROM b WHERE o_salary IS DISTINCT FROM n_salary
"""

CURRENT_CUSTOMER_TOTALS_SQL = f"""
WITH c AS ({UPSERT_CUSTOMER_REGISTER_SQL}),
old AS (SELECT DISTINCT tid, cid, trans_total FROM trans_log),
new AS (SELECT tid, cid, trans_total FROM ({INGEST_TRANS_LINES_SQL}) WHERE tid NOT IN (SELECT tid FROM old)),
t AS (SELECT * FROM old UNION ALL SELECT * FROM new),
a AS (SELECT cid, COUNT(*) AS n, SUM(trans_total) AS s FROM t GROUP BY cid)
SELECT COALESCE(c.cid, a.cid) AS cid, c.name AS name, COALESCE(a.n, 0) AS num_trans,
       CAST(COALESCE(a.s, 0) AS DECIMAL(22,2)) AS total_sum
FROM c FULL JOIN a ON c.cid = a.cid
"""

CUSTOMER_RECENCY_SQL = f"""
SELECT cid, MIN(loaded_at) AS first_landed_at, MAX(loaded_at) AS last_landed_at, COUNT(DISTINCT tid) AS num_tids
FROM ({lines_sql.GOOD_TRANS_LINES_SQL}) WHERE cid IS NOT NULL GROUP BY cid
"""
