"""Which customers are likely to buy again soon, learned from how they bought before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import dedup_transactions
from tillroll.operators.storage import stored
from tillroll.plans.landing import first_good_lines, unseen_transactions

AHEAD = timedelta(days=14)
FEATURES = ["log_before", "log_landed", "log_month", "log_fortnight"]


def dated_purchases(trans_log: DataFrame, trans_lines: DataFrame) -> DataFrame:
    """(cid, loaded_at, n): purchases per customer and time of landing, null for those of the log."""
    landed = unseen_transactions(trans_log, first_good_lines(trans_lines).where("cid IS NOT NULL"))
    logged = dedup_transactions(trans_log.where("cid IS NOT NULL"), ["cid"]).select("cid", F.lit(None).cast("timestamp").alias("loaded_at"))
    both = landed.select("cid", "loaded_at").unionByName(logged)
    return both.groupBy("cid", "loaded_at").agg(F.count(F.lit(1)).alias("n"))


def customers_at(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Every customer with a purchase up to ``cutoff``: its features as of then, and whether it bought in the 14 days after."""
    since = {"month": cutoff - 2 * AHEAD, "fortnight": cutoff - AHEAD}
    at, n = F.col("loaded_at"), F.col("n")
    past = at.isNull() | (at <= F.lit(cutoff))
    counts = purchases.groupBy("cid").agg(
        F.coalesce(F.sum(F.when(past, n)), F.lit(0)).alias("num_before"),
        F.coalesce(F.sum(F.when(at <= F.lit(cutoff), n)), F.lit(0)).alias("landed"),
        *[F.coalesce(F.sum(F.when((at > F.lit(start)) & (at <= F.lit(cutoff)), n)), F.lit(0)).alias(name) for name, start in since.items()],
        F.coalesce(F.max((at > F.lit(cutoff)) & (at <= F.lit(cutoff + AHEAD))), F.lit(False)).alias("bought"),
    )
    logs = {"log_before": "num_before", "log_landed": "landed", "log_month": "month", "log_fortnight": "fortnight"}
    return counts.where("num_before > 0").select("cid", "num_before", "bought", *[F.log1p(column).alias(name) for name, column in logs.items()])


def fit_purchase_model(purchases: DataFrame, cutoff: datetime) -> PipelineModel | None:
    """A logistic model of buying within 14 days, from nothing later than ``cutoff``.

    It learns from the customers as they stood 14 days before and what they did since. Without any there is no model.
    """
    examples = customers_at(purchases.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(cutoff))), cutoff - AHEAD)
    examples = examples.withColumn("label", F.col("bought").cast("double"))
    if examples.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fitted = LogisticRegression(regParam=0.001).fit(assembler.transform(examples))
    return PipelineModel([assembler, fitted])


def purchase_scores(model: PipelineModel | None, customers: DataFrame) -> DataFrame:
    """The rows of ``customers_at`` with their probability of buying; 0 without a model."""
    if model is None:
        return customers.select("cid", "num_before", "bought", F.lit(0.0).alias("score"))
    return model.transform(customers).select("cid", "num_before", "bought", vector_to_array("probability")[1].alias("score"))


def score_quality(scores: DataFrame) -> DataFrame:
    """One row on how good scores were.

    ``ranked_right`` is how often a buyer scores above a non-buyer, ``ranked_right_by_count`` the same
    for ranking by past purchases; ``squared_error`` is the mean of score against outcome, ``squared_error_of_share``
    that of giving everyone the true share of buyers.
    """
    rows = scores.select(F.col("bought").cast("double").alias("label"), "score", F.col("num_before").cast("double").alias("num_before"))
    right = [
        BinaryClassificationEvaluator(rawPredictionCol=column, metricName="areaUnderROC", numBins=0).evaluate(rows) for column in ("score", "num_before")
    ]
    return rows.agg(
        F.lit(right[0]).alias("ranked_right"),
        F.lit(right[1]).alias("ranked_right_by_count"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("squared_error"),
        F.var_pop("label").alias("squared_error_of_share"),
    )


def next_purchase_scores(trans_log: DataFrame, trans_lines: DataFrame, out: str) -> DataFrame:
    """How likely each customer was to buy in the last 14 days of the feed, judged by the time before.

    Writes the model to ``out``/model, so that it can score customers at a later
    date (``PipelineModel.load`` and ``purchase_scores``), and the figures of
    ``score_quality`` to ``out``/quality. A feed without transactions gives no dates: all customers of the log then score 0.
    """
    purchases = stored(dated_purchases(trans_log, trans_lines), "purchases")
    latest = purchases.agg(F.max("loaded_at")).first()[0]
    cutoff = (latest or datetime(1970, 1, 1)) - AHEAD
    model = fit_purchase_model(purchases, cutoff) if latest else None
    if model:
        model.write().save(f"{out}/model")
    scores = purchase_scores(model, customers_at(purchases, cutoff))
    score_quality(scores).write.parquet(f"{out}/quality")
    return scores
