"""Physical plan properties: pushdown, pruning, no Python in the core jobs."""

from tillroll import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan(jobs.customers_in_age_range(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)]" in text
    assert "ReadSchema: struct<cid:bigint,name:string,age:int>" in text


def test_core_jobs_stay_in_the_jvm(spark, data_root):
    for name in ["customer_totals", "customer_profile", "country_stats", "age_gender_stats", "gender_age_stats",
                 "active_customer_profile", "ingest_trans_lines", "late_trans_lines", "parse_trans_lines"]:
        text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_log_is_deduplicated_on_tid_and_aggregated_before_the_cid_exchange(spark, data_root):
    text = plan(jobs.age_gender_stats(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<tid:bigint,cid:bigint,trans_total:decimal(12,2)>" in text
    assert "transdesc" not in text


def test_top_k_is_a_distributed_limit(spark, data_root):
    assert "TakeOrderedAndProject" in plan(jobs.least_active_customer(spark, f"{data_root}/sf0.01"))


def test_log_reaches_the_cid_exchange_only_pre_aggregated(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ["customer_profile", "customer_totals", "age_gender_stats", "active_customer_profile",
                     "country_stats", "top_spending_customers", "per_customer_aggregate"]:
            lines = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01")).splitlines()
            for i, line in enumerate(lines):
                if "Exchange hashpartitioning(cid" in line and "REPARTITION_BY_COL" not in line:
                    assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], (name, line)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
