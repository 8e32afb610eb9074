"""Parquet tables read with their declared schemas.

A data folder holds one ``<name>.parquet`` per table. Reading with a
declared schema keeps the plan independent of whatever the files claim and
lets the scan prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "customers"), schemas.CUSTOMERS)


def read_trans_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "trans_log"), schemas.TRANSACTIONS)


def read_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "customer_lines"), schemas.CUSTOMER_LINES)


def read_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "trans_lines"), schemas.TRANS_LINES)


def read_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "customer_changes"), schemas.CUSTOMER_CHANGES)


def read_bench_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "customer"), schemas.BENCH_CUSTOMER)


def read_bench_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "orders"), schemas.BENCH_ORDERS)
