"""Parquet tables kept side by side in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.spec import RecordSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table. Callers select the columns they need; the parquet scan prunes the
    rest and receives their filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_spec(spark: SparkSession, tables_dir: str) -> RecordSpec:
    """The record spec declared in the folder's ``field_rules`` table."""
    return RecordSpec.from_rules(read_table(spark, tables_dir, "field_rules"))
