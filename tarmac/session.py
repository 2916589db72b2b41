"""Session helpers: where jobs keep state, and a session for running jobs locally."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder for everything jobs keep between stages: ``spark.checkpoint.dir``,
    or a folder under the session's warehouse when that setting is empty.

    Both are shared by the cluster, so what lies there survives the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir')}/state").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root."""
    return f"{state_root(spark)}/tarmac/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "tarmac", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine (the UI stays off)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame once under the state root and read it back.

    Several consumers then share one computation, later stages read the files even after
    executors are lost, and the planner knows the true size of the table, so a small one is
    broadcast without a hint."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for several consumers and cut its lineage."""
    return saved(df, "intermediate")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """SQL settings that hold inside the ``with`` block only."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
