"""Materialization of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyherald.session import is_local


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyherald-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/skyherald/{label}-{uuid.uuid4().hex}"


def write_folder(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write Parquet to a new folder without a _SUCCESS marker. The caller controls when it is read."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` once and read them back, which truncates the lineage and provides size statistics."""
    folder = scratch_folder(rows.sparkSession, label)
    write_folder(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def observe_metrics(rows: DataFrame, /, **totals: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected while `rows` are written, avoiding a second pass."""
    observation = Observation()
    metric_columns = [
        F.expr(f"{agg_expr} AS {name}") for name, agg_expr in totals.items()
    ]
    return rows.observe(observation, *metric_columns), observation


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the named aggregate metrics."""
    rows, observation = observe_metrics(rows, **totals)
    return materialize(rows, label), observation.get
