"""Plans for sketch-based estimates and model predictions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyherald.analytics import models, sketches
from skyherald.jobs import names
from skyherald.operators.catalog import read_catalog
from skyherald.operators.thresholds import evaluate_thresholds
from skyherald.plans.common import (
    FEEDS_END_AT,
    SNAPSHOT_AT,
    load_audience,
    overwrite_and_read,
)
from skyherald.sources.tables import TableFolder


def approx_targets_seen(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct target counts from stored, mergeable sketches."""
    tables = TableFolder(spark, data_dir)
    target_sketches = sketches.build_target_sketches(
        tables.read(names.STAGING), read_catalog(tables)
    )
    return sketches.estimate_targets_by_batch(
        overwrite_and_read("target_summaries", target_sketches, out_dir)
    )


def approx_condition_audience(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Estimate the number of distinct users currently being alerted for each condition."""
    tables = TableFolder(spark, data_dir)
    return sketches.estimate_condition_audience(
        tables.read(names.ALERTS), load_audience(tables, as_of)
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch percentiles of the lag between receiving a report and merging it."""
    return sketches.compute_ingest_lag(TableFolder(spark, data_dir).read(names.STAGING))


def approx_threshold_calibration(
    spark: SparkSession, data_dir: str, *, firing_share: float = 0.05
) -> DataFrame:
    """Suggest a threshold for each condition at which `firing_share` of its readings would fire."""
    tables = TableFolder(spark, data_dir)
    evaluated = evaluate_thresholds(tables.read(names.READINGS), read_catalog(tables))
    return sketches.calibrate_thresholds(evaluated, firing_share)


def approx_noisy_targets(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the flights and airports that each produce at least `share` of the report traffic."""
    tables = TableFolder(spark, data_dir)
    return sketches.find_frequent_targets(
        tables.read(names.STAGING), read_catalog(tables), share
    )


def predict_next_breach(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: datetime = FEEDS_END_AT - timedelta(minutes=40)
) -> DataFrame:
    """Train a model to predict whether a sensor within its threshold will breach it on the next reading."""
    tables = TableFolder(spark, data_dir)
    return models.next_breach(
        tables.read(names.READINGS), read_catalog(tables), split_at
    )


def predict_muted_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which conditions a user will mute, to improve on enabling all by default."""
    tables = TableFolder(spark, data_dir)
    preferences = tables.read(names.PREFERENCES)
    followers = tables.read(names.USER_SUBSCRIPTIONS)
    return models.muted_preferences(preferences, followers, read_catalog(tables))


def predict_flight_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict disruption probability from the alerts on a flight and its airports."""
    tables = TableFolder(spark, data_dir)
    flights = tables.read(names.FLIGHTS)
    alerts = tables.read(names.ALERTS)
    return models.flight_disruption(flights, alerts, tables.read(names.CONDITIONS))


def cluster_airport_profiles(
    spark: SparkSession, data_dir: str, *, most_clusters: int = 4
) -> DataFrame:
    """Cluster airports by which conditions tend to fire there, to tune thresholds per cluster."""
    tables = TableFolder(spark, data_dir)
    return models.cluster_airports(
        tables.read(names.STAGING), read_catalog(tables), most_clusters
    )
