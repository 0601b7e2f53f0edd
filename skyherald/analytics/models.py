"""Models trained on the service's own data, using Spark for feature engineering and MLlib for fitting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyherald.analytics.sensors import build_reading_sequences
from skyherald.functions.literals import timestamp_literal, is_in
from skyherald.operators.broadcasts import materialize_and_broadcast_if_small
from skyherald.operators.catalog import collect_distinct_values
from skyherald.operators.reports import usable_reports
from skyherald.operators.scopes import flight_targets, sum_for_target_type
from skyherald.operators.sequences import last_non_null, running_sum
from skyherald.operators.thresholds import flag_readings
from skyherald.schemas import AIRPORT_ROLES, TARGET_KEY, TARGET_TYPES
from skyherald.sources.scratch import materialize, materialize_with_metrics

# Ids are split into this many folds. One fold is held out of training and scored.
_NUM_FOLDS = 5

# Smoothing pseudo-count: a group with this many labels weights them equally with the prior rate.
_PRIOR_WEIGHT = 5

# Clip a reading's distance from the threshold to this multiple of the median distance.
_MAX_THRESHOLD_DISTANCE = 5

_SEED = 7


def fit_and_score_holdout(
    examples: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression where `is_training` is true, and `score` the rows where it is false.

    `features` are SQL expressions. If the training set is missing either class, every score is 0.5.
    """
    feature_cols = [f"feature_{index}" for index in range(len(features))]
    examples, class_counts = materialize_with_metrics(
        examples.selectExpr(
            "*", *(f"double({f}) AS {name}" for f, name in zip(features, feature_cols))
        ),
        "examples",
        positives=f"count_if(is_training AND {label})",
        negatives=f"count_if(is_training AND NOT {label})",
    )
    log_odds = "0D"
    if class_counts["positives"] and class_counts["negatives"]:
        training = examples.filter("is_training").select(
            F.expr(f"double({label}) AS label"),
            array_to_vector(F.array(*feature_cols)).alias("features"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        terms = [
            f"{weight}D * {name}"
            for weight, name in zip(model.coefficients, feature_cols)
        ]
        log_odds = " + ".join([f"{model.intercept}D", *terms])
    holdout = examples.filter("NOT is_training")
    return holdout.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS score")


def next_breach(
    readings: DataFrame, catalog: DataFrame, split_at: datetime
) -> DataFrame:
    """Predict the probability that a key's next reading breaches the threshold.

    Trains on consecutive reading pairs that end before `split_at` and scores non-breaching readings
    from `split_at` onwards. Features are the distance from the threshold, scaled by the condition's
    median distance in the training period, and running statistics for the key.
    """
    split_ts = timestamp_literal(split_at)
    median_distances = (
        flag_readings(readings.filter(f"received_at < {split_ts}"), catalog)
        .groupBy("condition_id")
        .agg(F.expr("percentile_approx(abs(value - threshold), 0.5) AS unit"))
    )
    catalog = materialize_and_broadcast_if_small(
        catalog.join(median_distances, "condition_id", "left")
    )
    distance = f"least(abs(value - threshold) / nvl(nullif(unit, 0), 1), {_MAX_THRESHOLD_DISTANCE})"
    pairs = (
        build_reading_sequences(readings, catalog, "is_on", f"{distance} AS distance")
        .look_back(
            example=last_non_null("struct(seq, received_at, is_on, distance)"),
            seen=running_sum("1"),
            seen_on=running_sum("int(is_on)"),
            headroom=running_sum("IF(is_on, 0, distance)"),
        )
        .result()
        .filter(
            f"NOT example.is_on AND (received_at < {split_ts} OR example.received_at >= {split_ts})"
        )
        .selectExpr(
            "example.seq",
            "condition_id",
            "target_id",
            "is_on AS breached",
            f"received_at < {split_ts} AS is_training",
            "example.distance",
            "headroom / seen AS usual_headroom",
            "seen_on / (seen + 1) AS on_share",
        )
    )
    features = ["distance", "sqrt(distance)", "usual_headroom", "on_share"]
    scored = fit_and_score_holdout(pairs, "breached", features)
    return scored.selectExpr("seq", "condition_id", "target_id", "breached", "score")


def muted_preferences(
    preferences: DataFrame, user_subscriptions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Predict the probability that each held-out preference is muted.

    Features are the condition's mute rate and the smoothed mean residuals (label minus condition rate)
    of related training preferences. Residuals are leave-one-out to avoid target leakage.
    """
    subscribers = user_subscriptions.selectExpr("id AS user_subscription_id", "user_id")
    labelled = preferences.selectExpr(
        "id AS preference_id",
        "user_subscription_id",
        "condition_id",
        "NOT is_on AS muted",
        f"id % {_NUM_FOLDS} != 0 AS is_training",
    )
    mute_rates = (
        labelled.filter("is_training")
        .groupBy("condition_id")
        .agg(F.expr("(count_if(muted) + 1) / (count(*) + 2) AS rate"))
    )
    examples = residuals = materialize(
        labelled.join(
            materialize_and_broadcast_if_small(mute_rates), "condition_id", "left"
        )
        .join(
            catalog.selectExpr("condition_id", "template_id", "target_type"),
            "condition_id",
            "left",
        )
        .join(subscribers, "user_subscription_id", "left")
        .selectExpr("*", "IF(is_training, int(muted) - rate, 0) AS surplus"),
        "preferences",
    )
    features = ["nvl(ln(rate / (1 - rate)), 0)"]
    groupings = {
        "user": ["user_id"],
        "kind": ["user_id", "template_id"],
        "role": ["user_id", "target_type"],
    }
    for name, keys in groupings.items():
        group_stats = residuals.groupBy(*keys).agg(
            F.expr(f"sum(surplus) AS {name}_surplus"),
            F.expr(f"count_if(is_training) AS {name}_rows"),
        )
        examples = examples.join(group_stats, keys, "left")
        leave_one_out_count = f"{name}_rows - int(is_training)"
        features.append(
            f"nvl(({name}_surplus - surplus) / ({leave_one_out_count} + {_PRIOR_WEIGHT}), 0)"
        )
    return fit_and_score_holdout(examples, "muted", features).selectExpr(
        "preference_id", "user_subscription_id", "condition_id", "muted", "score"
    )


def flight_disruption(
    flights: DataFrame, alerts: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Predict the probability of delay or cancellation for each held-out flight that has not arrived.

    Features are the counts of active mild, moderate and severe alerts for each of the flight's targets.
    """
    severity_buckets = {
        "mild": "severity <= 1",
        "moderate": "severity = 2",
        "severe": "severity >= 3",
    }
    per_target = (
        alerts.filter("is_on")
        .join(conditions.selectExpr("id AS condition_id", "severity"), "condition_id")
        .groupBy(*TARGET_KEY)
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {bucket}")
                for bucket, predicate in severity_buckets.items()
            )
        )
    )
    counts = {
        f"{bucket}_{role}": sum_for_target_type(role, bucket)
        for role in TARGET_TYPES
        for bucket in severity_buckets
    }
    examples = (
        flight_targets(
            flights.filter("status != 'arrived'").withColumnRenamed("id", "flight_id")
        )
        .join(per_target, TARGET_KEY, "left")
        .groupBy("flight_id", F.expr("status IN ('delayed', 'cancelled') AS disrupted"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .selectExpr("*", f"flight_id % {_NUM_FOLDS} != 0 AS is_training")
    )
    scored = fit_and_score_holdout(examples, "disrupted", list(counts))
    return scored.selectExpr("flight_id", "disrupted", "score")


def cluster_airports(
    reports: DataFrame, catalog: DataFrame, max_clusters: int
) -> DataFrame:
    """Cluster airports by the share of on-reports for each airport condition.

    Feature vectors have one entry per condition, so their size depends on the catalog, not the feed.
    """
    catalog = catalog.filter(is_in("target_type", AIRPORT_ROLES))
    condition_ids = collect_distinct_values(catalog, "condition_id")
    share_exprs = [
        f"nvl(shares[{condition_id}L], 0D)" for condition_id in condition_ids
    ] or ["0D"]
    profiles, metrics = materialize_with_metrics(
        usable_reports(reports, catalog)
        .selectExpr("seq", "target_id AS airport_id", "condition_id", "is_on")
        .distinct()
        .groupBy("airport_id", "condition_id")
        .agg(
            F.expr("count(*) AS reports"), F.expr("count_if(is_on) / count(*) AS share")
        )
        .groupBy("airport_id")
        .agg(
            F.expr("sum(reports) AS reports"),
            F.expr(
                "map_from_entries(collect_list(struct(condition_id, share))) AS shares"
            ),
        )
        .selectExpr(
            "airport_id", "reports", f"array({', '.join(share_exprs)}) AS profile"
        ),
        "profiles",
        differ="min(xxhash64(profile)) != max(xxhash64(profile))",
    )
    if metrics["differ"]:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=max_clusters, seed=_SEED, predictionCol="cluster_id").fit(
            vectors
        )
        clustered = model.transform(vectors)
    else:
        clustered = profiles.selectExpr("*", "0 AS cluster_id")
    means = ", ".join(f"avg(profile[{index}])" for index in range(len(share_exprs)))
    centroids = clustered.groupBy("cluster_id").agg(F.expr(f"array({means}) AS centre"))
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "airport_id",
        "reports",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )
