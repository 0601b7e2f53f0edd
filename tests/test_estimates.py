"""Test that sketches stay within their error bounds and models beat chance on the holdout set."""

import math

import numpy as np
import pandas as pd
import pytest

from skyherald.analytics import sketches
from skyherald.plans import estimates, insights
from skyherald.plans.specs import load_spec_sql
from skyherald.sources.tables import literal_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import at, query, collect_dicts, collect_sorted_tuples, write_tables


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_dir


def query_spec_as_pandas(data_dir, spec_name):
    return query(data_dir, load_spec_sql(spec_name)).to_pandas()


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_close_quantile(estimate, values, quantile):
    sorted_values = sorted(values)
    lower_rank = max(1, math.floor((quantile - 0.005) * len(sorted_values)))
    upper_rank = min(
        len(sorted_values), math.ceil((quantile + 0.005) * len(sorted_values))
    )
    return sorted_values[lower_rank - 1] <= estimate <= sorted_values[upper_rank - 1]


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_distinct_target_estimates_are_within_tolerance(spark, data_dir):
    valid_reports = query_spec_as_pandas(data_dir, "usable_reports")
    rows = collect_dicts(estimates.approx_targets_seen(spark, data_dir))
    assert len(rows) == valid_reports.groupby(["target_type", "batch_ts"]).ngroups
    for row in rows:
        cumulative = valid_reports[
            (valid_reports.target_type == row["target_type"])
            & (valid_reports.batch_ts <= row["batch_ts"])
        ]
        batch = cumulative[cumulative.batch_ts == row["batch_ts"]]
        assert row["reports"] == len(batch)
        assert is_close_count(row["targets_in_batch"], batch.target_id.nunique())
        assert is_close_count(row["targets_so_far"], cumulative.target_id.nunique())


def test_high_cardinality_sketches_ignore_order_and_duplicates(spark):
    catalog = literal_table(
        spark, [(1, "flight")], "condition_id bigint, target_type string"
    )
    reports = spark.range(300_000).selectExpr(
        "1L AS condition_id",
        "id % 200000 AS target_id",
        "'' AS payload",
        f"timestamp_seconds({at().timestamp()} + 60 * (id DIV 100000)) AS batch_ts",
    )
    baseline = sketches.build_target_sketches(reports.coalesce(1), catalog)
    shuffled = sketches.build_target_sketches(
        reports.union(reports).repartition(7), catalog
    )

    columns = ["batch_ts", "targets_in_batch", "targets_so_far"]
    assert collect_sorted_tuples(
        sketches.estimate_targets_by_batch(baseline), *columns
    ) == collect_sorted_tuples(sketches.estimate_targets_by_batch(shuffled), *columns)
    [(_, range_estimate)] = collect_sorted_tuples(
        sketches.estimate_targets_between(baseline, at(1), at(2))
    )
    assert is_close_count(range_estimate, 200_000)


def test_condition_audience_estimates_are_within_tolerance(spark, data_dir):
    deliveries = query_spec_as_pandas(data_dir, "reached_alerts").query(
        "is_on and is_listening"
    )
    rows = collect_dicts(estimates.approx_condition_audience(spark, data_dir))
    assert len(rows) == deliveries.condition_id.nunique()
    for row in rows:
        exact = deliveries[deliveries.condition_id == row["condition_id"]]
        assert row["deliveries"] == len(exact)
        assert is_close_count(row["users_reached"], exact.user_id.nunique())
        assert is_close_count(row["alerts_heard"], exact.alert_id.nunique())


def test_ingest_lag_percentiles_are_within_tolerance(spark, data_dir):
    lag_expr = "(epoch_us(batch_ts) - epoch_us(received_at)) / 1e6"
    exact = query(
        data_dir,
        f"SELECT batch_ts, list({lag_expr}) AS lags FROM alerts_staging GROUP BY ALL",
    )
    lags_by_batch = {row["batch_ts"]: row["lags"] for row in exact.to_pylist()}
    rows = collect_dicts(estimates.approx_ingest_lag(spark, data_dir))
    assert len(rows) == len(lags_by_batch)
    for row in rows:
        values = lags_by_batch[row["batch_ts"]]
        assert (row["reports"], row["max_lag"]) == (len(values), max(values))
        for percentile in (50, 95, 99):
            assert is_close_quantile(
                row[f"p{percentile}_lag"], values, percentile / 100
            )


def test_calibrated_thresholds_match_tail_quantiles(spark, data_dir):
    readings = query_spec_as_pandas(data_dir, "evaluate_thresholds")
    fires_below = (
        query_spec_as_pandas(data_dir, "rule_catalog")
        .set_index("condition_id")
        .fires_below
    )
    rows = collect_dicts(estimates.approx_threshold_calibration(spark, data_dir))
    assert len(rows) == readings.condition_id.nunique()
    for row in rows:
        condition_readings = readings[readings.condition_id == row["condition_id"]]
        assert (row["reading_count"], row["on_share"]) == (
            len(condition_readings),
            pytest.approx(condition_readings.is_on.mean()),
        )
        quantile = 0.05 if fires_below[row["condition_id"]] else 0.95
        assert is_close_quantile(
            row["suggested_threshold"], condition_readings.value, quantile
        )


def test_noisy_target_estimates_are_within_tolerance(spark, data_dir):
    exact = (
        query_spec_as_pandas(data_dir, "usable_reports")
        .groupby(["target_type", "target_id"])
        .size()
    )
    rows = collect_dicts(estimates.approx_noisy_targets(spark, data_dir))
    estimated_counts = {
        (row["target_type"], row["target_id"]): row["estimated_reports"] for row in rows
    }
    total = exact.sum()
    assert {row["total_reports"] for row in rows} == {total}
    assert set(exact[exact >= 0.001 * total].index) <= set(estimated_counts)
    for target, estimate in estimated_counts.items():
        assert exact[target] >= 0.0005 * total >= abs(estimate - exact[target])


def test_finds_frequent_targets_when_cardinality_exceeds_sketch_capacity(spark):
    catalog = literal_table(
        spark, [(1, "flight")], "condition_id bigint, target_type string"
    )
    reports = spark.range(0, 1_000_000, numPartitions=5).selectExpr(
        "1L AS condition_id",
        "CASE WHEN id % 1000 < 20 THEN -1 - id % 1000 WHEN id % 2500 = 21 THEN -99 ELSE id END"
        " AS target_id",
        "'' AS payload",
    )
    estimated_counts = dict(
        collect_sorted_tuples(
            sketches.find_frequent_targets(reports, catalog, 0.001),
            "target_id",
            "estimated_reports",
        )
    )
    assert set(estimated_counts) == set(range(-20, 0))
    assert all(abs(estimate - 1000) <= 500 for estimate in estimated_counts.values())


def test_hub_scores_match_exact_page_rank(spark, data_dir):
    routes = query_spec_as_pandas(data_dir, "load_routes_file")
    airports = pd.Index(
        sorted({*routes.source_airport_id, *routes.destination_airport_id})
    )
    size = len(airports)
    adjacency = np.zeros((size, size))
    edge_indices = (
        airports.get_indexer(routes[column])
        for column in ("destination_airport_id", "source_airport_id")
    )
    np.add.at(adjacency, tuple(edge_indices), 1)
    weights = np.where(adjacency.sum(axis=0) == 0, 1, adjacency)
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15 / size)
    )

    ids, in_degrees, scores = zip(
        *collect_sorted_tuples(insights.rank_airport_hubs(spark, data_dir))
    )

    assert (list(ids), list(in_degrees)) == (
        list(airports),
        list(adjacency.sum(axis=1)),
    )
    assert scores == pytest.approx(exact, rel=0.01)
    assert sum(scores) == pytest.approx(1)


@pytest.mark.parametrize(
    ("plan", "label", "least_area"),
    [
        (estimates.predict_next_breach, "breached", 0.8),
        (estimates.predict_muted_preferences, "muted", 0.71),
        (estimates.predict_flight_disruption, "disrupted", 0.66),
    ],
)
def test_holdout_auc_meets_minimum(spark, data_root, plan, label, least_area):
    for scale in ("sf0.01", "sf0.1"):
        scored = plan(spark, f"{data_root}/{scale}").toArrow().to_pandas()
        if len(scored) >= 1000:
            assert area_under_curve(scored[label], scored.score) >= least_area


HOLDOUT_QUERIES = {
    estimates.predict_next_breach: f"""
        SELECT seq, condition_id, target_id,
               lead(is_on) OVER (PARTITION BY condition_id, target_id ORDER BY received_at, seq) AS label
        FROM ({load_spec_sql("evaluate_thresholds")})
        QUALIFY NOT is_on AND label IS NOT NULL AND received_at >= '2026-02-03 13:20:00+00'""",
    estimates.predict_muted_preferences: """
        SELECT id, user_subscription_id, condition_id, NOT is_on
        FROM user_subscription_conditions WHERE id % 5 = 0""",
    estimates.predict_flight_disruption: """
        SELECT id, status IN ('delayed', 'cancelled')
        FROM flights WHERE status != 'arrived' AND id % 5 = 0""",
}


@pytest.mark.parametrize("plan", HOLDOUT_QUERIES)
def test_every_holdout_row_gets_a_probability(spark, awkward_dir, plan):
    scored = collect_sorted_tuples(plan(spark, awkward_dir))
    expected = sorted(
        tuple(row.values())
        for row in query(awkward_dir, HOLDOUT_QUERIES[plan]).to_pylist()
    )
    assert [row[:-1] for row in scored] == expected
    assert all(0 <= row[-1] <= 1 for row in scored)


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=0)
    tables["user_subscription_conditions"] = [
        (
            preference_id,
            user_subscription_id,
            condition_id,
            is_on != (preference_id % 5 == 0),
            timestamp,
        )
        for preference_id, user_subscription_id, condition_id, is_on, timestamp in tables[
            "user_subscription_conditions"
        ]
    ]
    tables["flights"] = [
        (*row[:-1], "delayed" if row[0] % 5 == 0 and row[-1] != "arrived" else row[-1])
        for row in tables["flights"]
    ]
    relabelled_dir = write_tables(tmp_path, tables)
    for plan in (
        estimates.predict_muted_preferences,
        estimates.predict_flight_disruption,
    ):
        before, after = (
            [row[-1] for row in collect_sorted_tuples(plan(spark, input_dir))]
            for input_dir in (awkward_dir, relabelled_dir)
        )
        assert after == pytest.approx(before, abs=1e-6)


def test_future_readings_do_not_leak_into_breach_scores(spark, sample_dir, tmp_path):
    future_predicate = "received_at >= TIMESTAMP '2026-02-03 13:40:00Z'"
    readings = spark.read.parquet(f"{sample_dir}/readings.parquet")
    altered = readings.selectExpr(
        "* EXCEPT (value)", f"IF({future_predicate}, value + 1000, value) AS value"
    )
    altered.write.parquet(str(tmp_path / "readings.parquet"))
    for name in ("conditions.parquet", "condition_templates.parquet"):
        (tmp_path / name).symlink_to(f"{sample_dir}/{name}")
    past_readings = readings.where(f"NOT {future_predicate}")
    before, after = (
        dict(
            collect_sorted_tuples(
                estimates.predict_next_breach(spark, input_dir).join(
                    past_readings, "seq", "left_semi"
                ),
                "seq",
                "score",
            )
        )
        for input_dir in (sample_dir, str(tmp_path))
    )
    assert before and after == pytest.approx(before, abs=1e-6)


def test_single_class_training_set_scores_one_half(spark, tmp_path):
    preferences = [(n, n, 1, n % 5 != 0, None) for n in range(1, 11)]
    data_dir = write_tables(tmp_path, {"user_subscription_conditions": preferences})
    scored = estimates.predict_muted_preferences(spark, data_dir)
    assert collect_sorted_tuples(scored, "preference_id", "muted", "score") == [
        (5, True, 0.5),
        (10, True, 0.5),
    ]


def test_airport_clusters_report_centroid_distances_and_reduce_variance(
    spark, data_dir
):
    valid_reports = query_spec_as_pandas(data_dir, "usable_reports").drop_duplicates(
        "seq"
    )
    valid_reports = valid_reports[
        valid_reports.target_type.isin(["source_airport", "destination_airport"])
    ]
    profiles = (
        valid_reports.groupby(["target_id", "condition_id"])
        .is_on.mean()
        .unstack(fill_value=0.0)
    )

    result = estimates.cluster_airport_profiles(spark, data_dir).toArrow().to_pandas()

    result = result.set_index("airport_id").sort_index()
    assert (
        result.reports.to_dict() == valid_reports.groupby("target_id").size().to_dict()
    )
    assert set(result.cluster_id) <= {0, 1, 2, 3}
    centroid_offsets = profiles - profiles.groupby(result.cluster_id).transform("mean")
    assert list(result.distance) == pytest.approx(
        list(np.linalg.norm(centroid_offsets, axis=1)), abs=1e-9
    )
    assert (result.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
