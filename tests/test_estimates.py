"""Tests for the error bounds and determinism of sketches, fitted models and predictions."""

import bisect
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, when

from ridelake.analytics import prediction
from ridelake.models.passages import PASSAGE_KEYS
from ridelake.operators.balancing import balance_matrices
from ridelake.operators.clustering import kmeans
from ridelake.operators.regression import fit_least_squares
from ridelake.operators.skew import MAX_GROUP_ROWS
from ridelake.plans import crawl, realtime, ridership
from ridelake.plans.dataset import Dataset
from ridelake.plans.sql import build_statement
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    get_sample_dir,
    settings,
    run_named_query,
)


def test_delay_quantiles_are_within_rank_error_bound(spark):
    data_dir = get_sample_dir("sf0.01")
    delays = defaultdict(list)
    for reading in sorted(
        run_named_query("live_readings", data_dir), key=lambda row: row["arrival_delay"]
    ):
        for group in (("line", reading["line_id"]), ("network", "ALL")):
            delays[group].append(reading["arrival_delay"])
    rows = collect_rows(realtime.approx_delay_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*group, len(values)) for group, values in delays.items()],
    )
    for scope, line, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(delays[scope, line], estimate) + 1
            max_rank = bisect.bisect_right(delays[scope, line], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_vehicle_runs_are_close_to_exact_counts(spark, rough_dir):
    _, exact = run_sql(
        """SELECT cluster_id, period, count(*), count(DISTINCT (service_day, trip_id))
        FROM (
            SELECT *, unnest([strftime(timezone('UTC', call_timestamp), '%G-W%V'), 'ALL']) AS period
            FROM realtime_log WHERE service_day IS NOT NULL AND trip_id IS NOT NULL
        ) GROUP BY ALL ORDER BY ALL""",
        rough_dir,
    )
    estimated = sorted(collect_rows(realtime.approx_vehicle_runs(spark, rough_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_matrix_balancing_matches_brute_force(spark, rough_dir):
    sheets = defaultdict(lambda: ({}, {}, {}))
    for cell in run_named_query("directed_cells", rough_dir):
        cells, boardings, alightings = sheets[cell["path"], cell["sheet"]]
        row = cell["from_position"]
        column = cell["to_position"]
        boardings[row], alightings[row] = cell["counted_on"], cell["counted_off"]
        if column > row and cell["passengers"] > 0:
            cells[row, column] = cell["passengers"]
    expected = [
        (*sheet, *cell_index, matrix[0][cell_index], value)
        for sheet, matrix in sheets.items()
        for cell_index, value in brute_force.balance_matrix(*matrix).items()
    ]
    assert_rows_equal(ridership.od_matrix_balancing(spark, rough_dir), expected)


def test_matrix_balancing_above_max_group_rows_matches_brute_force(spark):
    row_targets = {0: 5.0, 1: 0.0, 2: 9.0, 3: 4.0}
    col_targets = {0: 0.0, 1: 7.0, 2: 3.0, 3: 8.0}
    matrices = {
        "large": {
            (row, col): 1.0 + row * col
            for row in row_targets
            for col in col_targets
            if col <= row
        },
        "small": {(0, 1): 2.0, (2, 1): 3.0, (1, 3): 1.0},
    }
    cells_df = spark.createDataFrame(
        [
            (name, row, col, value, row_targets[row], col_targets[col])
            for name, matrix in matrices.items()
            for (row, col), value in matrix.items()
        ],
        "name string, row int, col int, value double, row_target double, col_target double",
    )
    with settings(spark, {MAX_GROUP_ROWS: 5}):
        balanced_df = balance_matrices(cells_df, ["name"], iterations=4)
    expected = [
        (name, *cell_index, value)
        for name, matrix in matrices.items()
        for cell_index, value in brute_force.balance_matrix(
            matrix, row_targets, col_targets, iterations=4
        ).items()
    ]
    assert_rows_equal(balanced_df.select("name", "row", "col", "balanced"), expected)


def test_gravity_model_matches_numpy_least_squares(spark, rough_dir, tmp_path):
    flows = pd.DataFrame(run_named_query("survey_passenger_km", rough_dir)).query(
        "km > 0"
    )
    groupings = (["line", "up_cluster_code"], ["line", "down_cluster_code"], ["line"])
    totals = [flows.groupby(keys).passengers.transform("sum") for keys in groupings]
    design_matrix = np.column_stack([np.ones(len(flows)), *np.log([*totals, flows.km])])
    flows["expected"] = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(flows.passengers))[0]
    )
    flows["ratio"] = flows.passengers / flows.expected
    assert_rows_equal(
        ridership.survey_gravity_model(spark, rough_dir, str(tmp_path)),
        flows.drop(columns=["km", "passenger_km"]).itertuples(index=False),
    )
    assert "log_km" in pd.read_parquet(
        tmp_path / "reports" / "gravity_coefficients.parquet"
    )


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id / 7 AS a", "id / 7 * 3 AS b", "0.1D AS c", "2 + id / 5 AS y"
    )
    model = fit_least_squares(df, ["a", "b", "c"], "y")
    assert df.agg(F.max(F.abs(model.predict() - F.col("y")))).first()[0] < 1e-9
    assert fit_least_squares(df.where("a = 0"), ["a", "c"], "y").intercept == 2


def test_occupancy_clusters_are_converged_near_optimal_and_deterministic(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = crawl.occupancy_profile_groups(spark, data_dir)
    assert_matches_sql(
        result_df.drop("profile_group"), build_statement("occupancy_profiles"), data_dir
    )
    rows = collect_rows(result_df)
    points = np.array([row[2:6] for row in rows])
    cluster_ids = np.array([row[6] for row in rows])

    def compute_squared_distances(labels):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_reference_inertia(labels):
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    random_inits = np.random.default_rng(1).integers(0, 4, (40, len(points)))
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(cluster_ids).argmin(axis=1) == cluster_ids
    ).mean() >= 0.99
    assert compute_squared_distances(cluster_ids)[
        range(len(rows)), cluster_ids
    ].sum() <= 1.02 * min(map(compute_reference_inertia, random_inits))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(crawl.occupancy_profile_groups(spark, data_dir), rows)


@pytest.mark.parametrize(
    ("values", "used"), [([0, 1e-5, 2e-5, 900] * 3, 4), ([1, 1, 2], 2), ([3], 1)]
)
def test_kmeans_uses_as_many_clusters_as_distinct_points_allow(spark, values, used):
    points_df = spark.createDataFrame(
        [(float(value), 1 / 3) for value in values], "x double, y double"
    )
    assert points_df.select(kmeans(points_df, ["x", "y"], 4)).distinct().count() == used


def get_recent_passages(data_dir, min_polls):
    passages = run_named_query("passage_delays", data_dir)
    latest_date = max(row["service_date"] for row in passages)
    return [
        tuple(row[key] for key in PASSAGE_KEYS)
        for row in passages
        if (latest_date - row["service_date"]).days < 7 and row["polls"] >= min_polls
    ]


def test_predicted_delay_outperforms_first_delay_baseline(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = realtime.predict_final_delay(spark, data_dir)
    assert_rows_equal(
        result_df.select(*PASSAGE_KEYS), get_recent_passages(data_dir, min_polls=2)
    )
    predictions = result_df.toPandas().query(
        "abs(first_delay) <= 1800 and abs(delay) <= 1800"
    )
    model_mae = (predictions.predicted_delay - predictions.delay).abs().mean()
    baseline_mae = (predictions.first_delay - predictions.delay).abs().mean()
    assert model_mae < 0.8 * baseline_mae


def test_late_risk_meets_auc_threshold_and_outperforms_constant_baseline(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = realtime.predict_late_risk(spark, data_dir)
    assert_rows_equal(
        result_df.select(*PASSAGE_KEYS), get_recent_passages(data_dir, min_polls=1)
    )
    predictions = result_df.toPandas()
    n_late = predictions.is_late.sum()
    n_on_time = (~predictions.is_late).sum()
    auc = (
        (
            predictions.late_probability.rank()[predictions.is_late].sum()
            - n_late * (n_late + 1) / 2
        )
        / n_late
        / n_on_time
    )
    assert predictions.late_probability.between(0, 1).all()
    assert auc > 0.75
    assert (
        (predictions.late_probability - predictions.is_late) ** 2
    ).mean() < 0.85 * predictions.is_late.var()


@pytest.mark.parametrize(
    ("model", "estimate"),
    [
        (prediction.final_delays, "predicted_delay"),
        (prediction.late_risk, "late_probability"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, rough_dir, model, estimate
):
    passages_df = Dataset(spark, rough_dir).passages
    latest_date = passages_df.agg(F.max("service_date")).first()[0]
    is_held_out = datediff(lit(latest_date), "service_date") < 7
    perturbed_df = passages_df.withColumn(
        "delay", when(is_held_out, 999).otherwise(F.col("delay"))
    )
    original_predictions, perturbed_predictions = (
        sorted(collect_rows(model(df).select(*PASSAGE_KEYS, estimate)))
        for df in (passages_df, perturbed_df.repartition(5))
    )
    assert original_predictions and original_predictions == perturbed_predictions
    untrained_predictions = model(passages_df.where(is_held_out)).toPandas()
    assert (
        len(untrained_predictions) == len(original_predictions)
        and np.isfinite(untrained_predictions[estimate]).all()
    )
