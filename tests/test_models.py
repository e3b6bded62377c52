"""Model tests: baseline comparisons on holdout data, and synthetic cases with known results."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from skyledger.lake import Lake
from skyledger.models import (
    climate_types,
    fine_particles,
    rain_probability,
    temperature_bias,
)
from skyledger.queries import hourly_sql, learned
from tests.support.compare import assert_same_table, run_sql, collect_sorted
from tests.support.rows import make_df, make_hourly_row, write_extracts

CUTOFF = learned.DEFAULT_CUTOFF


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def build_holdout_forecasts_sql(forecast_col: str, observed_expr: str) -> str:
    return f"""
        SELECT city, date_retrieved, hour_start, {forecast_col}, {observed_expr}
        FROM ({hourly_sql.ISSUED_FORECASTS}) LEFT JOIN ({hourly_sql.LATEST_OBSERVATIONS}) USING (city, hour_start)
        WHERE date_retrieved >= '{CUTOFF}' AND {forecast_col} IS NOT NULL"""


@pytest.fixture(scope="module")
def training_pairs(sample_dir):
    query = f"SELECT * FROM ({hourly_sql.FORECAST_OBSERVATION_PAIRS}) WHERE hour_start < '{CUTOFF}'"
    return run_sql(query, sample_dir).to_pandas()


def test_bias_correction_rmse_is_within_tolerance_of_city_mean_baseline(
    spark, sample_dir, training_pairs
):
    result = learned.forecast_bias_correction(spark, sample_dir).toArrow()
    expected = run_sql(
        build_holdout_forecasts_sql("forecast_temp", "temperature_2m AS observed_temp"),
        sample_dir,
    )
    assert_same_table(result.drop_columns("corrected_temp"), expected)
    assert np.isfinite(result["corrected_temp"].to_numpy()).all()

    training_errors = training_pairs.forecast_temp - training_pairs.observed_temp
    eval_df = result.to_pandas().dropna()
    raw_errors = eval_df.forecast_temp - eval_df.observed_temp
    baseline_errors = raw_errors - eval_df.city.map(
        training_errors.groupby(training_pairs.city).mean()
    ).fillna(training_errors.mean())
    assert rmse(eval_df.corrected_temp - eval_df.observed_temp) <= min(
        1.02 * rmse(baseline_errors), rmse(raw_errors)
    )


def test_rain_probability_outperforms_wet_dry_baseline(
    spark, sample_dir, training_pairs
):
    result = learned.rain_probability_model(spark, sample_dir).toArrow()
    expected = run_sql(
        build_holdout_forecasts_sql(
            "forecast_precipitation", "precipitation > 0 AS was_wet"
        ),
        sample_dir,
    )
    assert_same_table(result.drop_columns("probability"), expected)
    assert result.to_pandas().probability.between(0, 1).all()

    pairs = training_pairs.dropna(
        subset=["forecast_precipitation", "observed_precipitation"]
    )
    rain_rates = (
        (pairs.observed_precipitation > 0)
        .groupby(pairs.forecast_precipitation > 0)
        .mean()
    )
    eval_df = result.to_pandas().dropna()
    labels = eval_df.was_wet.astype(float)
    assert rmse(eval_df.probability - labels) < rmse(
        (eval_df.forecast_precipitation > 0).map(rain_rates) - labels
    )


def test_pm25_imputation_is_no_worse_than_least_squares_baseline(spark, sample_dir):
    hourly_query = f"SELECT * FROM ({hourly_sql.CURRENT_HOURLY_OUTLOOK}) WHERE pm10 + carbon_monoxide IS NOT NULL"
    is_training = f"(hour_start < '{CUTOFF}' AND pm2_5 IS NOT NULL)"
    training_data, inference_data = (
        run_sql(f"{hourly_query} AND {is_training} = {flag}", sample_dir)
        for flag in ("true", "false")
    )
    result = learned.impute_missing_pm25(spark, sample_dir).toArrow()
    assert_same_table(
        result.drop_columns("estimated_pm2_5"),
        inference_data.select(["city", "hour_start", "pm2_5"]),
    )
    assert (result["estimated_pm2_5"].to_numpy() >= 0).all()

    def build_design_matrix(df):
        return np.column_stack([df.pm10, df.carbon_monoxide, np.ones(len(df))])

    training_data = training_data.to_pandas()
    holdout_df = inference_data.to_pandas().dropna(subset="pm2_5")
    coefficients, *_ = np.linalg.lstsq(
        build_design_matrix(training_data), training_data.pm2_5
    )
    eval_df = result.to_pandas().dropna()
    assert (
        rmse(eval_df.estimated_pm2_5 - eval_df.pm2_5)
        <= rmse(build_design_matrix(holdout_df) @ coefficients - holdout_df.pm2_5)
        + 1e-9
    )


@pytest.mark.parametrize("extracts", ["sample_dir", "awkward_dir"])
def test_climate_clusters_have_lower_inertia_than_temperature_bands(
    request, spark, extracts
):
    data_dir = request.getfixturevalue(extracts)
    features_query = f"""
        SELECT city, avg(temperature_2m) AS temp_avg, stddev_pop(temperature_2m) AS temp_std,
               avg(precipitation) AS precipitation_avg, avg(windspeed_10m) AS windspeed_avg
        FROM ({hourly_sql.LATEST_OBSERVATIONS}) WHERE temperature_2m + precipitation + windspeed_10m IS NOT NULL
        GROUP BY city HAVING count(*) >= 72"""
    result = learned.cluster_city_climates(spark, data_dir).toArrow()
    assert_same_table(
        result.drop_columns("cluster_id"), run_sql(features_query, data_dir)
    )

    cities = result.to_pandas().sort_values(["temp_avg", "city"])
    features = cities[list(climate_types.FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            np.square(features - features.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    assert len(cities) >= 30 and set(cities.cluster_id) <= set(range(5))
    assert compute_inertia(cities.cluster_id) < compute_inertia(
        5 * np.arange(len(cities)) // len(cities)
    )
    centroids = features.groupby(cities.cluster_id).mean()
    nearest = (
        np.square(features.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (centroids.index[nearest] == cities.cluster_id).mean() >= 0.95


def test_persisted_climate_model_assigns_new_cities_despite_constant_features(
    spark, lake
):
    schema = "city string, temp_avg double, temp_std double, precipitation_avg double, windspeed_avg double"
    training_rows = [
        (f"c{index}", float(t), 0.1, 0.1, 0.1)
        for index, t in enumerate([-11, -10, -9, -8, 30, 31])
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        climate_types.fit(
            lake, make_df(spark, training_rows, schema), clusters=2, max_steps=0
        )
    climate_types.fit(lake, make_df(spark, training_rows, schema), clusters=2)
    new_cities_df = make_df(
        spark, [("cold", 5.0, 9.0, 9.0, 9.0), ("warm", 15.0, 0.0, 0.0, 0.0)], schema
    )
    assignments_df = climate_types.assign_clusters(
        Lake(spark, lake.root), new_cities_df
    )
    assert collect_sorted(assignments_df, "city", "cluster_id") == [
        ("cold", 0),
        ("warm", 1),
    ]


def test_bias_correction_uses_global_bias_for_unseen_cities_and_zero_without_training_data(
    spark, lake
):
    schema = (
        "city string, date_retrieved string, forecast_temp double, observed_temp double"
    )
    pairs = [("a", day, 12.0, 10.0) for day in "123"] + [
        ("b", "1", 8.0, 10.0),
        ("b", "2", 8.0, None),
    ]
    forecasts = make_df(
        spark,
        [("a", 20.0), ("b", 20.0), ("new", 20.0)],
        "city string, forecast_temp double",
    )
    for training_rows, expected in [(pairs, [18.0, 22.0, 19.0]), ([], [20.0] * 3)]:
        temperature_bias.fit(lake, make_df(spark, training_rows, schema))
        assert [
            row[-1]
            for row in collect_sorted(temperature_bias.correct_bias(lake, forecasts))
        ] == expected


def test_rain_groups_without_training_data_fall_back_to_coarser_groups(spark, lake):
    schema = (
        "lead_days int, forecast_precipitation double, observed_precipitation double"
    )
    rain_probability.fit(
        lake,
        make_df(spark, [(0, 0.1, 2.0)] * 3 + [(0, 0.1, 0.0), (0, 0.0, None)], schema),
    )
    forecasts = make_df(
        spark, [(0, 0.0, None), (1, 1e-300, None), (400, 9000.0, None)], schema
    )
    assert [
        row[-1] for row in collect_sorted(rain_probability.predict(lake, forecasts))
    ] == [0.5, 0.75, 0.75]


def test_pm25_estimates_handle_constant_predictor_and_are_non_negative(spark, lake):
    schema = "pm10 double, carbon_monoxide double, pm2_5 double"
    hourly_df = make_df(spark, [(0.0, 7.0, None), (40.0, 7.0, None)], schema)
    for training_rows, expected in [
        ([(10.0, 100.0, 1.0), (20.0, 100.0, 6.0)], [0, 16]),
        ([], [0, 0]),
    ]:
        fine_particles.fit(lake, make_df(spark, training_rows, schema))
        assert [
            row[-1]
            for row in collect_sorted(fine_particles.estimate_pm2_5(lake, hourly_df))
        ] == pytest.approx(expected)


def test_injected_anomalies_rank_first_and_report_anomalous_feature(spark, tmp_path):
    rng = Random(6)
    anomalies = {
        "windspeed_10m_level": lambda row: {
            "windspeed_10m": row["windspeed_10m"] * 100
        },
        "temperature_2m_variation": lambda row: {"temperature_2m": 15.0},
        "precipitation_missing_share": lambda row: {"precipitation": None},
        "temperature_2m_out_of_range_share": lambda row: {
            "temperature_2m": row["temperature_2m"] + 273
        },
        "invalid_time_share": lambda row: {"time": "n/a"},
    }
    rows = []
    for city in [*anomalies, *(f"normal{index}" for index in range(80))]:
        mean_temp = rng.uniform(5, 25)
        for hour in range(96):
            readings = {
                "temperature_2m": rng.gauss(mean_temp, 4),
                "windspeed_10m": rng.uniform(5, 25),
            }
            row = make_hourly_row(
                hour, city, precipitation=rng.choice([0.0, 0.0, 0.4]), **readings
            )
            rows.append(row | anomalies[city](row) if city in anomalies else row)
    ranked_df = learned.detect_anomalous_snapshots(
        spark, write_extracts(tmp_path, forecast=rows)
    )
    result = collect_sorted(ranked_df, "position", "city", "feature", "needs_review")
    assert [row[0] for row in result] == list(range(1, 86))
    assert {row[1:] for row in result[:5]} == {
        (anomaly, anomaly, True) for anomaly in anomalies
    }
    assert not any(row[3] for row in result[5:])


def test_snapshots_with_duplicate_rows_or_missing_hours_are_flagged_for_review(
    spark, tmp_path
):
    anomalies = {
        "repeated_row_share": [*range(48)] * 2,
        "broken_day_share": range(36),
        "absent_hour_share": [*range(10), *range(30, 48)],
    }
    hours_by_city = anomalies | {
        f"normal{index}": range(24 * (1 + index % 3)) for index in range(60)
    }
    rows = [
        make_hourly_row(hour, city, temperature_2m=15.0)
        for city in hours_by_city
        for hour in hours_by_city[city]
    ]
    rows += [
        row | {"requested_coordinates": [1.0, 1.0]}
        for row in rows
        if row["city"] == "normal0"
    ]
    ranked_df = learned.detect_anomalous_snapshots(
        spark, write_extracts(tmp_path, forecast=rows)
    )
    assert collect_sorted(ranked_df.where("needs_review"), "city", "feature") == [
        (anomaly, anomaly) for anomaly in sorted(anomalies)
    ]
