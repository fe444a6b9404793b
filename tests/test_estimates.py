"""Tests for sketches, sampling and models, validated against exact results and held-out data."""

import datetime
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from stationlake.analytics import homogenize, models, sketches, traffic
from stationlake.queries import (
    reports,
    reports_sql,
    science,
    science_sql,
    topic,
    topic_sql,
)
from stationlake.schema import TABLE_COLUMNS
from stationlake.sources.snapshot import Snapshot
from tests.builders import (
    to_multiset,
    messages,
    make_observation,
    observations,
    payload,
)
from tests.compare import assert_same, run_sql


@pytest.fixture(scope="module")
def snapshot(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def baselines(snapshot) -> dict:
    return run_sql(snapshot, science_sql.TRAINING_BASELINES).to_pylist()[0]


def estimates(query, spark, snapshot, estimate_column: str, reference_sql: str):
    """Check all columns except the estimate against the reference SQL and return the result."""
    actual = query(spark, snapshot).toArrow()
    assert_same(actual.drop_columns(estimate_column), run_sql(snapshot, reference_sql))
    return actual.to_pandas()


def test_approx_distinct_stations_is_within_tolerance(spark, snapshot):
    sort_keys = [(key, "ascending") for key in ("level", "country_code", "year")]
    actual = (
        reports.approx_distinct_stations(spark, snapshot).toArrow().sort_by(sort_keys)
    )
    exact = run_sql(snapshot, reports_sql.DISTINCT_STATIONS).sort_by(sort_keys)
    approx_columns = ["n_stations", "n_station_days"]
    assert_same(actual.drop_columns(approx_columns), exact.drop_columns(approx_columns))
    for column in approx_columns:
        assert actual[column].to_pylist() == pytest.approx(
            exact[column].to_pylist(), 0.05, 2
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, snapshot):
    weather_pdf = run_sql(snapshot, "FROM weather_data").to_pandas()
    weather_pdf = weather_pdf.fillna({"country_code": "", "year": 0})
    groups = dict(list(weather_pdf.groupby(["country_code", "year"])))
    quantiles = reports.approx_measure_quantiles(spark, snapshot).collect()
    assert len(quantiles) == len(groups) * 4 * len(sketches.PERCENTILES)
    for row in quantiles:
        values = groups[row.country_code or "", row.year or 0][row.measure].to_numpy()
        values = values[np.isfinite(values)]
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        target_rank = len(values) * row.percent / 100
        tolerance = len(values) / 200 + 1
        assert row.n_values == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_frequent_stations(spark, snapshot):
    exact = dict(
        zip(*run_sql(snapshot, topic_sql.MESSAGES_PER_STATION).to_pydict().values())
    )
    total = sum(exact.values())
    actual = topic.frequent_stations(spark, snapshot).collect()
    assert {row.station_id for row in actual} >= {
        s for s, n in exact.items() if n >= total / 100
    }
    for row in actual:
        assert row.n_total == total and exact[row.station_id] >= total / 200
        assert abs(row.estimated_messages - exact[row.station_id]) <= math.ceil(
            total / 200
        )


def test_frequent_stations_when_cardinality_exceeds_sketch_capacity(spark):
    ids = (
        ["early"] * 300
        + [f"S{i}" for i in range(29_260)]
        + ["late"] * 300
        + ["rare"] * 140
    )
    actual = traffic.frequent_stations(
        messages(spark, [payload(station_id) for station_id in ids])
    ).collect()
    assert {row.station_id: row.estimated_messages for row in actual} == pytest.approx(
        {"early": 300, "late": 300}, abs=150
    )


def test_stratified_sample_is_deterministic_subset_of_table(spark, snapshot):
    source_df = Snapshot(spark, snapshot).observations()
    sample_df = reports.stratified_preview_sample(spark, snapshot)
    assert to_multiset(sample_df) == to_multiset(
        sketches.stratified_sample(source_df.repartition(5))
    )
    assert to_multiset(sample_df, *TABLE_COLUMNS) <= to_multiset(
        source_df, *TABLE_COLUMNS
    )
    stratum_sizes = to_multiset(source_df, "country_code", "year")
    assert to_multiset(sample_df, "country_code", "year", "weight") == {
        (*stratum, n / min(n, 200)): min(n, 200) for stratum, n in stratum_sizes.items()
    }


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    rows = [
        make_observation(f"S{i}" if i >= 400 else "COPY", country=f"C{country}")
        for country in range(20)
        for i in range(1000)
    ]
    sample_counts = to_multiset(
        sketches.stratified_sample(observations(spark, rows)), "station_id"
    )
    assert sample_counts["COPY",] == pytest.approx(
        20 * 200 * 0.4, abs=4 * math.sqrt(20 * 200 * 0.24)
    )


def test_forecast_beats_persistence_baseline(spark, snapshot):
    predictions = estimates(
        science.forecast_next_day_high,
        spark,
        snapshot,
        "predicted_high",
        science_sql.HIGHS_TO_FORECAST,
    )

    def rmse(forecast):
        return np.sqrt(((forecast - predictions.actual_high) ** 2).mean(skipna=False))

    assert rmse(predictions.predicted_high) <= 0.97 * rmse(predictions.previous_high)


def test_saved_model_forecasts_without_future_data_leakage(spark, snapshot, tmp_path):
    source_df = Snapshot(spark, snapshot).observations()
    cutoff_date = F.lit(datetime.date(2020, 3, 1))
    perturbed_df = source_df.withColumn(
        "temperature_max",
        F.when(F.col("record_date") >= cutoff_date, 55.0).otherwise(
            F.col("temperature_max")
        ),
    )
    model_path = str(tmp_path / "model")
    forecast_df = models.forecast_next_day_high(source_df, 2020, model_path)
    perturbed_forecast_df = models.forecast_highs(
        models.build_high_features(perturbed_df),
        LinearRegressionModel.load(model_path),
        2020,
    )
    columns = ("station_id", "record_date", "predicted_high")
    expected = to_multiset(
        forecast_df.filter(F.col("record_date") <= cutoff_date), *columns
    )
    assert expected and expected <= to_multiset(perturbed_forecast_df, *columns)


def test_rain_probabilities_meet_auc_threshold_and_beat_base_rate(
    spark, snapshot, baselines
):
    predictions = estimates(
        science.predict_rain_tomorrow,
        spark,
        snapshot,
        "probability",
        science_sql.RAIN_TO_PREDICT,
    )
    is_wet = predictions.is_wet
    n_wet = predictions.is_wet.sum()
    auc = (
        (predictions.probability.rank()[is_wet].sum() - n_wet * (n_wet + 1) / 2)
        / n_wet
        / (~is_wet).sum()
    )
    assert predictions.probability.between(0, 1).all() and auc >= 0.65
    assert ((predictions.probability - is_wet) ** 2).mean() < (
        (baselines["wet_share"] - is_wet) ** 2
    ).mean()


def test_imputed_highs_beat_mean_range_baseline_on_holdout(spark, snapshot, baselines):
    imputed = estimates(
        science.impute_missing_highs,
        spark,
        snapshot,
        "imputed_high",
        science_sql.HIGHS_TO_IMPUTE,
    )
    assert (
        np.isfinite(imputed.imputed_high).all()
        and (imputed.imputed_high >= imputed.low).all()
    )
    holdout = imputed.dropna(subset="actual_high")
    baseline_mae = (
        (holdout.low + baselines["mean_range"] - holdout.actual_high).abs().mean()
    )
    assert (
        holdout.imputed_high - holdout.actual_high
    ).abs().mean() <= 0.85 * baseline_mae


def test_models_work_without_training_data(spark, tmp_path):
    df = observations(
        spark,
        [
            make_observation(
                date=f"2020-01-{day}", temperature_max=5.0, temperature_min=1.0
            )
            for day in (15, 16)
        ],
    )
    forecast_df = models.forecast_next_day_high(df, 2020, str(tmp_path / "a"))
    assert forecast_df.first().predicted_high == 5
    assert (
        models.predict_rain_tomorrow(df, 2020, str(tmp_path / "b")).first().probability
        == 0.5
    )
    assert models.impute_missing_highs(df).first().imputed_high >= 1
    assert models.climate_zones(df).isEmpty()


def test_climate_zones_have_low_inertia_and_are_ordered_by_temperature(spark, snapshot):
    stations = estimates(
        science.climate_zones, spark, snapshot, "zone", science_sql.STATION_CLIMATES
    )
    features = stations[["mean_high", "sd_high", "mean_rain"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(stations.zone).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.mean_high.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == stations.zone).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), stations.zone - 1].sum()
        <= 0.35 * features.size
    )


def test_climate_zones_raises_on_excess_unexplained_variance(spark):
    rows = [
        make_observation(f"S{n}", temperature_max=n + 1.0, precipitation=n % 7.0)
        for n in range(30)
    ]
    params = {"zones": 2, "min_highs": 1, "attempts": 1, "max_variance_left": 0.1}
    with pytest.raises(ValueError, match="of the variance"):
        models.climate_zones(observations(spark, rows), **params)
    assert (
        models.climate_zones(observations(spark, rows[:1]), **params).first().zone == 1
    )


def test_homogenization_removes_injected_shifts_and_preserves_regional_signal(spark):
    rng = random.Random(3)
    months = [(year, month) for year in range(2015, 2021) for month in range(1, 13)]
    # The whole region warms from month 40 onward. This is a climate signal and must be preserved.
    regional_signal = [
        15 + 8 * math.sin(i * math.pi / 6) + rng.gauss(0, 1.5) + (i >= 40)
        for i in range(72)
    ]
    shifts = {"S0": [(30, 2.0)], "S3": [(20, -3.0), (50, 2.0)]}

    def get_injected_bias(station: str, i: int) -> float:
        return -sum(shift for start, shift in shifts.get(station, []) if i < start)

    rows = [
        make_observation(
            f"S{s}",
            datetime.date(year, month, day),
            latitude=40 + s / 10,
            temperature_max=regional_signal[i]
            + s
            + get_injected_bias(f"S{s}", i)
            + rng.gauss(0, 1),
        )
        for s in range(8)
        for i, (year, month) in enumerate(months)
        for day in range(1, 22)
    ]
    actual = homogenize.homogenize_station_series(observations(spark, rows)).collect()

    assert len(actual) == 8 * 72
    assert {row.station_id for row in actual if row.n_breaks} == set(shifts)
    residual_errors = Counter()
    for row in actual:
        residual_errors[row.station_id] += abs(
            row.adjustment
            + get_injected_bias(row.station_id, months.index((row.year, row.month)))
        )
    assert max(residual_errors.values()) / 72 < 0.25
    assert {(row.n_neighbours, row.examined, row.converged) for row in actual} == {
        (5, True, True)
    }

    # A remote station falls back to its nearest neighbours; one without coordinates is skipped.
    template_rows = [row for row in rows if row["station_id"] == "S0"]
    rows += [{**row, "station_id": "FAR", "latitude": 10.0} for row in template_rows]
    rows += [{**row, "station_id": "LOST", "latitude": 0.0} for row in template_rows]
    unconverged_df = homogenize.homogenize_station_series(
        observations(spark, rows), max_passes=0
    )
    diagnostics = {row.station_id: row[-3:] for row in unconverged_df.collect()}
    assert (diagnostics["FAR"], diagnostics["LOST"]) == (
        (3, True, False),
        (0, False, False),
    )
