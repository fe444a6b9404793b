"""Small MLlib models over station-days: forecasting, imputation and climate zone clustering.

Features use trailing or centred windows per station and are materialized once for both training
and prediction. Forecast features end the day before the target date to prevent data leakage.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.days import (
    station_day_window,
    get_days_with_reading,
    aggregate_station_days,
)
from stationlake.functions.measures import WET_DAY_THRESHOLD
from stationlake.operators.frames import create_local_dataframe
from stationlake.schema import STATION_DAY_KEY
from stationlake.sources.scratch import materialize

# A high this many degrees from the weekly mean is more likely a bad reading than a real change.
_SPIKE_THRESHOLD = 8
_RIDGE_PENALTY = 1e-4
# Minimum number of stations for the within-cluster variance to be meaningful.
_ZONE_EVALUATION_STATIONS = 30

_HIGH_FEATURES = (
    "week_high - previous_high",
    "month_high - previous_high",
    "coalesce(previous_low + month_range - previous_high, 0)",
    f"sign(previous_high - week_high) * greatest(abs(previous_high - week_high) - {_SPIKE_THRESHOLD}, 0)",
)
_RAIN_FEATURES = (
    f"double(previous_rain >= {WET_DAY_THRESHOLD})",
    "log1p(previous_rain)",
    "coalesce(wet_before, 0)",
    "month_wet_share",
    "usual_wet_share",
)
_RANGE_FEATURES = (
    "usual_range",
    "coalesce(month_range, usual_range)",
    "if(adjacent_high - low BETWEEN -5 AND 35, adjacent_high - low, usual_range)",
    f"coalesce(double(rain >= {WET_DAY_THRESHOLD}), 0)",
)
_CLIMATE_FEATURES = ("mean_high", "sd_high", "mean_rain")


def build_high_features(observations: DataFrame) -> DataFrame:
    """Build lagged features for station-days with a high on both that day and the previous day."""
    station_days = aggregate_station_days(observations, "high", "low").filter(
        "high IS NOT NULL"
    )
    return (
        station_days.withColumns(
            {
                "previous_high": F.max("high").over(_trailing_window(1)),
                "previous_low": F.max("low").over(_trailing_window(1)),
                "week_high": F.avg("high").over(_trailing_window(7)),
                "month_high": F.avg("high").over(_trailing_window(30)),
                "month_range": F.expr("avg(high - low)").over(_trailing_window(30)),
            }
        )
        .filter("previous_high IS NOT NULL")
        .select(
            *STATION_DAY_KEY,
            "high",
            "previous_high",
            _build_feature_array(_HIGH_FEATURES),
        )
    )


def train_high_model(features: DataFrame, before_year: int) -> LinearRegressionModel:
    """Train a regression of the day-over-day change in high on years before `before_year`."""
    train_df = features.filter(F.year("record_date") < before_year)
    return _fit_linear(
        train_df.selectExpr("inputs", "high - previous_high AS label"), _HIGH_FEATURES
    )


def forecast_highs(
    features: DataFrame, model: LinearRegressionModel, year: int
) -> DataFrame:
    """Return the actual high and its one-day-ahead forecast for each station-day in `year`."""
    return _apply_model(
        features.filter(F.year("record_date") == year), model
    ).selectExpr(
        *STATION_DAY_KEY,
        "high AS actual_high",
        "previous_high",
        "previous_high + prediction AS predicted_high",
    )


def forecast_next_day_high(
    observations: DataFrame, year: int, model_path: str
) -> DataFrame:
    """Train on earlier years, save the model and forecast all of `year` one day ahead."""
    features = materialize(build_high_features(observations))
    model = train_high_model(features, year)
    model.save(model_path)
    return forecast_highs(features, model, year)


def build_rain_features(observations: DataFrame) -> DataFrame:
    """Build lagged features for station-days with rain values on that day and the previous day."""
    preceding_window = station_day_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        get_days_with_reading(observations, "rain")
        .withColumn("wet", F.expr(f"double(rain >= {WET_DAY_THRESHOLD})"))
        .withColumns(
            {
                "previous_rain": F.max("rain").over(_trailing_window(1)),
                "wet_before": F.max("wet").over(
                    station_day_window().rangeBetween(-2, -2)
                ),
                "month_wet_share": F.avg("wet").over(_trailing_window(30)),
                "usual_wet_share": F.avg("wet").over(preceding_window),
            }
        )
        .filter("previous_rain IS NOT NULL")
        .select(*STATION_DAY_KEY, "wet", _build_feature_array(_RAIN_FEATURES))
    )


def train_rain_model(features: DataFrame, before_year: int) -> LogisticRegressionModel:
    """Train a wet-day classifier on years before `before_year`."""
    train_df = features.filter(F.year("record_date") < before_year).selectExpr(
        "inputs", "wet AS label"
    )
    examples = _add_prior_examples(train_df, _RAIN_FEATURES, labels=(0.0, 1.0))
    return LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(examples)


def score_rain(
    features: DataFrame, model: LogisticRegressionModel, year: int
) -> DataFrame:
    """Return the one-day-ahead wet-day `probability` for each station-day in `year`."""
    return _apply_model(features.filter(F.year("record_date") == year), model).select(
        *STATION_DAY_KEY,
        F.expr("wet = 1 AS is_wet"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def predict_rain_tomorrow(
    observations: DataFrame, year: int, model_path: str
) -> DataFrame:
    """Train on earlier years, save the model and score all of `year` one day ahead."""
    features = materialize(build_rain_features(observations))
    model = train_rain_model(features, year)
    model.save(model_path)
    return score_rain(features, model, year)


def impute_missing_highs(
    observations: DataFrame, held_out_day: int | None = 15
) -> DataFrame:
    """Impute the high for days that have only a low by predicting the daily temperature range.

    Highs on `held_out_day` of each month are masked before features are built, then imputed like
    the missing ones. Their true values are returned as `actual_high` for evaluation.
    """
    is_held_out = F.dayofmonth("record_date").eqNullSafe(held_out_day)
    full_window = station_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    station_days = materialize(
        aggregate_station_days(observations, "high", "low", "rain")
        .withColumns(
            {
                "actual_high": F.when(is_held_out, F.col("high")),
                "high": F.when(~is_held_out, F.col("high")),
            }
        )
        .withColumn("range", F.expr("CASE WHEN high >= low THEN high - low END"))
        .withColumns(
            {
                "usual_range": _leave_one_out_mean("range", full_window),
                "month_range": _leave_one_out_mean(
                    "range", station_day_window().rangeBetween(-15, 15)
                ),
                "adjacent_high": _leave_one_out_mean(
                    "high", station_day_window().rangeBetween(-1, 1)
                ),
            }
        )
        .filter("low IS NOT NULL")
    )
    global_mean_range = station_days.agg(F.avg("range")).collect()[0][0] or 0.0
    features = station_days.fillna(global_mean_range, "usual_range").select(
        "*", _build_feature_array(_RANGE_FEATURES)
    )
    train_df = features.filter("range IS NOT NULL").selectExpr(
        "inputs", "range AS label"
    )
    model = _fit_linear(train_df, _RANGE_FEATURES)
    return _apply_model(features.filter("high IS NULL"), model).selectExpr(
        *STATION_DAY_KEY,
        "low",
        "actual_high",
        "low + greatest(prediction, 0) AS imputed_high",
    )


def climate_zones(
    observations: DataFrame,
    zones: int = 5,
    min_highs: int = 30,
    attempts: int = 5,
    max_variance_left: float = 0.35,
) -> DataFrame:
    """Cluster stations by temperature, variability and rainfall into zones numbered cold to warm.

    k-means can converge to a poor local optimum, so it runs up to `attempts` times, until no
    cluster is empty and at least 75% of the variance is explained. The best model is used.
    Raises ValueError if that model has an empty cluster despite enough distinct stations, or if,
    with 30 or more stations, its within-cluster variance ratio exceeds `max_variance_left`.
    """
    stations = materialize(
        aggregate_station_days(observations, "high", "rain")
        .groupBy("station_id")
        .agg(
            F.avg("high").alias("mean_high"),
            F.stddev_pop("high").alias("sd_high"),
            F.avg("rain").alias("mean_rain"),
            F.count("high").alias("n_highs"),
        )
        .filter((F.col("n_highs") >= min_highs) & F.col("mean_rain").isNotNull())
        .drop("n_highs")
    )
    stats_exprs = (
        f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))"
        for c in _CLIMATE_FEATURES
    )
    n_stations, *feature_stats = stations.selectExpr(
        "count(*)", *stats_exprs
    ).collect()[0]
    if not n_stations:
        return stations.withColumn("zone", F.lit(1))
    standardized = (
        (F.col(column) - mean) / stddev if has_variance else F.lit(0.0)
        for column, (mean, stddev, has_variance) in zip(
            _CLIMATE_FEATURES, feature_stats
        )
    )
    features = stations.withColumn("features", array_to_vector(F.array(*standardized)))

    def evaluate_clustering(model) -> tuple[int, float]:
        n_empty_clusters = zones - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty_clusters, model.summary.trainingCost / (
            n_stations * len(_CLIMATE_FEATURES)
        )

    candidates = []
    for seed in range(attempts):
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=zones, seed=seed, initSteps=2 + seed, maxIter=100, solver="row"
        )
        model = kmeans.fit(features)
        candidates.append((evaluate_clustering(model), seed, model))
        if candidates[-1][0] <= (0, 0.25):
            break
    (n_empty_clusters, unexplained_variance), _, best_model = min(candidates)
    exceeds_variance_limit = (
        n_stations >= _ZONE_EVALUATION_STATIONS
        and unexplained_variance > max_variance_left
    )
    if exceeds_variance_limit or (
        n_empty_clusters
        and stations.select(*_CLIMATE_FEATURES).distinct().count() >= zones
    ):
        raise ValueError(
            f"The best of {attempts} groupings leaves {n_empty_clusters} zones unused and"
            f" {unexplained_variance:.2f} of the variance; allow more attempts, zones or variance"
        )
    assignments = best_model.transform(features)
    cluster_mean_highs = assignments.groupBy("prediction").avg("mean_high").collect()
    sorted_cluster_ids = [
        row.prediction for row in sorted(cluster_mean_highs, key=lambda row: row[1])
    ]
    zone = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")).cast("int")
    return assignments.select(*stations.columns, zone.alias("zone"))


def _trailing_window(days: int):
    return station_day_window().rangeBetween(-days, -1)


def _leave_one_out_mean(column: str, window) -> Column:
    total = F.sum(column).over(window) - F.coalesce(column, F.lit(0.0))
    count = F.count(column).over(window) - F.col(column).isNotNull().cast("int")
    return F.try_divide(total, count)


def _build_feature_array(feature_exprs: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(feature_exprs)}) AS inputs")


def _add_prior_examples(
    examples: DataFrame, feature_exprs: Sequence[str], labels: Sequence[float]
) -> DataFrame:
    """Add one all-zero example per label so that training succeeds with no historical data."""
    prior_rows = [([0.0] * len(feature_exprs), label) for label in labels]
    prior_df = create_local_dataframe(
        examples.sparkSession, prior_rows, "inputs array<double>, label double"
    )
    return examples.union(prior_df).select(
        array_to_vector(F.col("inputs")).alias("features"), "label"
    )


def _fit_linear(
    examples: DataFrame, feature_exprs: Sequence[str]
) -> LinearRegressionModel:
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    return regression.fit(_add_prior_examples(examples, feature_exprs, labels=(0.0,)))


def _apply_model(df: DataFrame, model) -> DataFrame:
    return model.transform(df.withColumn("features", array_to_vector(F.col("inputs"))))
