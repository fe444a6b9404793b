"""Tests for the analytics queries, using small synthetic inputs and hand-computed results."""

import datetime
import math
from functools import partial

import pytest

from stationlake.analytics import climate, overview, quality, sketches, stations
from tests.builders import make_observation, observations

NAN, INF = math.nan, math.inf


@pytest.fixture
def check(spark):
    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 6) + 0
        return value.isoformat() if isinstance(value, datetime.date) else value

    def assert_analysis_result(
        analysis, rows: list[dict], expected: list[tuple], columns: str = "*"
    ) -> None:
        result_rows = (
            analysis(observations(spark, rows)).select(*columns.split()).collect()
        )
        actual = [tuple(map(normalize_value, row)) for row in result_rows]
        assert len(actual) == len(expected) and set(actual) == set(expected)

    return assert_analysis_result


def days(
    first: str, column: str, values: list, station: str = "S1", **overrides
) -> list[dict]:
    """Build one observation per value on consecutive days from `first`; None skips that day."""
    start_date = datetime.date.fromisoformat(first)
    return [
        make_observation(
            station, start_date + datetime.timedelta(n), **{column: value}, **overrides
        )
        for n, value in enumerate(values)
        if value is not None
    ]


def highs(first: str, values: list, station: str = "S1", **overrides) -> list[dict]:
    return days(first, "temperature_max", values, station, **overrides)


def rain(first: str, values: list, station: str = "S1", **overrides) -> list[dict]:
    return days(first, "precipitation", values, station, **overrides)


def make_january_observations(
    mean_by_year: dict[int, float], station: str = "S1"
) -> list[dict]:
    months = (
        highs(f"{year}-01-01", [mean] * 20, station)
        for year, mean in mean_by_year.items()
    )
    return [row for month in months for row in month]


def test_rolling_windows_count_calendar_days_and_ytd_total_resets_each_year(check):
    rows = [
        make_observation(date="2015-12-26", temperature_max=10, precipitation=1),
        make_observation(date="2016-01-01", temperature_max=20, precipitation=2),
        make_observation(date="2016-01-01", temperature_max=NAN, precipitation=2),
        make_observation(date="2016-01-02", temperature_max=0, precipitation=4),
    ]
    expected = [
        ("S1", "2015-12-26", 10, 1, 1, 1),
        ("S1", "2016-01-01", 15, 2, 3, 2),
        ("S1", "2016-01-02", 20, 1, 7, 6),
    ]
    check(climate.rolling_station_weather, rows, expected)


def test_climate_indices_at_threshold_values(check):
    rows = [
        make_observation(
            date="2015-12-31", temperature_max=25, temperature_min=-1, precipitation=10
        ),
        make_observation(
            date="2016-01-01", temperature_max=26, temperature_min=14, precipitation=9.5
        ),
        make_observation(
            date="2016-01-05", temperature_max=5, temperature_min=0, precipitation=1
        ),
        make_observation(date="2016-01-06", precipitation=3),
    ]
    expected = [
        ("S1", 2015, 1, 1, 0, 1, 6, 0, 10),
        ("S1", 2016, 3, 0, 1, 0, 0, 2, 10.5),
    ]
    check(climate.annual_climate_indices, rows, expected)


def test_heat_wave_spans_leap_day_and_reports_earliest_peak(check):
    rows = highs("2016-01-01", [10] * 45) + highs(
        "2016-02-28", [30, 35, 35, None, 30, 30]
    )
    expected = [("S1", "2016-02-28", "2016-03-01", 3, 10, 35, "2016-02-29")]
    check(climate.heat_waves, rows, expected)


def test_longest_spells_break_ties_by_earliest_start_and_end_at_gaps(check):
    rows = rain("2015-12-31", [0, 0.9, 1, 0, 0, None, 0, NAN, 5])
    expected = [
        ("dry", 3, 2, "2015-12-31", "2016-01-01"),
        ("wet", 2, 1, "2016-01-02", "2016-01-02"),
    ]
    check(
        climate.longest_spells,
        rows,
        expected,
        "kind n_spells n_days start_date end_date",
    )


def test_record_highs_exclude_ties_and_first_year(check):
    rows = highs("2015-01-01", [5, 8, 8]) + highs("2016-01-30", [8, 9, 50])
    rows += highs("2017-01-01", [61])
    check(climate.record_highs, rows, [("S1", "2016-01-31", 9, 8, "2015-01-02")])


def test_snow_seasons_by_hemisphere(check):
    snow = [2, 1, 0, 1]
    rows = days("2016-06-30", "snow", snow, "N", latitude=1)
    rows += days("2016-06-30", "snow", snow, "S", latitude=-1)
    expected = [
        ("N", 2015, "2016-06-30", "2016-06-30", 1, 2, "2016-06-30"),
        ("N", 2016, "2016-07-01", "2016-07-03", 2, 2, "2016-07-01"),
        ("S", 2016, "2016-06-30", "2016-07-03", 3, 4, "2016-06-30"),
    ]
    check(climate.snow_seasons, rows, expected)


def test_monthly_anomaly_requires_two_years_with_twenty_valid_days(check):
    rows = make_january_observations({2015: 4, 2016: 8}) + highs(
        "2017-01-01", [50] * 19 + [0]
    )
    rows += highs("2015-02-01", [3] * 20)
    expected = [(2015, 1, 6, -2), (2016, 1, 6, 2), (2015, 2, 3, None)]
    check(climate.monthly_anomalies, rows, expected, "year month normal_high anomaly")


def test_warming_trend_is_median_pairwise_slope(check):
    # The pairwise slopes are 1, 1, 1, 4, 5.5 and 10 degrees per year.
    rows = make_january_observations(
        {2015: 1, 2016: 2, 2017: 3, 2018: 13}
    ) + make_january_observations({2015: 1}, "ALONE")
    check(climate.warming_trends, rows, [("S1", 4, 6, 25)])


def test_break_point_is_first_month_of_level_shift(check):
    rows = make_january_observations(
        {year: 10 + 2 * (year >= 2007) for year in range(2000, 2014)}
    )
    rows += make_january_observations(dict.fromkeys(range(2000, 2013), 5), "FLAT")
    expected = [("S1", 14, "2007-01-01", 2, round(2 * math.sqrt(3.5), 6))]
    check(
        climate.temperature_break_points,
        rows,
        [*expected, ("FLAT", 13, "2006-01-01", 0, 0)],
    )


def test_new_warm_station_does_not_bias_country_series(check):
    rows = make_january_observations({2015: 4, 2016: 6}) + make_january_observations(
        {2016: 30}, "WARM"
    )
    analysis = partial(climate.country_temperature_series, iterations=1)
    check(analysis, rows, [("XA", 2015, 1, -1, 1), ("XA", 2016, 1, 0.5, 2)])


def test_station_directory_selects_latest_record_by_date_then_batch(check):
    rows = [
        make_observation(date="2016-01-01", name="OLD", batch_id=9),
        make_observation(date="2016-01-03", name="Z", batch_id=1),
        make_observation(date="2016-01-03", name="", country="XB", batch_id=2),
        make_observation(date=None, name="UNDATED"),
    ]
    expected = [("S1", "", "XB", 0, 0, 0, "2016-01-01", "2016-01-03", 3, 2, 2)]
    check(stations.station_directory, rows, expected)


def test_station_history_creates_new_version_when_name_reverts(check):
    rows = days("2016-01-01", "name", ["A", "A", None, "B", "A"], latitude=1)
    rows.append(make_observation(date="2016-01-03", name="UNLOCATED"))
    expected = [
        (1, "2016-01-01", "2016-01-04", "A", 2),
        (2, "2016-01-04", "2016-01-05", "B", 1),
        (3, "2016-01-05", None, "A", 1),
    ]
    check(
        stations.station_history,
        rows,
        expected,
        "version valid_from valid_to name n_days",
    )


def test_network_changes_include_year_without_stations(check):
    station_years = [("A", 2015), ("A", 2017), ("B", 2015), ("C", 2017), ("C", 2018)]
    rows = [
        make_observation(station, f"{year}-06-01") for station, year in station_years
    ]
    expected = [
        ("XA", 2015, 2, 0, 2, 0, 0),
        ("XA", 2016, 0, 0, 0, 0, 2),
        ("XA", 2017, 2, 0, 1, 1, 0),
        ("XA", 2018, 1, 1, 0, 0, 1),
    ]
    check(stations.station_network_changes, rows * 2, expected)


def test_completeness_splits_gaps_at_year_boundaries(check):
    rows = [
        make_observation(date=date)
        for date in ("2015-12-29", "2017-01-03", "2017-01-04") * 2
    ]
    expected = [
        ("S1", 2015, 3, 1, 1, 2),
        ("S1", 2016, 366, 0, 1, 366),
        ("S1", 2017, 4, 2, 1, 2),
    ]
    check(stations.station_completeness, rows, expected)


def test_conflicts_distinguish_duplicates_from_revisions(check):
    rows = [make_observation("RESENT", temperature_max=NAN, batch_id=n) for n in (1, 2)]
    rows += highs("2016-01-02", [1], "FIXED") + highs(
        "2016-01-02", [4], "FIXED", country=None
    )
    rows += [make_observation("ONCE"), make_observation(None), make_observation(None)]
    expected = [
        ("RESENT", "2016-01-02", 2, 1, 2, 1, None, 0),
        ("FIXED", "2016-01-02", 2, 2, 1, 2, 3, 0),
    ]
    check(quality.conflicting_observations, rows, expected)


def test_quality_flags_allow_boundary_values_and_zeros(check):
    rows = [
        make_observation(
            "FINE", temperature_max=60, temperature_min=-90, snow=2000, longitude=-180
        ),
        make_observation("ZERO", temperature_max=0, temperature_min=5),
        make_observation("SWAPPED", temperature_max=1, temperature_min=2),
        make_observation(
            "MANY", temperature_max=60.5, precipitation=-1, snow=INF, latitude=NAN
        ),
        make_observation(None),
    ]
    failed_checks = ["temperature_range", "amount_range", "not_finite", "bad_position"]
    expected = [
        ("SWAPPED", "min_above_max"),
        (None, "no_key"),
        *(("MANY", flag) for flag in failed_checks),
    ]
    check(quality.quality_flags, rows, expected, "station_id failed_check")


def test_stuck_sensor_run_requires_five_days_and_ignores_zeros(check):
    rows = highs("2015-12-29", [7] * 5 + [None] + [7] * 4 + [0] * 6)
    check(
        quality.stuck_sensor_runs, rows * 2, [("S1", "2015-12-29", "2016-01-02", 5, 7)]
    )


def test_interpolates_only_short_gaps(check):
    rows = highs("2016-02-28", [1, None, 0, 7] + [None] * 8 + [9])
    expected = [("2016-02-29", 3), ("2016-03-01", 5)]
    check(quality.interpolate_short_gaps, rows, expected, "record_date filled_high")


def test_row_is_late_when_more_than_31_days_behind(check):
    batches = {1: ["2016-03-03"], 5: ["2016-02-01", "2016-01-31", "2016-03-01", None]}
    rows = [
        make_observation(date=date, batch_id=n)
        for n, dates in batches.items()
        for date in dates
    ]
    expected = [(1, 1, 1, 1, None, 0, 0), (5, 4, 4, 3, "2016-03-03", 1, 1)]
    check(quality.late_rows_per_batch, rows, expected)


def test_summary_includes_zeros_and_duplicates_but_excludes_infinities(check):
    rows = [
        make_observation(temperature_max=-3, temperature_min=-INF, precipitation=1.5)
    ] * 2
    rows += [
        make_observation(None, temperature_max=NAN, precipitation=INF),
        make_observation(date=None),
    ]
    expected = [("XA", 2016, 1, 3, 1, -3, 0, 3), ("XA", None, None, 1, 1, 0, 0, 0)]
    check(overview.monthly_country_summary, rows, expected)


def test_lookup_averages_rows_and_monthly_series_averages_days(check):
    rows = highs("2016-01-01", [2, 8, 0], precipitation=1)
    rows += highs("2016-01-01", [5], precipitation=0.5)
    unmatched_rows = [
        make_observation(country="xa"),
        make_observation(date="2017-01-01"),
        make_observation("s1"),
    ]
    lookup = partial(
        overview.lookup_station_year, country_code="XA", year=2016, station_id="S1"
    )
    check(lookup, rows + unmatched_rows, [(1, 4, 3, 5, None, 1)])
    check(
        overview.station_monthly_series, rows, [("S1", 2016, 1, 3, 2, 6.5, None, 3, 3)]
    )


def test_wettest_stations_break_ties_by_id(check):
    rows = rain("2016-01-01", [0.1, 0.2], "B") + rain("2016-01-01", [0.3, 2000.5], "A")
    rows += rain("2016-01-01", [0.24], "C")
    top_two = partial(overview.wettest_stations, top=2)
    check(top_two, rows, [("XA", 1, "A", 3, 1), ("XA", 2, "B", 3, 2)])


def test_rollup_distinguishes_null_keys_from_subtotals(check):
    rows = [
        make_observation(date=None, country=None, temperature_max=4, precipitation=2)
    ] * 2
    levels = ("month", "year", "country", "all")
    expected = [(level, None, None, None, 2, 1, 4, 2) for level in levels]
    check(overview.country_period_rollup, rows, expected)


def test_returns_grand_totals_for_empty_input(check):
    def estimate_distinct_stations(df):
        return sketches.distinct_stations(sketches.partition_sketches(df))

    check(
        overview.country_period_rollup,
        [],
        [("all", None, None, None, 0, 0, None, None)],
    )
    check(
        estimate_distinct_stations,
        [make_observation(None)],
        [("all", None, None, 0, 0, 0)],
    )


def test_year_over_year_precipitation_change_requires_consecutive_years(check):
    rows = (
        rain("2015-01-30", [1, 2, 6])
        + rain("2016-02-29", [4])
        + rain("2018-01-01", [0])
    )
    expected = [
        (2015, 1.5, 6, 3, None),
        (2016, None, 4, 4, 1),
        (2018, 0, None, 0, None),
    ]
    columns = "year m01 m02 year_mean change_from_previous_year"
    check(overview.precipitation_month_pivot, rows, expected, columns)


def test_percentiles_are_not_interpolated(check):
    rows = highs("2016-01-01", [-1.5, 2, 2, 9, 0, NAN])
    check(overview.temperature_percentiles, rows, [("XA", 1, 4, -1.5, -1.5, 2, 2, 9)])
