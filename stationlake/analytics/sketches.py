"""Approximate aggregations using mergeable sketches, and sampling for previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import finite_or_null, has_station_day
from stationlake.operators.frames import top_n_per_group, null_safe_join
from stationlake.schema import MEASURES, PARTITION_KEYS, TABLE_COLUMNS
from stationlake.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Sketches of 2^14 buckets take at most 8 KiB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_STRATUM_COLUMNS = ("country_code", "year")


def partition_sketches(observations: DataFrame) -> DataFrame:
    """Compute per-partition row counts and HyperLogLog sketches of stations and station-days."""
    return (
        observations.filter(has_station_day())
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("station_id"), _SKETCH_BITS).alias("stations"),
            F.hll_sketch_agg(
                F.xxhash64("station_id", "record_date"), _SKETCH_BITS
            ).alias("days"),
        )
    )


def distinct_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-days per country-year, per country and overall."""
    # A rollup over empty input has no grand total row, so always include a row of empty sketches.
    empty_sketch = F.hll_sketch_agg("id", _SKETCH_BITS)
    placeholder_row = sketches.sparkSession.range(0).agg(
        F.count("*").alias("n_rows"),
        empty_sketch.alias("stations"),
        empty_sketch.alias("days"),
    )
    return (
        sketches.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*_STRATUM_COLUMNS)
        .agg(
            F.expr(
                "array('year', 'country', 'all')[bit_count(grouping_id())] AS level"
            ),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(stations)) AS n_stations"),
            F.expr("hll_sketch_estimate(hll_union_agg(days)) AS n_station_days"),
        )
        .filter("n_rows > 0 OR level = 'all'")
        .selectExpr("level", "* EXCEPT (level)")
    )


def measure_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute approximate percentiles of each measure per country and year.

    Each estimate is an observed value with a relative rank error of at most 1/`accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    measure_stats = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("n_values"),
            F.percentile_approx(finite_or_null(measure), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for measure in MEASURES
    )
    return (
        observations.groupBy(*_STRATUM_COLUMNS)
        .agg(F.array(*measure_stats).alias("measures"))
        .select(*_STRATUM_COLUMNS, F.inline("measures"))
        .select("*", F.posexplode("estimates").alias("at", "estimate"))
        .withColumn("percent", F.get(F.lit(list(percentiles)), "at"))
        .select(*_STRATUM_COLUMNS, "measure", "percent", "n_values", "estimate")
    )


def stratified_sample(
    observations: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `size` rows per country and year, and add a sampling `weight`.

    Sampling is based on row hashes, so it is independent of file layout and shuffles hashes rather
    than full rows. The sampled rows are fetched in a second pass.
    """
    sampled_hashes = materialize(draw_hashes(observations, size, seed))
    sampled_rows = (
        observations.select(_hash_row_content(seed), *TABLE_COLUMNS)
        .join(sampled_hashes, "content", "left_semi")
        .distinct()
    )
    weights = observations.groupBy(*_STRATUM_COLUMNS).agg(
        F.expr(f"count(*) / least(count(*), {size}) AS weight")
    )
    weighted_sample = null_safe_join(
        sampled_rows.join(sampled_hashes, "content"), weights, _STRATUM_COLUMNS, "inner"
    )
    return weighted_sample.select(*TABLE_COLUMNS, "weight")


def draw_hashes(observations: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the `content` hash of each sampled row, once per sampled copy.

    Each row gets an exponentially distributed sort key (`ticket`), and the `size` smallest keys per
    stratum are selected. For a row with n copies, only the smallest `size` of its n keys can be
    selected, so these order statistics are generated as cumulative sums of exponential spacings.
    """

    def build_spacing_sql(copy_index: str) -> str:
        uniform_sql = f"(shiftrightunsigned(xxhash64(content, {copy_index}), 11) + 1) / pow(2, 53)"
        return f"-ln({uniform_sql}) / (copies - {copy_index})"

    def take_smallest_per_stratum(df: DataFrame, sort_key_sql: str) -> DataFrame:
        keyed_rows = df.withColumn("ticket", F.expr(sort_key_sql))
        return top_n_per_group(
            keyed_rows, _STRATUM_COLUMNS, ["ticket", "content"], size
        )

    hash_counts = observations.groupBy(*_STRATUM_COLUMNS, _hash_row_content(seed)).agg(
        F.count("*").alias("copies")
    )
    candidates = take_smallest_per_stratum(
        hash_counts, build_spacing_sql("0")
    ).withColumn(
        "copy", F.expr(f"explode(sequence(0, int(least(copies, {size})) - 1))")
    )
    sort_key_sql = (
        f"aggregate(sequence(0, copy), 0D, (sum, j) -> sum + {build_spacing_sql('j')})"
    )
    return take_smallest_per_stratum(candidates, sort_key_sql).select("content")


def _hash_row_content(seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = (F.isnull(column) for column in TABLE_COLUMNS)
    return F.xxhash64(F.lit(seed), *TABLE_COLUMNS, *null_flags).alias("content")
