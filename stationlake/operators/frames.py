"""General-purpose DataFrame helpers."""

import functools
import operator
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*right_keys.values())


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join of DataFrames that each have one row per key."""
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )
    value_columns = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in value_columns)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group.

    Spark also applies the limit before the shuffle, so no task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as partition keys, without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
