"""Exact and approximate column statistics, per database."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from landfall.functions.columns import column

# 2**14 registers: a standard error of 0.8% in at most 8 KB, and nearly exact at low cardinality.
_DISTINCT_SKETCH_BITS = 14
# A rank error of about 0.1% of the rows.
_QUANTILE_SKETCH_SIZE = 4000
# Maximum decimal precision that always fits in a bigint.
_BIGINT_DIGITS = 18


def column_profile(df: DataFrame, db_col: str) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and max length for strings.

    A single scan unpivots rows into cells, which are partially aggregated before the shuffle. Each
    cell has one value column per data type, so values are compared exactly, without casting to string.
    A task holds all its distinct cells, so they are kept narrow: columns are identified by index, and
    types that fit in a bigint share a value column.
    """
    fields = [field for field in df.schema if field.name != db_col]
    values = [_cast_bigint_if_lossless(field) for field in fields]
    types = [field.dataType for field in df.select(values).schema]
    value_cols = {
        data_type: f"_value_{index}"
        for index, data_type in enumerate(dict.fromkeys([StringType(), *types]))
    }

    def build_cell(index: int) -> Column:
        cols = (
            (values[index] if t == types[index] else F.lit(None).cast(t)).alias(
                value_cols[t]
            )
            for t in value_cols
        )
        return F.struct(F.lit(index).alias("_column_no"), *cols)

    unpivoted_df = df.select(
        db_col, F.inline(F.array(*map(build_cell, range(len(fields)))))
    )
    column_no = F.col("_column_no")
    string_value = F.col(value_cols[StringType()])
    frequency = F.col("count")
    is_null = reduce(operator.and_, map(F.isnull, value_cols.values()))
    is_string = column_no.isin(
        [index for index, data_type in enumerate(types) if data_type == StringType()]
    )
    return (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .count()
        .groupBy(db_col, column_no)
        .agg(
            F.lit([field.name for field in fields])[column_no].alias("column_name"),
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(
                is_string,
                F.sum(F.when(F.trim(string_value) == "", frequency).otherwise(0)),
            ).alias("blank_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
        .drop("_column_no")
    )


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
    )


def approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Compute approximate quantiles of an integer column.

    Unlike ``percentile_approx``, the KLL sketch preserves all 64 bits, so each result occurs in the input.
    """
    sketch = F.kll_sketch_agg_bigint(value, F.lit(_QUANTILE_SKETCH_SIZE))
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(probabilities)))


def estimate_distinct(df: DataFrame, db_col: str) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts per column. Only sketches are shuffled."""

    def build_metrics(name: str) -> Column:
        count = F.count(column(name))
        estimate = F.hll_sketch_estimate(distinct_sketch(column(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            count.alias("value_count"),
            F.least(estimate, count).alias("distinct_estimate"),
        )

    metrics = F.array(*(build_metrics(name) for name in df.columns if name != db_col))
    return (
        df.groupBy(db_col)
        .agg(metrics.alias("_measures"))
        .select(db_col, F.inline("_measures"))
    )


def size_percentiles(
    df: DataFrame, db_col: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of the per-row byte size of ``columns``."""
    size = sum(
        F.coalesce(F.octet_length(column(name)), F.lit(0)).cast("bigint")
        for name in columns
    )
    return (
        df.groupBy(db_col)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max(size).alias("max_bytes"),
            F.percentile_approx(
                size, [percentile / 100 for percentile in percentiles]
            ).alias("size_bytes"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            db_col,
            "row_count",
            "max_bytes",
            F.inline(F.arrays_zip("percentile", "size_bytes")),
        )
        .select(db_col, "percentile", "row_count", "max_bytes", "size_bytes")
    )


def daily_summaries(
    df: DataFrame, db_col: str, batch_date: Column, key: str
) -> DataFrame:
    """Compute the row count and a distinct-count sketch of ``key`` per database and ``batch_date``."""
    return df.groupBy(db_col, batch_date.alias("batch_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        distinct_sketch(column(key)).alias("sketch"),
    )


def rolling_distinct(summary_df: DataFrame, db_col: str, days: int) -> DataFrame:
    """Estimate distinct keys per date and per trailing window of ``days``, using only ``daily_summaries`` output."""
    is_current_day = F.col("_age") == 0
    return (
        summary_df.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(db_col, F.date_add("batch_date", "_age").alias("batch_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_keys"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("period_keys"),
        )
        .filter(F.col("row_count").isNotNull())
        .withColumn("period_keys", F.greatest("period_keys", "day_keys"))
    )


def _cast_bigint_if_lossless(field: StructField) -> Column:
    """Encode the column as a bigint if its type converts losslessly; otherwise return it unchanged."""
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, (BooleanType, IntegralType)):
        return value.cast("bigint")
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("bigint")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    if isinstance(data_type, DecimalType) and data_type.precision <= _BIGINT_DIGITS:
        return (value * 10**data_type.scale).cast("bigint")
    return value
