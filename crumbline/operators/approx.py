"""Approximate aggregates: distinct counts, heavy hitters and quantiles in one pass.

All of them use Spark's own sketches, which are filled by every task and merged after the
shuffle, so that a hot key costs one sketch per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(value: Column | str, lg_k: int = 14) -> Column:
    """Aggregate: about how many distinct values there are, nulls left out.

    The sketch has 2**lg_k registers: the standard error is about 0.8 % with 14 and 0.4 % with 16,
    and small groups are nearly exact. Values go in as hashes, as the sketch skips empty texts."""
    value = F.col(value) if isinstance(value, str) else value
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(lg_k))).cast("double")


def approx_distinct_by(df: DataFrame, key: str, value: Column | str, name: str) -> DataFrame:
    return df.groupBy(key).agg(distinct_estimate(value).alias(name))


def heavy_hitters(df: DataFrame, column: str, phi: float, epsilon: float) -> DataFrame:
    """Values making up at least ``phi`` of rows, with their share estimated to within
    ``epsilon``, from one scan.

    The sketch overcounts a value by at most 3.5 / size of all rows and never undercounts it. So
    every value of share >= phi is reported and none of share < phi - epsilon."""
    tracked = math.ceil(0.75 * 3.5 / epsilon)  # the sketch fills three quarters of its size
    most = math.ceil(1 / (phi - epsilon))
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    share = F.col("count") / F.col("n")
    return found.select("n", F.inline("top")).select(F.col("item").alias(column), share.alias("share_est")).where(F.col("share_est") >= phi)


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], rank_error: float) -> DataFrame:
    """One row per probability p with a data value whose rank is within
    ``rank_error * n`` of ``p * n``; no rows when the column has no values."""
    accuracy = max(1, math.ceil(1 / rank_error)) * 10
    q = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, probabilities, accuracy).alias("qs"), F.count(F.lit(1)).alias("n")
    )
    return q.where(F.col("n") > 0).select(
        F.posexplode("qs").alias("i", "q")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("q").alias(f"{column}_q"),
    )
