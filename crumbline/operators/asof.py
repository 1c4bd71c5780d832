"""As-of joins: each row gets the last known values of another table at its own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, at: Column, known: Column, values: list[str], by: tuple[str, ...] = (),
               period: str = "month") -> DataFrame:
    """``left`` with ``values`` of the ``right`` row that has the latest ``known`` time up to ``at``,
    among those with the same ``by``; NULL where there is none. Null keys are equal to each other.

    Both tables are sorted within a ``period`` (a unit of ``date_trunc``), each in a task of its own.
    Times before a period's first quote are answered by the last quote of an earlier period, from a
    table with a row per period. Of right rows with equal times, the one with the largest values
    counts. Left rows with a NULL time get no values, right rows with one are ignored.
    """
    quote = F.struct(known.cast("timestamp").alias("at"), *values)
    quotes = right.where(known.isNotNull()).select(*by, quote.alias("__quote"))
    left = left.withColumn("__left", F.struct(*left.columns)).withColumn("__at", at.cast("timestamp"))
    both = left.select(*by, "__left", "__at").unionByName(quotes.withColumn("__at", F.col("__quote.at")), allowMissingColumns=True)
    both = both.withColumn("__period", F.date_trunc(period, "__at"))

    within = Window.partitionBy(*by, "__period").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("__found", F.max("__quote").over(within)).where("__left IS NOT NULL")

    # A row per key and period: the last quote before it.
    periods = both.groupBy(*by, "__period").agg(F.max("__quote").alias("__last"))
    before = Window.partitionBy(*by).orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select(*by, "__period", F.max("__last").over(before).alias("__before"))
    keys = [*by, "__period"]
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    chosen = F.when(F.col("__at").isNotNull(), F.coalesce("__found", "__before"))
    joined = found.alias("l").join(periods.alias("r"), same, "left").select("__left", chosen.alias("__quote"))
    return joined.select("__left.*", *[F.col(f"__quote.{name}").alias(name) for name in values])
