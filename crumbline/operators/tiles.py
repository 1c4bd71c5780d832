"""Scores that cut a table into equal parts by size of a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.operators.median import ACCURACY
from crumbline.session import shared_dir


def _cut_values(rows: DataFrame, measures: dict[str, Column], parts: int) -> dict[str, list]:
    """For each measure, the values at the ends of all parts but the last, in order of size.

    Approximate quantiles on both sides of an end say where it lies. Only values between them, a few in
    10,000, are put in order; the others are counted. The driver gets ``parts - 1`` values per measure."""
    named = [F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]
    values = rows.select(F.inline(F.array(*named)))
    # Quantiles are doubles. A cast never changes the order of two values, it can only make them equal.
    rough = F.col("value").cast("double")
    shares = [k / parts + side * 2 / ACCURACY for k in range(1, parts) for side in (-1, 1)]
    around = F.percentile_approx(rough, F.array(*[F.lit(min(max(s, 0.0), 1.0)) for s in shares]), F.lit(ACCURACY))
    bounds = values.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), around.alias("around")).collect()
    found = {name: [None] * (parts - 1) for name in measures}
    ends = [(b["measure"], k, -(-k * b["n"] // parts), *b["around"][2 * k - 2 : 2 * k]) for b in bounds for k in range(1, parts)]
    if not ends:
        return found
    table = rows.sparkSession.createDataFrame(ends, "measure string, k int, rank long, low double, high double")
    placed = values.join(F.broadcast(table), "measure").where(rough <= F.col("high"))
    # All values below the lower bound make one row.
    near = placed.groupBy("measure", "k", "rank", F.when(rough >= F.col("low"), F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    last = F.sum("n").over(Window.partitionBy("measure", "k").orderBy(F.col("value").asc_nulls_first()))
    reached = near.withColumn("last", last).where("last >= rank").groupBy("measure", "k").agg(F.min("value").alias("value"))
    for row in reached.collect():
        found[row["measure"]][row["k"] - 1] = row["value"]
    return found


def add_scores(rows: DataFrame, measures: dict[str, Column], parts: int = 5) -> DataFrame:
    """``rows`` with a score from 1 to ``parts`` for each of ``measures``, a column's name to a number that is never NULL.

    A score is 1 plus the whole part of ``parts`` times the share of rows with a lower value, so equal
    values have equal scores. ``rows`` are computed once and kept in the shared folder."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    measures = {name: value.cast("decimal(38,2)") for name, value in measures.items()}
    cuts = _cut_values(rows, measures, parts)
    above = lambda value, cut: F.coalesce(value > F.lit(cut), F.lit(False)).cast("int")
    return rows.select("*", *[sum((above(value, cut) for cut in cuts[name]), F.lit(1)).alias(name) for name, value in measures.items()])
