"""Comparing Spark results with plain Python values and with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def norm(value):
    """A hashable, order-free comparable form of a result value."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def rows(df) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str, tables: list[str]) -> list:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((norm(tuple(r)) for r in out), key=repr)


def frame(spark, data, schema):
    return spark.createDataFrame(data, schema)


def scan_metrics(df) -> list[dict]:
    """Run ``df`` and return the metrics of each file scan in its executed plan.

    ``DataFrame.inputFiles()`` lists every file of a relation, so partition pruning only
    shows in what the scans report after running: ``numPartitions`` and ``numFiles``.
    """
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    found = []
    for i in range(leaves.size()):
        metrics = leaves.apply(i).metrics()
        if metrics.contains("numFiles"):
            found.append({k: metrics.apply(k).value() for k in ("numFiles", "numPartitions")
                          if metrics.contains(k)})
    return found
