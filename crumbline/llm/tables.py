"""Tables that an operator writes between its steps, and order cuts over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.session import run_dir

# White space between words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE}]+"

# Groups that one step of budget_cut looks at.
BINS = 4096


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared folder and read it back: later steps start from the files,
    and a lost executor costs no earlier step."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def budget_cut(df: DataFrame, key: Column, weight: Column, budget: float) -> float | None:
    """The largest ``key`` up to which the weights of all rows, in ascending key order, sum to at
    most ``budget``; None if even the lowest key exceeds it. Rows of one key stay together.

    Each step sums the weights of BINS key ranges and looks closer at the range that crosses the
    budget, so that the driver sees a few thousand sums, whatever the number of rows.
    """
    rows = df.select(key.cast("double").alias("key"), weight.cast("double").alias("weight")).where("key is not null")
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    best, spent = None, 0.0
    while low is not None:
        step = (high - low) / BINS
        cell = F.least(F.floor((F.col("key") - low) / step), F.lit(BINS - 1)) if step > 0 else F.lit(0)
        found = (
            rows.where(F.col("key").between(low, high))
            .groupBy(cell.alias("cell"))
            .agg(F.sum("weight").alias("weight"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy("low")
            .collect()
        )
        low = None
        for part in found:
            if spent + part["weight"] <= budget:
                spent, best = spent + part["weight"], part["high"]
            else:
                if part["low"] < part["high"]:
                    low, high = part["low"], part["high"]
                break
    return best
