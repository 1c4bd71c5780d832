"""Demand forecasts: one small model per item, fitted to the item's own history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A model sees this many weeks before the forecast, so that its input stays small.
WEEKS = 26
# Weeks after which a day's demand counts half, and how far a weekday follows its own past rather
# than the mean of all days. An item gets the pair that forecast its own last weeks best.
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 16.0)
OWN_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)
TEST_WEEKS = 8


def fit_week(weeks: np.ndarray) -> np.ndarray:
    """The seven days after ``weeks`` (a row per week, oldest first, seven days each).

    The forecast of a day mixes the weighted mean of its weekday with that of all days."""

    def predict(past: np.ndarray, half_life: float, own: float) -> np.ndarray:
        weights = 0.5 ** (np.arange(len(past), 0, -1) / half_life)
        weekday = weights @ past / weights.sum()
        return own * weekday + (1 - own) * weekday.mean()

    choices = [(h, o) for h in HALF_LIVES for o in OWN_SHARES]
    tests = range(max(1, len(weeks) - TEST_WEEKS), len(weeks))
    errors = [sum(((predict(weeks[:k], h, o) - weeks[k]) ** 2).sum() for k in tests) for h, o in choices]
    return predict(weeks, *choices[int(np.argmin(errors))])


def forecast_items(history: DataFrame, start: str) -> DataFrame:
    """``item, day, forecast`` for the seven days from ``start`` on, from ``history (item, sale_date,
    n)``: one row per item and day that it sold on. Rows from ``start`` on are ignored.

    A group holds one item's days of the last ``WEEKS`` weeks, however many lines it sold. A week
    before an item's first sale says nothing about it and is left out. Items without a sale in this
    time get zeros.
    """
    ago = F.datediff(F.lit(start).cast("date"), "sale_date") - 1
    recent = history.select("item", F.when(ago < 7 * WEEKS, ago).alias("ago"), "n").where(ago >= 0)
    # Older days only say that the item exists.
    days = recent.groupBy("item", "ago").agg(F.sum("n").cast("double").alias("n"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        sold = group[group["ago"].notna()]
        forecast = np.zeros(7)
        if len(sold):
            demand = np.zeros(7 * WEEKS)
            demand[-1 - sold["ago"].to_numpy(int)] = sold["n"]
            forecast = fit_week(demand.reshape(WEEKS, 7)[WEEKS - 1 - int(sold["ago"].max()) // 7 :])
        return pd.DataFrame({"item": group["item"].iloc[0], "step": range(7), "forecast": forecast})

    fitted = days.groupBy("item").applyInPandas(fit, "item string, step int, forecast double")
    return fitted.select("item", F.date_add(F.lit(start).cast("date"), F.col("step")).alias("day"), "forecast")


def demand_forecast(sales: DataFrame, start: str) -> DataFrame:
    """The forecast of every item with the demand that came true and that of the week before."""
    daily = sales.groupBy("item", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    forecast = forecast_items(daily, start)
    # The days of both weeks are few, a row per item and day at most.
    days = daily.where(F.datediff("sale_date", F.lit(start).cast("date")).between(-7, 6))
    on = lambda shift, name: days.select("item", F.date_add("sale_date", shift).alias("day"), F.col("n").alias(name))
    joined = forecast.join(on(0, "actual"), ["item", "day"], "left").join(on(7, "baseline"), ["item", "day"], "left")
    return joined.select("item", "day", "forecast", F.coalesce("actual", F.lit(0)).alias("actual"), F.coalesce("baseline", F.lit(0)).alias("baseline"))
