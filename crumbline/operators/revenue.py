"""Money taken, from sales lines and the amounts that arrive apart from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.operators.asof import as_of_join


def priced_lines(sales: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sales lines with their ``quantity`` and ``unit_price``, NULL where no amount arrived.

    An amount that was sent several times counts once. Copies go in the shuffle that the join
    needs anyway, which is spread by line."""
    once = amounts.groupBy("source_file", "line_no").agg(F.any_value(F.struct("quantity", "unit_price")).alias("amount"))
    return sales.join(once, ["source_file", "line_no"], "left").select(sales["*"], "amount.quantity", "amount.unit_price")


def item_revenue(priced: DataFrame) -> DataFrame:
    """Per sale date and item: lines, lines without a full amount, pieces and money, exact."""
    full = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    money = (F.col("quantity").cast("decimal(19,0)") * F.col("unit_price")).cast("decimal(28,2)")
    total = lambda value, kind: F.coalesce(F.sum(F.when(full, value)), F.lit(0)).cast(kind)
    return priced.groupBy("sale_date", "item").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~full).alias("n_unpriced"),
        total(F.col("quantity"), "bigint").alias("units"),
        total(money, "decimal(38,2)").alias("revenue"),
    )


def dollar_rates(quotes: DataFrame) -> DataFrame:
    """``rate_time, rate``: dollars per euro at each load time, the largest of its quotes. Quotes
    without a positive price in both currencies have none."""
    priced = quotes.where("date IS NOT NULL AND usd > 0 AND eur > 0")
    rate = F.col("usd").cast("double") / F.col("eur").cast("double")
    return priced.groupBy(F.col("date").alias("rate_time")).agg(F.max(rate).alias("rate"))


def daily_revenue_usd(item_revenue: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per sale date, the money taken in EUR, and in USD at the last rate known by its end."""
    days = item_revenue.groupBy("sale_date").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue_eur"))
    day_end = F.timestamp_micros(F.unix_micros(F.date_add("sale_date", 1).cast("timestamp")) - 1)
    known = as_of_join(days, dollar_rates(quotes), day_end, F.col("rate_time"), ["rate_time", "rate"])
    return known.withColumn("revenue_usd", F.col("revenue_eur").cast("double") * F.col("rate"))


def price_history(priced: DataFrame) -> DataFrame:
    """Per item, the periods in which its usual price stayed the same; the last one has no end.

    The usual price of a date is the most frequent one, the higher one of two, as discounts lower it.
    Lines are counted before anything is put in order: an item has a row per date from then on."""
    counts = priced.where("unit_price IS NOT NULL").groupBy("item", "sale_date", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("item", "sale_date").agg(F.max(F.struct("n", "unit_price"))["unit_price"].alias("unit_price"))
    dates = Window.partitionBy("item").orderBy("sale_date")
    changed = F.coalesce(F.col("unit_price") != F.lag("unit_price").over(dates), F.lit(False)).cast("int")
    numbered = usual.withColumn("changed", changed).withColumn("period", F.sum("changed").over(dates))
    periods = numbered.groupBy("item", "period").agg(
        F.min("sale_date").alias("valid_from"), F.first("unit_price").alias("unit_price"), F.count(F.lit(1)).alias("n_dates"))
    following = F.lead("valid_from").over(Window.partitionBy("item").orderBy("valid_from"))
    return periods.select("item", "valid_from", F.date_sub(following, 1).alias("valid_to"), "unit_price", "n_dates")
