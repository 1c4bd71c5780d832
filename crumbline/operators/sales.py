"""Per-item and per-day reports over typed sales rows.

Counts and extremes use one ``groupBy`` with map-side partial aggregation, so a hot item
(one item on a large share of lines) costs one partial row per task, not a hot task.
Reports whose result *is* a list (receipt lists, day lists) must bring the whole list
of a key together; they are kept separate from the count reports so that no count is
ever derived from a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.sales import sale_hour, sale_moment


def _pair(item: Column | str = "item", txn: Column | str = "txn_id") -> Column:
    return F.struct(F.col(item).alias("item") if isinstance(item, str) else item,
                    F.col(txn).alias("txn_id") if isinstance(txn, str) else txn)


def item_summary(sales: DataFrame) -> DataFrame:
    """Per item: lines, highest and lowest receipt number (one aggregate, one shuffle)."""
    return sales.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("txn_id").alias("max_txn"),
        F.min("txn_id").alias("min_txn"),
    )


def item_line_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("item").agg(F.count(F.lit(1)).alias("n_lines"))


def item_max_txn(sales: DataFrame) -> DataFrame:
    return sales.groupBy("item").agg(F.max("txn_id").alias("max_txn"))


def item_min_txn(sales: DataFrame) -> DataFrame:
    return sales.groupBy("item").agg(F.min("txn_id").alias("min_txn"))


def item_txn_lists(sales: DataFrame) -> DataFrame:
    """Per item, every receipt number of its lines, duplicates kept, ascending."""
    return sales.groupBy("item").agg(F.sort_array(F.collect_list("txn_id")).alias("txns"))


def item_txn_pairs(sales: DataFrame) -> DataFrame:
    return sales.select("item", "txn_id")


def day_item_txn_pairs(sales: DataFrame) -> DataFrame:
    return sales.select("sale_date", _pair().alias("pair"))


def sales_on_day(sales: DataFrame, day: str) -> DataFrame:
    """Flat rows of one sale date; on a table partitioned by sale_date only that folder is read."""
    return sales.where(F.col("sale_date") == F.to_date(F.lit(day))).select(
        "source_file", "line_no", "sale_time", "txn_id", "item"
    )


def daily_item_lists(sales: DataFrame) -> DataFrame:
    """Per sale date, the item of every line (duplicates kept), sorted by code point.

    Lines are first counted per (date, item) with map-side combining, so the shuffle into
    the per-date lists carries one row per distinct item of a day, not one per line; each
    item is then repeated by its count inside the final list."""
    runs = sales.groupBy("sale_date", "item").agg(F.count(F.lit(1)).cast("int").alias("n"))
    per_day = runs.groupBy("sale_date").agg(F.sort_array(F.collect_list(F.struct("item", "n"))).alias("runs"))
    return per_day.select("sale_date", F.flatten(F.transform("runs", lambda r: F.array_repeat(r["item"], r["n"])))
                          .alias("items"))


def daily_pairs(sales: DataFrame) -> DataFrame:
    """Per sale date, the (item, txn_id) pair of every line, sorted by item then txn_id."""
    return sales.groupBy("sale_date").agg(F.sort_array(F.collect_list(_pair())).alias("pairs"))


def day_extract(sales: DataFrame, day: str) -> DataFrame:
    """The pairs list of one sale date as a single row, or no row when the day has no sales.

    The day filter runs before the grouping, so only that day's lines are shuffled.
    """
    one_day = sales.where(F.col("sale_date") == F.to_date(F.lit(day)))
    return one_day.groupBy("sale_date").agg(F.sort_array(F.collect_list(_pair())).alias("pairs")).select("pairs")


def day_item_stats(sales: DataFrame) -> DataFrame:
    """Per (sale_date, item): lines, max and min receipt, and the sorted receipt list."""
    return sales.groupBy("sale_date", "item").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("txn_id").alias("max_txn"),
        F.min("txn_id").alias("min_txn"),
        F.sort_array(F.collect_list("txn_id")).alias("txns"),
    )


def cogroup_by_key(key: str, **inputs: DataFrame) -> DataFrame:
    """Tagged co-group: one row per key found in any input, one list per tag.

    Each input is a (key, value) frame. Inputs are stacked with their value in their own
    tag column, then grouped once; a tag lacking the key gets an empty list, rows are
    never multiplied, and NULL keys form one group. Values are wrapped in a struct so
    that NULL values stay in their lists.
    """
    stacked = None
    tags = list(inputs)
    for tag, frame in inputs.items():
        value_col = [c for c in frame.columns if c != key]
        if len(value_col) != 1:
            raise ValueError(f"input {tag!r} must have the key and exactly one value column")
        part = frame.select(F.col(key), F.struct(F.col(value_col[0]).alias("v")).alias(tag))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    aggs = [F.sort_array(F.transform(F.collect_list(F.col(tag)), lambda s: s["v"])).alias(tag) for tag in tags]
    return stacked.groupBy(key).agg(*aggs)


def item_cogroup_two_days(sales: DataFrame, day1: str, day2: str) -> DataFrame:
    """For every item sold on either day, its receipt lists for each day (empty, never NULL)."""

    def receipts(day: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("sale_date") == F.to_date(F.lit(day)), F.col("txn_id"))))

    either = sales.where(F.col("sale_date").isin(*[F.to_date(F.lit(day)) for day in (day1, day2)]))
    return either.groupBy("item").agg(receipts(day1).alias("txns_day1"), receipts(day2).alias("txns_day2"))


def metrics_union(summary: DataFrame) -> DataFrame:
    """The count, max and min reports stacked into (item, metric, value) rows.

    Built from the fused item summary with ``stack``, so the three reports cost one
    aggregation instead of three."""
    return summary.select(
        "item",
        F.expr("stack(3, 'count', n_lines, 'max', max_txn, 'min', min_txn) as (metric, value)"),
    )


def metrics_grouped(summary: DataFrame) -> DataFrame:
    """Per item, its count, max and min as one untagged ascending list."""
    return summary.select("item", F.sort_array(F.array("n_lines", "max_txn", "min_txn")).alias("vals"))


def daily_distinct_items(sales: DataFrame) -> DataFrame:
    """Per sale date, the distinct items (code point order), their number and the line count.

    Lines are first reduced to distinct (date, item) with their line counts, so the list
    step only sees one row per distinct item of a day."""
    per_item = sales.groupBy("sale_date", "item").agg(F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("n").alias("n_lines"),
        F.sort_array(F.collect_list("item")).alias("items"),
    )


def daily_transaction_counts(sales: DataFrame) -> DataFrame:
    """Per sale date: lines, distinct receipts, distinct items and lines per receipt."""
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("txn_id").alias("n_receipts"),
        F.count_distinct("item").alias("n_items"),
    ).withColumn("lines_per_receipt", F.col("n_lines") / F.col("n_receipts"))


def hourly_profile(sales: DataFrame) -> DataFrame:
    """Per hour of the day of sale_time (NULL when the time cannot be read): lines,
    distinct receipts, distinct items and the hour's share of all lines.

    The distinct counts are planned by Spark as an aggregation on (hour, value) first, so a
    busy hour is spread over many tasks; the share's total is a window over the at most 25
    result rows."""
    per_hour = sales.groupBy(sale_hour(F.col("sale_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("txn_id").alias("n_receipts"),
        F.count_distinct("item").alias("n_items"),
    )
    return per_hour.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy()))


def item_daily_trend(sales: DataFrame) -> DataFrame:
    """Per item and sale date it sold on: lines, the item's previous selling day, the lines
    of that day, the change in lines and the days in between (NULL on its first day).

    Lines are counted per (item, date) first, so the window over each item sees one row
    per selling day however many lines the item has."""
    per_day = sales.groupBy("item", "sale_date").agg(F.count(F.lit(1)).alias("n_lines"))
    by_day = Window.partitionBy("item").orderBy("sale_date")
    return (per_day
            .withColumn("prev_day", F.lag("sale_date").over(by_day))
            .withColumn("prev_n_lines", F.lag("n_lines").over(by_day))
            .select("item", "sale_date", "n_lines", "prev_day", "prev_n_lines",
                    (F.col("n_lines") - F.col("prev_n_lines")).alias("change"),
                    F.datediff("sale_date", "prev_day").alias("days_since_prev")))


def item_first_last_day(sales: DataFrame) -> DataFrame:
    """Per item: first and last sale date, number of distinct sale dates, lines."""
    per_day = sales.groupBy("item", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("item").agg(
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").alias("n_lines"),
    )


def item_share_of_day(sales: DataFrame) -> DataFrame:
    """Per (sale_date, item): lines, share of the day's lines, and dense rank 1..n by
    lines descending then item. The window partitions by date over the aggregated
    (date, item) rows, so a day holds at most its distinct items."""
    per_item = sales.groupBy("sale_date", "item").agg(F.count(F.lit(1)).alias("n_lines"))
    day = Window.partitionBy("sale_date")
    ranked = Window.partitionBy("sale_date").orderBy(F.col("n_lines").desc(), F.col("item").asc())
    return per_item.select(
        "sale_date", "item", "n_lines",
        (F.col("n_lines") / F.sum("n_lines").over(day)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def sales_by_day(sales_with_value: DataFrame) -> DataFrame:
    """(sale_date, line) with the raw line text, for writing one folder per date."""
    return sales_with_value.select("sale_date", F.col("value").alias("line"))


def receipt_time_span(sales: DataFrame) -> DataFrame:
    """Per receipt: first and last readable moment of sale, sale dates, and whether its lines disagree
    on the date. Dates of a receipt are a set before the shuffle, however many lines it has."""
    moment = sale_moment(F.col("sale_date"), F.col("sale_time"))
    spans = sales.groupBy("txn_id").agg(
        F.min(moment).alias("first_time"), F.max(moment).alias("last_time"),
        F.size(F.collect_set("sale_date")).cast("bigint").alias("n_dates"))
    return spans.withColumn("dates_differ", F.col("n_dates") > 1)


def peak_open(spans: DataFrame, max_hours: int = 24) -> DataFrame:
    """Per UTC date, the most receipts open at one moment and the first such moment. ``spans`` has a row per
    receipt with ``first_time`` and ``last_time``, both included; longer ones than ``max_hours`` are left out.

    Openings and closings are counted by moment before they are put in order: a date has a row per
    second at most, however many receipts it has."""
    short = spans.where(F.col("last_time") <= F.col("first_time") + F.make_interval(hours=F.lit(max_hours)))
    days = F.sequence(F.to_date("first_time"), F.to_date("last_time"))
    open_on = short.select("first_time", "last_time", F.explode(days).alias("day"))
    opened = F.struct(F.greatest("first_time", F.col("day").cast("timestamp")).alias("moment"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("last_time").alias("moment"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    ends = F.when(F.to_date("last_time") == F.col("day"), F.array(opened, closed)).otherwise(F.array(opened))
    moments = open_on.select("day", F.inline(ends)).groupBy("day", "moment").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    until = Window.partitionBy("day").orderBy("moment")
    # A receipt is still open at the moment it closes.
    n_open = F.sum("opened").over(until) - F.sum("closed").over(until) + F.col("closed")
    counted = moments.withColumn("n_open", n_open)
    return counted.groupBy("day").agg(F.max("n_open").alias("max_open"), F.min_by("moment", F.struct(-F.col("n_open"), "moment")).alias("peak_time"))
