"""Loads by file, as-of joins, revenue, forecasts and text-file input on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from crumbline.operators import forecast, revenue
from crumbline.operators.asof import as_of_join
from crumbline.plans import sales_jobs
from crumbline.sources import file_loads
from crumbline.sources.text import read_numbered_lines
from tests.helpers import rows

LINES = "source_file string, line_no long, value string"


def lines(spark, *texts):
    return spark.createDataFrame([(f, n, v) for f, n, v in texts], LINES)


def loaded(spark, path):
    return sorted((r.source_file, r.line_no, str(r.sale_date), r.item) for r in file_loads.read_sales(spark, path).collect())


def test_a_load_replaces_the_lines_of_its_files(spark, scratch):
    first = lines(spark, ("a", 1, "2024-01-01,08:00:00,1,Rye"), ("a", 2, "2024-01-02,08:00:00,2,Rye"), ("b", 1, "2024-01-01,08:00:00,3,Bun"), ("b", 2, "bad"))
    file_loads.load_files(first, scratch)
    before = loaded(spark, scratch)
    file_loads.load_files(first, scratch)
    assert loaded(spark, scratch) == before and len(before) == 3
    assert rows(file_loads.read_malformed(spark, scratch)) == [("b", 2, "bad", "field_count")]
    # The file comes again without its second line, and later without any line that is well-formed.
    file_loads.load_files(lines(spark, ("a", 1, "2024-01-03,08:00:00,1,Rye")), scratch)
    assert loaded(spark, scratch) == [("a", 1, "2024-01-03", "Rye"), ("b", 1, "2024-01-01", "Bun")]
    file_loads.load_files(lines(spark, ("a", 1, "")), scratch)
    assert loaded(spark, scratch) == [("b", 1, "2024-01-01", "Bun")]


def test_a_load_that_fails_half_way_changes_nothing(spark, scratch, monkeypatch):
    old, new = lines(spark, ("a", 1, "2024-01-01,08:00:00,1,Rye")), lines(spark, ("a", 1, "2024-01-01,08:00:00,1,Bun"), ("b", 1, "2024-01-01,08:00:00,2,Bun"))
    file_loads.load_files(old, scratch)
    before = loaded(spark, scratch)
    with monkeypatch.context() as broken:
        broken.setattr(file_loads, "finish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            file_loads.load_files(new, scratch)
    assert loaded(spark, scratch) == before
    file_loads.load_files(new, scratch)
    assert [r[3] for r in loaded(spark, scratch)] == ["Bun", "Bun"]


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    moment = lambda: rng.choice([None, start + dt.timedelta(hours=rng.randrange(24 * 200))])
    asked = [(i, rng.choice(["x", "y", "z", None]), moment()) for i in range(200)]
    known = [(rng.choice(["x", "y", None]), moment(), rng.randrange(50)) for i in range(60)]
    got = as_of_join(
        spark.createDataFrame(asked, "id long, key string, at timestamp"), spark.createDataFrame(known, "key string, since timestamp, price long"),
        F.col("at"), F.col("since"), ["price"], by=("key",))

    def last(key, at):
        earlier = [(t, p) for k, t, p in known if at and t and k == key and t <= at]
        return max(earlier)[1] if earlier else None

    assert {r.id: r.price for r in got.collect()} == {i: last(k, t) for i, k, t in asked}
    assert got.columns == ["id", "key", "at", "price"]


def test_amounts_sent_twice_count_once(spark):
    sales = spark.createDataFrame([("f", n, dt.date(2024, 1, 1), "Rye") for n in range(4)], "source_file string, line_no long, sale_date date, item string")
    amount = [("f", 0, 2, Decimal("1.10")), ("f", 1, -1, Decimal("0.35")), ("f", 2, None, Decimal("9")), ("g", 0, 5, Decimal("9"))]
    schema = "source_file string, line_no long, quantity long, unit_price decimal(12,2)"
    want = [(dt.date(2024, 1, 1), "Rye", 4, 2, 1, Decimal("1.85"))]
    for sent in (amount, amount * 3):
        assert rows(revenue.item_revenue(revenue.priced_lines(sales, spark.createDataFrame(sent, schema)))) == want


def test_forecast_beats_last_week_and_sees_no_later_line(spark, sf001):
    start = "2024-12-16"
    sales = sales_jobs.sales(spark, sf001).select("item", "sale_date").cache()
    got = {(r.item, r.day): r for r in forecast.demand_forecast(sales, start).collect()}
    assert len(got) == 7 * sales.where(f"sale_date < '{start}'").select("item").distinct().count()
    assert all(r.forecast >= 0 for r in got.values())
    assert sum((r.forecast - r.actual) ** 2 for r in got.values()) < 0.8 * sum((r.baseline - r.actual) ** 2 for r in got.values())
    other = sales.where(f"sale_date < '{start}'").union(spark.createDataFrame([("Rye", dt.date(2024, 12, 17))] * 50, "item string, sale_date date"))
    assert {(r.item, r.day): r.forecast for r in forecast.demand_forecast(other, start).collect()} == {k: r.forecast for k, r in got.items()}
    assert forecast.demand_forecast(sales.limit(0), start).count() == 0
