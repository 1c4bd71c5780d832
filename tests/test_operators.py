"""Report operators on small hand-built sales rows: exact values and the laws between them."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crumbline.operators import quality
from crumbline.operators import sales as S

SALES = "source_file string, line_no bigint, sale_date date, sale_time string, txn_id bigint, item string"
D1, D2 = dt.date(2024, 3, 9), dt.date(2024, 3, 10)


def sales_frame(spark, rows):
    return spark.createDataFrame(
        [(f, n, d, "10:00:00", t, i) for n, (f, d, t, i) in enumerate(rows, 1)], SALES)


ODD = [
    ("exports/2024/03/09/basket-001.csv", D1, 5, "Rye Loaf"),
    ("exports/2024/03/09/basket-001.csv", D1, 5, "Rye Loaf"),      # repeated line
    ("exports/2024/03/09/basket-001.csv", D1, 3, "Rye Loaf "),     # trailing space is its own item
    ("exports/2024/03/09/basket-001.csv", D1, 9, ""),              # empty item
    ("exports/2024/03/10/basket-001.csv", D2, 12, "Scone"),
    ("exports/2024/03/10/basket-001.csv", D1, 4, "Scone"),         # late by one day
    ("exports/2024/03/10/basket-001.csv", D2, 12, "Rye Loaf"),
]


def test_item_summary_exact(spark):
    got = {r.item: (r.n_lines, r.max_txn, r.min_txn) for r in S.item_summary(sales_frame(spark, ODD)).collect()}
    assert got == {"Rye Loaf": (3, 12, 5), "Rye Loaf ": (1, 3, 3), "": (1, 9, 9), "Scone": (2, 12, 4)}


def test_day_reports_exact(spark):
    sales = sales_frame(spark, ODD)
    lists = {r.sale_date: list(r["items"]) for r in S.daily_item_lists(sales).collect()}
    assert lists == {D1: ["", "Rye Loaf", "Rye Loaf", "Rye Loaf ", "Scone"], D2: ["Rye Loaf", "Scone"]}
    extract = S.day_extract(sales, "2024-03-10").collect()
    assert [[tuple(p) for p in r.pairs] for r in extract] == [[("Rye Loaf", 12), ("Scone", 12)]]
    assert S.day_extract(sales, "2023-01-01").count() == 0
    stats = {(r.sale_date, r.item): (r.n_lines, list(r.txns)) for r in S.day_item_stats(sales).collect()}
    assert stats[(D1, "Rye Loaf")] == (2, [5, 5])


def test_cogroup_empty_lists_and_null_keys(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), (None, 3)], "k string, v bigint")
    b = spark.createDataFrame([("y", 7), (None, None)], "k string, v bigint")
    got = {r.k: (list(r.a), list(r.b)) for r in S.cogroup_by_key("k", a=a, b=b).collect()}
    assert got == {"x": ([1, 2], []), "y": ([], [7]), None: ([3], [None])}


def test_cogroup_two_days(spark):
    got = {r.item: (list(r.txns_day1), list(r.txns_day2))
           for r in S.item_cogroup_two_days(sales_frame(spark, ODD), "2024-03-09", "2024-03-10").collect()}
    assert got == {"Rye Loaf": ([5, 5], [12]), "Rye Loaf ": ([3], []), "": ([9], []), "Scone": ([4], [12])}


def test_metrics_union_and_grouped(spark):
    summary = S.item_summary(sales_frame(spark, ODD))
    union = summary.transform(S.metrics_union)
    assert union.count() == 3 * summary.count()
    grouped = {r.item: list(r.vals) for r in S.metrics_grouped(summary).collect()}
    assert grouped["Rye Loaf"] == [3, 5, 12]


def test_late_lines(spark):
    got = quality.late_lines(sales_frame(spark, ODD)).collect()
    assert [(r.export_day, r.sale_date, r.days_late) for r in got] == [(D2, D1, 1)]


def test_repeated_lines(spark):
    lines = spark.createDataFrame(
        [("f1", 1, "a"), ("f1", 2, "a"), ("f2", 1, "a"), ("f2", 2, ""), ("f2", 3, ""), ("f2", 4, "b")],
        "source_file string, line_no bigint, value string")
    got = [tuple(r) for r in quality.repeated_lines(lines).collect()]
    assert got == [("a", 3, 2, 1)]


def test_share_and_rank(spark):
    got = {(r.sale_date, r.item): (r.n_lines, r.share, r.rank)
           for r in S.item_share_of_day(sales_frame(spark, ODD)).collect()}
    assert got[(D1, "Rye Loaf")] == (2, 2 / 5, 1)
    assert got[(D1, "")][2] == 2  # ties broken by item text
    assert got[(D2, "Rye Loaf")][2] == 1 and got[(D2, "Scone")][2] == 2


line_rows = st.lists(
    st.tuples(st.sampled_from([D1, D2]), st.integers(0, 50), st.sampled_from(["a", "b", "", "a ", "É"])),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(line_rows, st.integers(1, 5))
def test_summary_laws(spark, rows, n_parts):
    sales = sales_frame(spark, [("f", d, t, i) for d, t, i in rows]).repartition(n_parts)
    summary = S.item_summary(sales).collect()
    assert sum(r.n_lines for r in summary) == len(rows)
    assert all(r.min_txn <= r.max_txn for r in summary)
    counts = {r.item: r.n_lines for r in S.item_line_counts(sales).collect()}
    maxes = {r.item: r.max_txn for r in S.item_max_txn(sales).collect()}
    mins = {r.item: r.min_txn for r in S.item_min_txn(sales).collect()}
    assert {r.item: (r.n_lines, r.max_txn, r.min_txn) for r in summary} == {
        k: (counts[k], maxes[k], mins[k]) for k in counts}
    lists = S.daily_item_lists(sales).select(F.sum(F.size("items"))).first()[0]
    assert lists == len(rows)


def test_item_daily_trend(spark):
    d3 = dt.date(2024, 3, 14)
    rows = [("f", D1, 1, "rye"), ("f", D1, 2, "rye"), ("f", D1, 2, "rye"), ("f", D2, 3, "rye"),
            ("g", d3, 4, "rye"), ("g", d3, 5, "rye"), ("g", d3, 6, "rye"), ("g", d3, 7, "rye"),
            ("f", D2, 8, ""), ("g", d3, 9, "bun")]
    got = {(r.item, r.sale_date): (r.n_lines, r.prev_day, r.prev_n_lines, r.change, r.days_since_prev)
           for r in S.item_daily_trend(sales_frame(spark, rows)).collect()}
    assert got == {
        ("rye", D1): (3, None, None, None, None),
        ("rye", D2): (1, D1, 3, -2, 1),
        ("rye", d3): (4, D2, 1, 3, 4),
        ("", D2): (1, None, None, None, None),
        ("bun", d3): (1, None, None, None, None),
    }
