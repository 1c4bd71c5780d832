"""Receipt mining and approximate aggregates against brute-force Python on small rows."""

import itertools
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.ml.fpm import FPGrowth

from crumbline.operators import approx, baskets

SALES = "source_file string, line_no bigint, sale_date date, sale_time string, txn_id bigint, item string"


def make_sales(spark, receipts):
    """receipts: {txn_id: [item, ...]}; repeated items give repeated lines."""
    import datetime as dt

    rows, n = [], 0
    for txn, items in receipts.items():
        for item in items:
            n += 1
            rows.append(("f", n, dt.date(2024, 3, 9), "10:00:00", txn, item))
    return spark.createDataFrame(rows, SALES)


def random_receipts(seed, n_receipts=300, catalogue=12):
    rng = random.Random(seed)
    names = [f"item {i}" for i in range(catalogue)] + ["", "Rye Loaf ", "rye loaf", "é"]
    weights = [1.0 / (i + 1) for i in range(len(names))]
    out = {}
    for t in range(n_receipts):
        k = rng.choice([1, 1, 2, 3, 4, 6])
        out[t * 3 + 1] = rng.choices(names, weights, k=k)
    # One very large receipt holding a third of all lines.
    out[10 ** 9] = [names[i % len(names)] for i in range(n_receipts)]
    return out


def brute_sets(receipts, min_support, max_size=None):
    sets = [frozenset(v) for v in receipts.values()]
    n = len(sets)
    counts = Counter()
    for s in sets:
        items = sorted(s)
        for k in range(1, (max_size or len(items)) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {c: m for c, m in counts.items() if m / n >= min_support}, n


@pytest.mark.parametrize("block,chunk", [(baskets.BLOCK_ITEMS, baskets.CHUNK_RECEIPTS), (4, 5), (1, 1)])
def test_frequent_pairs_brute_force(spark, monkeypatch, block, chunk):
    # Small limits take the blocked product and cut receipts into many chunks.
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", block)
    monkeypatch.setattr(baskets, "CHUNK_RECEIPTS", chunk)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # receipts cross batches
    try:
        receipts = random_receipts(1)
        got = baskets.frequent_item_pairs(make_sales(spark, receipts), 0.02).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want, n = brute_sets(receipts, 0.02, max_size=2)
    want = {c: m for c, m in want.items() if len(c) == 2}
    assert {(r.item_a, r.item_b): r.n_receipts for r in got} == want
    for r in got:
        assert r.support == pytest.approx(r.n_receipts / n)


def test_pair_matrices_hold_only_items_of_their_receipts():
    rows = pd.DataFrame({"txn_id": [1, 1, 2], "idx": [5, 900_000, 5]})
    [counts] = baskets._pair_counts(1_000_000, 10)(iter([rows]))
    assert counts.to_dict("records") == [{"a": 5, "b": 900_000, "n": 1}]


def test_pairs_are_counted_once_for_both_directions(spark):
    rules = baskets.item_pair_rules(make_sales(spark, {1: ["a", "b"], 2: ["a"]}), 0.5, 0.5)
    plan = rules._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1


def test_item_pair_rules_brute_force(spark):
    receipts = random_receipts(2)
    got = baskets.item_pair_rules(make_sales(spark, receipts), 0.02, 0.3).collect()
    sets = [frozenset(v) for v in receipts.values()]
    n = len(sets)
    single = Counter(i for s in sets for i in s)
    want = {}
    for x, y in itertools.permutations(single, 2):
        both = sum(1 for s in sets if x in s and y in s)
        if both / n >= 0.02 and both / single[x] >= 0.3:
            want[(x, y)] = (both / n, both / single[x], (both / single[x]) / (single[y] / n))
    assert set((r.antecedent, r.consequent) for r in got) == set(want)
    for r in got:
        s, c, lift = want[(r.antecedent, r.consequent)]
        assert (r.support, r.confidence, r.lift) == pytest.approx((s, c, lift))


def test_frequent_itemsets_brute_force(spark):
    receipts = random_receipts(3, n_receipts=200, catalogue=8)
    got = baskets.frequent_itemsets(make_sales(spark, receipts), 0.03).collect()
    want, n = brute_sets(receipts, 0.03)
    assert {tuple(r["items"]): r.n_receipts for r in got} == want
    for r in got:
        assert r.size == len(r["items"])
        assert r.support == pytest.approx(r.n_receipts / n)


def test_item_sets_are_searched_in_small_tasks_of_receipts_that_can_hold_one(spark, monkeypatch):
    searched, fit = [], FPGrowth.fit

    def spy(self, data):
        searched.append((data.rdd.getNumPartitions(), sorted(sorted(r["items"]) for r in data.collect())))
        return fit(self, data)

    monkeypatch.setattr(FPGrowth, "fit", spy)
    monkeypatch.setattr(baskets, "TASK_RECEIPTS", 1, raising=False)
    receipts = {k: ["a", "b"] for k in range(30)} | {k: ["a"] for k in range(30, 60)} | {60: ["a", "rare"], 61: ["b", "a", "rarer"]}
    got = baskets.frequent_itemsets(make_sales(spark, receipts), 0.1).collect()
    assert {tuple(r["items"]): r.n_receipts for r in got} == {("a",): 62, ("b",): 31, ("a", "b"): 31}
    assert searched == [(63, [["a", "b"]] * 31)]


@pytest.mark.parametrize("receipts,want", [({}, {}), ({1: ["a"], 2: ["a"], 3: ["a", "b"]}, {("a",): 3})])
def test_no_item_sets_beyond_single_items(spark, receipts, want):
    got = baskets.frequent_itemsets(make_sales(spark, receipts), 0.5).collect()
    assert {tuple(r["items"]): r.n_receipts for r in got} == want


def test_baskets_and_histogram(spark):
    receipts = {1: ["a", "a", "b"], 2: ["c"], 3: ["b", "c"], 4: [""]}
    sales = make_sales(spark, receipts)
    got = {r.txn_id: (r.n_lines, r.n_items, list(r["items"])) for r in baskets.transaction_baskets(sales).collect()}
    assert got == {1: (3, 2, ["a", "a", "b"]), 2: (1, 1, ["c"]), 3: (2, 2, ["b", "c"]), 4: (1, 1, [""])}
    hist = {r.n_lines: (r.n_receipts, r.share) for r in baskets.basket_size_histogram(sales).collect()}
    assert hist == {1: (2, 0.5), 2: (1, 0.25), 3: (1, 0.25)}


def test_heavy_hitters_guarantee(spark):
    rng = random.Random(5)
    values = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [f"tail {rng.randrange(4000)}" for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(5)
    phi, eps = 0.01, 0.001
    got = {r.item: r.share_est for r in approx.heavy_hitters(df, "item", phi, eps).collect()}
    n = len(values)
    true = {k: v / n for k, v in Counter(values).items()}
    for item, share in true.items():
        if share >= phi:
            assert item in got
        if share < phi - eps:
            assert item not in got
    for item, est in got.items():
        assert abs(est - true[item]) <= eps


def test_approx_distinct_close(spark):
    df = spark.createDataFrame([(i % 7, f"w{i % 5000}") for i in range(20000)], "k int, v string")
    got = {r.k: r.n for r in approx.approx_distinct_by(df, "k", "v", "n").collect()}
    exact = Counter()
    for k, v in {(i % 7, f"w{i % 5000}") for i in range(20000)}:
        exact[k] += 1
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    import decimal

    vals = [decimal.Decimal(f"{(i * 7919) % 10007}.5") for i in range(20000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in vals], "usd decimal(38,9)")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r.p: r.usd_q for r in approx.approx_quantiles(df, "usd", probs, 0.001).collect()}
    data = sorted(v for v in vals if v is not None)
    n = len(data)
    for p in probs:
        q = got[p]
        ranks = [i + 1 for i, v in enumerate(data) if v == q]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.001 * n
    empty = spark.createDataFrame([(None,)], "usd decimal(38,9)")
    assert approx.approx_quantiles(empty, "usd", probs, 0.001).count() == 0
