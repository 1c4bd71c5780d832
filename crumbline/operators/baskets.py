"""Receipts and what is bought together on them.

A receipt is a distinct txn_id among well-formed lines; its item set is its distinct
items. Pair counting never emits a row per pair of a receipt: receipts are reduced to
distinct (receipt, item) rows, restricted to items that can still reach the support
threshold, and counted as matrix products of whole chunks of receipts, one pair of item
blocks at a time. Only non-zero counts leave a task, and Spark's partial aggregation adds
them up.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.operators.ordered import consecutive_index

# Items per side of one count matrix: 2048 x 2048 float32 is 16 MiB.
BLOCK_ITEMS = 2048
# Receipts per matrix product: bounds the receipt-by-item matrix to 4096 x 2048 float32
# (32 MiB) and keeps its counts exact in float32.
CHUNK_RECEIPTS = 4096
# Receipts per task of the item set search.
TASK_RECEIPTS = 500_000


def transaction_baskets(sales: DataFrame) -> DataFrame:
    """Per receipt: earliest sale date, number of dates, lines, sorted items, distinct items.

    One aggregation: the distinct item count is taken from the receipt's item list, which
    the result holds anyway, and the dates from the set of the receipt's dates, so no
    distinct-aggregate expansion copies every line."""
    grouped = sales.groupBy("txn_id").agg(
        F.min("sale_date").alias("sale_date"),
        F.size(F.collect_set("sale_date")).cast("bigint").alias("n_dates"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list("item")).alias("items"),
    )
    return grouped.select("txn_id", "sale_date", "n_dates", "n_lines",
                          F.size(F.array_distinct("items")).cast("bigint").alias("n_items"), "items")


def basket_size_histogram(sales: DataFrame) -> DataFrame:
    """How many receipts have each size in lines, and their share of all receipts.

    The share's total comes from a window over the histogram itself, whose size is the
    number of distinct basket sizes, not the number of receipts."""
    sizes = sales.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n_lines"))
    hist = sizes.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_receipts"))
    return hist.select(
        "n_lines", "n_receipts",
        (F.col("n_receipts") / F.sum("n_receipts").over(Window.partitionBy())).alias("share"),
    )


def receipt_items(sales: DataFrame) -> DataFrame:
    """Distinct (txn_id, item): repeated lines and repeat purchases count once."""
    return sales.select("txn_id", "item").distinct()


def item_receipt_counts(items: DataFrame) -> DataFrame:
    """Per item, the number of receipts whose item set holds it."""
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("n_receipts"))


def _whole_receipts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Re-cut Arrow batches of rows sorted by receipt so that no receipt is split."""
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        # The last receipt of a batch may continue in the next one.
        last = batch["txn_id"].iloc[-1]
        carry = batch[batch["txn_id"] == last]
        done = batch[batch["txn_id"] != last]
        if not done.empty:
            yield done
    if carry is not None and not carry.empty:
        yield carry


def _receipt_chunks(batches: Iterator[pd.DataFrame], max_receipts: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(receipt number, item index, receipts) for chunks of at most ``max_receipts`` whole
    receipts, receipts numbered from 0 within the chunk."""
    for rows in _whole_receipts(batches):
        receipt = pd.factorize(rows["txn_id"])[0]
        idx = rows["idx"].to_numpy(np.int64)
        chunk = receipt // max_receipts
        bounds = np.flatnonzero(np.diff(chunk)) + 1
        for part_r, part_i in zip(np.split(receipt, bounds), np.split(idx, bounds)):
            first = part_r[0]
            yield part_r - first, part_i, int(part_r[-1] - first + 1)


def _incidence(receipt: np.ndarray, idx: np.ndarray, n_receipts: int, offset: int, width: int) -> np.ndarray:
    """Receipt-by-item 0/1 matrix of the items in [offset, offset + width).

    float32 so that the product runs in BLAS; its counts are at most the receipts of a
    chunk, far below 2**24, so they are exact."""
    keep = (idx >= offset) & (idx < offset + width)
    m = np.zeros((n_receipts, width), dtype=np.float32)
    m[receipt[keep], idx[keep] - offset] = 1.0
    return m


def _pair_counts(block: int, chunk: int):
    """Per chunk of receipts, the item-by-item counts one pair of item blocks at a time:
    the product of two column blocks of the receipt-by-item matrix. A matrix has columns
    only for the items of its chunk, so few items make small products. Memory stays at two
    blocks and one block product; only non-zero counts are emitted, and Spark's partial
    aggregation adds them up across chunks."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for receipt, idx, n_r in _receipt_chunks(batches, chunk):
            present, column = np.unique(idx, return_inverse=True)
            starts = range(0, len(present), block)
            for i in starts:
                left = _incidence(receipt, column, n_r, i, min(block, len(present) - i))
                for j in starts[i // block:]:
                    right = left if j == i else _incidence(receipt, column, n_r, j, min(block, len(present) - j))
                    product = left.T @ right
                    if j == i:
                        product = np.triu(product, 1)
                    a, b = np.nonzero(product)
                    if len(a):
                        yield pd.DataFrame({"a": present[a + i].astype(np.int32),
                                            "b": present[b + j].astype(np.int32),
                                            "n": product[a, b].astype(np.int64)})
    return count


def frequent_pairs(sales: DataFrame, min_support: float) -> tuple[DataFrame, DataFrame, int]:
    """Item pairs found together on at least ``min_support`` of receipts.

    Returns (pairs, item counts, number of receipts). Pairs have item_a < item_b by code
    point and ``n_receipts``; item counts cover every item.
    """
    items = receipt_items(sales).persist()
    n_receipts = items.select(F.count_distinct("txn_id")).first()[0]
    counts = item_receipt_counts(items).persist()
    # A pair is no more frequent than either of its items.
    frequent = counts.where(F.col("n_receipts") / F.lit(n_receipts) >= F.lit(min_support))
    index = consecutive_index(frequent.select("item"), "item").persist()
    candidates = items.join(index, "item").select("txn_id", "idx")
    partial = (candidates.repartition("txn_id").sortWithinPartitions("txn_id")
               .mapInPandas(_pair_counts(BLOCK_ITEMS, CHUNK_RECEIPTS), "a int, b int, n long"))
    summed = partial.groupBy("a", "b").agg(F.sum("n").alias("n_receipts"))
    names_a = index.select(F.col("idx").alias("a"), F.col("item").alias("item_a"))
    names_b = index.select(F.col("idx").alias("b"), F.col("item").alias("item_b"))
    pairs = summed.join(names_a, "a") \
                  .join(names_b, "b") \
                  .where(F.col("n_receipts") / F.lit(n_receipts) >= F.lit(min_support)) \
                  .select("item_a", "item_b", F.col("n_receipts").cast("bigint").alias("n_receipts"))
    return pairs, counts, n_receipts


def frequent_item_pairs(sales: DataFrame, min_support: float = 0.005) -> DataFrame:
    pairs, _, n = frequent_pairs(sales, min_support)
    return pairs.withColumn("support", F.col("n_receipts") / F.lit(n))


def item_pair_rules(sales: DataFrame, min_support: float = 0.005, min_confidence: float = 0.1) -> DataFrame:
    """Rules x -> y between single items with support, confidence and lift."""
    pairs, counts, n = frequent_pairs(sales, min_support)
    # Both directions of a pair come from one row, so that pairs are counted once.
    ways = F.array(F.struct(F.col("item_a").alias("x"), F.col("item_b").alias("y")),
                   F.struct(F.col("item_b").alias("x"), F.col("item_a").alias("y")))
    both = pairs.select(F.inline(ways), "n_receipts")
    nx = counts.select(F.col("item").alias("x"), F.col("n_receipts").alias("n_x"))
    ny = counts.select(F.col("item").alias("y"), F.col("n_receipts").alias("n_y"))
    rules = both.join(nx, "x").join(ny, "y")
    conf = F.col("n_receipts") / F.col("n_x")
    return rules.where(conf >= F.lit(min_confidence)).select(
        F.col("x").alias("antecedent"), F.col("y").alias("consequent"),
        (F.col("n_receipts") / F.lit(n)).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("n_y") / F.lit(n))).alias("lift"),
    )


def frequent_itemsets(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every item set contained in at least ``min_support`` of receipts' item sets.

    Single items are counted directly. Larger sets are mined with Spark's parallel FP-growth over
    the receipts that hold at least two frequent items, reduced to those items: no other receipt or
    item can be part of one. The threshold is applied again exactly as n_receipts / N >= min_support.
    """
    from pyspark.ml.fpm import FPGrowth

    items = receipt_items(sales).persist()
    n = items.select(F.count_distinct("txn_id")).first()[0]
    frequent = item_receipt_counts(items).where(F.col("n_receipts") / F.lit(n) >= F.lit(min_support)).persist()
    sets = frequent.select(F.array("item").alias("items"), F.col("n_receipts").alias("freq"))
    # More receipts make more tasks, not larger ones.
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, n // TASK_RECEIPTS + 1)
    baskets = (items.join(frequent.select("item"), "item", "left_semi").repartition(tasks, "txn_id")
               .groupBy("txn_id").agg(F.collect_list("item").alias("items"))
               .where(F.size("items") > 1).select("items").persist())
    n_baskets = baskets.count()
    items.unpersist()
    # FP-growth takes its threshold as a share of the receipts it gets.
    if n_baskets and n_baskets / n >= min_support:
        model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9) * n / n_baskets, minConfidence=1.0).fit(baskets)
        sets = sets.unionByName(model.freqItemsets.where(F.size("items") > 1))
    return sets.where(F.col("freq") / F.lit(n) >= F.lit(min_support)).select(
        F.sort_array("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n_receipts"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )
