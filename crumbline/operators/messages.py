"""Reports over decoded client messages.

Redelivered copies are identical rows with the same message_id, so "the first row of
each message_id" is any one of them: ``dropDuplicates`` on message_id shuffles on the
id, which spreads evenly even when one client sends a large share of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions import messages as M
from crumbline.functions.keys import client_key
from crumbline.operators.approx import distinct_estimate
from crumbline.operators.tiles import add_scores


def decode_report(messages: DataFrame) -> DataFrame:
    return M.decode(messages).select("message_id", "publish_time", "status", "clientid")


def malformed(messages: DataFrame) -> DataFrame:
    return M.decode(messages).where(F.col("status") != M.OK).select(
        "message_id", "publish_time", "data", F.col("status").alias("reason"))


def keyed_records(messages: DataFrame) -> DataFrame:
    """Every decodable message keyed by its clientid, record kept as the raw body."""
    return M.decode(messages).where(F.col("status") == M.OK).select(
        "message_id", "publish_time", "clientid", F.col("data").alias("record"))


def unique_ok(messages: DataFrame, *columns) -> DataFrame:
    """``message_id, publish_time`` and ``columns`` of messages with status 'ok', one row per
    message_id. Only these columns are shuffled."""
    ok = M.decode(messages).where(F.col("status") == M.OK)
    return ok.select("message_id", "publish_time", *columns).dropDuplicates(["message_id"])


def client_counts(messages: DataFrame) -> DataFrame:
    return unique_ok(messages, "clientid").groupBy("clientid").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("publish_time").alias("first_time"),
        F.max("publish_time").alias("last_time"),
    )


def client_lists(messages: DataFrame) -> DataFrame:
    """Per client, every message (publish_time, message_id, record) in publish order."""
    entry = F.struct("publish_time", "message_id", F.col("data").alias("record"))
    return unique_ok(messages, "clientid", "data").groupBy("clientid").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sort_array(F.collect_list(entry)).alias("messages"))


def type_daily_counts(messages: DataFrame) -> DataFrame:
    ok = unique_ok(messages, M.string_member(F.col("body"), "type").alias("type"))
    return ok.groupBy(F.to_date("publish_time").alias("day"), "type").agg(F.count(F.lit(1)).alias("n_messages"))


def basket_items(messages: DataFrame) -> DataFrame:
    """Per item named in basket messages: mentions, and messages mentioning it."""
    named = F.when(M.string_member(F.col("body"), "type") == "basket", M.string_elements(F.col("body"), "items"))
    baskets = unique_ok(messages, named.alias("items")).select("message_id", F.explode("items").alias("item"))
    per_message = baskets.groupBy("item", "message_id").agg(F.count(F.lit(1)).alias("k"))
    return per_message.groupBy("item").agg(
        F.sum("k").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).alias("n_messages"))


def client_id_variants(messages: DataFrame) -> DataFrame:
    """Client keys (trimmed, lower-cased) written as two or more exact clientids."""
    ok = M.decode(messages).where((F.col("status") == M.OK) & F.col("clientid").isNotNull())
    per_id = ok.groupBy("clientid").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(client_key(F.col("clientid")).alias("client_key")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sort_array(F.collect_list("clientid")).alias("variants"),
    ).where(F.col("n_variants") >= 2)


def approx_clients_per_day(messages: DataFrame) -> DataFrame:
    ok = M.decode(messages).where((F.col("status") == M.OK) & F.col("clientid").isNotNull())
    return ok.groupBy(F.to_date("publish_time").alias("day")).agg(
        distinct_estimate("clientid").alias("n_clients_est"))


def client_retention(messages: DataFrame) -> DataFrame:
    """Per cohort (the month of a client's earliest message) and month since: clients with a message.

    Each client is reduced to its set of months before any shuffle, so a client with many messages
    is a short list. Redeliveries repeat a publish_time and change no set."""
    ok = M.decode(messages).where((F.col("status") == M.OK) & F.col("clientid").isNotNull())
    month = F.year("publish_time") * 12 + F.month("publish_time") - 1
    clients = ok.groupBy("clientid").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    active = clients.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_later"))
    counts = active.groupBy("first", "months_later").agg(F.count(F.lit(1)).alias("n_active"))
    # All of a cohort's clients are active in month 0.
    n_clients = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_later", n_clients.alias("n_clients"), "n_active", (F.col("n_active") / n_clients).alias("share"))


def _joined(rows: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Sessions made of the visits ``session_start, session_end, n_messages, n_baskets`` of each of ``keys``
    that follow each other within ``gap``."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    late = F.col("session_start") > F.lag("session_end").over(order) + F.expr(f"INTERVAL {gap}")
    numbered = rows.withColumn("begins", F.coalesce(late, F.lit(False)).cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_messages").alias("n_messages"), F.sum("n_baskets").alias("n_baskets")).drop("session")


def client_sessions(messages: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each client's messages as sessions that end after more than ``gap`` without one.

    Messages are joined within each day first. What is left of a client with very many messages is a
    few sessions a day, which are then joined across midnight."""
    basket = F.coalesce(M.string_member(F.col("body"), "type") == "basket", F.lit(False)).cast("long")
    sent = unique_ok(messages, "clientid", basket.alias("n_baskets")).where("clientid IS NOT NULL")
    visits = sent.select("clientid", F.to_date("publish_time").alias("day"), F.col("publish_time").alias("session_start"),
                         F.col("publish_time").alias("session_end"), F.lit(1).cast("long").alias("n_messages"), "n_baskets")
    return _joined(_joined(visits, ["clientid", "day"], gap).drop("day"), ["clientid"], gap)


# An order's total: up to 12 digits, and cents.
_TOTAL_TEXT = r"^[0-9]{1,12}(\.[0-9]{1,2})?\z"


def client_value_scores(messages: DataFrame) -> DataFrame:
    """Per client with an order: the last one, their number and their sum, each with a score from 1 to 5.

    Orders are messages of type basket. One whose total isn't a JSON number in plain notation counts as 0."""
    is_text = F.schema_of_variant(F.try_variant_get(F.col("body"), "$.total", "variant")) == "STRING"
    text = M.member_text(F.col("data"), "total")
    total = F.when(~is_text & text.rlike(_TOTAL_TEXT), text.try_cast("decimal(14,2)")).otherwise(F.lit(0).cast("decimal(14,2)"))
    is_order = M.string_member(F.col("body"), "type") == "basket"
    orders = unique_ok(messages, "clientid", F.when(is_order, total).alias("total")).where("clientid IS NOT NULL AND total IS NOT NULL")
    clients = orders.groupBy("clientid").agg(
        F.max("publish_time").alias("last_order"), F.count(F.lit(1)).alias("n_orders"), F.sum("total").cast("decimal(38,2)").alias("spent"))
    return add_scores(clients, {"recency": F.unix_micros("last_order"), "frequency": F.col("n_orders"), "money": F.col("spent")})
