"""Client message jobs over ``message_log`` (message_id, publish_time, data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crumbline.operators import messages as MO
from crumbline.sources.tables import read_table


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.decode_report(message_log(spark, data_dir))


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.malformed(message_log(spark, data_dir))


def client_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.keyed_records(message_log(spark, data_dir))


def client_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.client_counts(message_log(spark, data_dir))


def client_message_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.client_lists(message_log(spark, data_dir))


def message_type_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.type_daily_counts(message_log(spark, data_dir))


def basket_message_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.basket_items(message_log(spark, data_dir))


def client_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.client_id_variants(message_log(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.approx_clients_per_day(message_log(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the clients first seen in a month, how many are active in each later month."""
    return MO.client_retention(message_log(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """The visits to the app: each client's messages without a longer silence than ``gap``."""
    return MO.client_sessions(message_log(spark, data_dir), gap)


def client_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients in fifths by how recently, how often and for how much they ordered, to choose whom to write to."""
    return MO.client_value_scores(message_log(spark, data_dir))
