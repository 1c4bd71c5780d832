import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from crumbline import schemas
from crumbline.operators import messages as MO
from crumbline.operators import tiles
from tests.helpers import frame


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_scores_follow_the_share_of_lower_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(tiles, "ACCURACY", accuracy)
    rng = random.Random(5)
    # The large values differ by less than a double can tell.
    values = [(rng.randrange(30), 10**17 + k % 97) for k in range(400)]
    got = tiles.add_scores(frame(spark, values, "few long, many long"), {"a": F.col("few"), "b": F.col("many")})
    for column, score in (("few", "a"), ("many", "b")):
        all_values = [v[column == "many"] for v in values]
        assert all(r[score] == 1 + 5 * sum(v < r[column] for v in all_values) // len(values) for r in got.collect())


@pytest.mark.parametrize("n", [0, 1, 3])
def test_scores_of_few_rows(spark, n):
    got = tiles.add_scores(spark.range(n), {"score": F.col("id")}).orderBy("id").collect()
    assert [r.score for r in got] == [1 + 5 * k // n for k in range(n)]


def test_only_plain_numbers_count_as_totals(spark):
    # Made-up orders; the first was delivered twice.
    totals = ["12.50", "12.50", "7", '"8"', "1e3", "1.234", "-4", "null", "[5]", "999999999999.99"]
    rows = [(str(max(k, 1)), dt.datetime(2024, 5, 1), f'{{"clientid": "a", "type": "basket", "total": {t}}}') for k, t in enumerate(totals)]
    rows += [("x", dt.datetime(2024, 5, 2), '{"clientid": "a", "type": "visit", "total": 3}'), ("y", dt.datetime(2024, 5, 3), '{"clientid": "a", "type": "basket"}')]
    [client] = MO.client_value_scores(frame(spark, rows, schemas.MESSAGE_LOG)).collect()
    assert (client.n_orders, client.spent, client.last_order) == (10, decimal.Decimal("1000000000019.49"), dt.datetime(2024, 5, 3))
    assert (client.recency, client.frequency, client.money) == (1, 1, 1)
