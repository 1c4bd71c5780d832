import datetime as dt
import statistics

import pytest
from crumbline.operators import messages as MO
from crumbline.operators import sales as S
from crumbline.plans import word_jobs


def test_sessions_end_after_more_than_the_gap(spark):
    # Made-up messages around midnight; the one at 00:20 was delivered twice.
    start = dt.datetime(2024, 5, 1, 23, 20)
    sent = [(0, "basket"), (30, "visit"), (60, "basket"), (60, "basket"), (91, "visit")]
    rows = [(str(m), start + dt.timedelta(minutes=m), f'{{"clientid": "a", "type": "{kind}"}}') for m, kind in sent]
    rows += [("x", start, '{"clientid": null}'), ("y", start, "{bad")]
    messages = spark.createDataFrame(rows, "message_id string, publish_time timestamp, data string")
    got = MO.client_sessions(messages).orderBy("session_start").collect()
    assert [(r.n_messages, r.n_baskets) for r in got] == [(3, 2), (1, 0)]
    assert got[0].session_end - got[0].session_start == dt.timedelta(minutes=60)


def test_a_word_is_found_in_any_case(spark, tmp_path):
    lines = spark.createDataFrame([("a", 1, "Pan y pan"), ("a", 3, "PAN"), ("b", 1, "vino")], "path string, line_no long, line string")
    index = word_jobs.build_word_index(lines, str(tmp_path / "index"))
    assert [tuple(r) for r in word_jobs.find_word(spark, index, "pAn").collect()] == [("pan", "a", 3, [1, 3])]


def test_tabs_count_at_the_moment_they_close(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    spans = [(at(1, 20), at(1, 22)), (at(1, 22), at(2, 1)), (at(2, 1), at(2, 1)), (at(1, 1), at(3, 1)), (None, None)]
    got = S.peak_open(spark.createDataFrame(spans, "first_time timestamp, last_time timestamp")).orderBy("day").collect()
    assert [(r.max_open, r.peak_time) for r in got] == [(2, at(1, 22)), (2, at(2, 1))]
