"""Column expressions against plain Python on small hand-built rows and generated text."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from crumbline.functions import render, words
from crumbline.functions import sales as SF
from crumbline.functions.keys import _spelling_key, client_key, spelling_key
from crumbline.functions.lines import field_count, first_field, nth_field, split_fields


def test_sales_line_status_odd_lines(spark):
    cases = [
        ("2024-03-09,10:00:00,17,Filter Brew", SF.OK),
        ("2024-03-09,,007,", SF.OK),                       # empty time and item are allowed
        ("2024-03-09,10:00,1,\"Rye, Loaf\"", SF.FIELD_COUNT),
        ("", SF.EMPTY),
        ("   ", SF.FIELD_COUNT),
        (",,,", SF.BAD_DATE),
        ("Date,Time,Transaction,Item", SF.BAD_DATE),
        ("09/03/2024,10:00:00,1,Scone", SF.BAD_DATE),
        ("2024-02-30,10:00:00,1,Scone", SF.BAD_DATE),
        ("2024-3-9,10:00:00,1,Scone", SF.BAD_DATE),
        ("2024-03-09,10:00:00,T12,Scone", SF.BAD_TXN),
        ("2024-03-09,10:00:00,-4,Scone", SF.BAD_TXN),
        ("2024-03-09,10:00:00,4.0,Scone", SF.BAD_TXN),
        ("2024-03-09,10:00:00,,Scone", SF.BAD_TXN),
        ("2024-03-09,10:00:00,1234567890123456789,Scone", SF.BAD_TXN),
        ("2024-03-09,10:00:00,12,Scone\r", SF.OK),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value string")
    got = [r[0] for r in df.select(SF.line_status(F.col("value"))).collect()]
    assert got == [want for _, want in cases]


def test_sales_rows_keep_item_exactly(spark):
    lines = spark.createDataFrame(
        [("f", 1, "2024-03-09,10:00:00,007, Rye Loaf \r"), ("f", 2, "2024-03-09,10:00:00,7,")],
        "source_file string, line_no bigint, value string")
    got = SF.sales_rows(lines).orderBy("line_no").collect()
    assert [(r.txn_id, r.item) for r in got] == [(7, " Rye Loaf \r"), (7, "")]
    assert str(got[0].sale_date) == "2024-03-09"


field_text = st.text(alphabet=st.sampled_from(list("ab,  ,\r\"x")), max_size=20)


@settings(max_examples=40, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=8))
def test_field_access_matches_str_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = df.select(field_count(F.col("value")), first_field(F.col("value")),
                    nth_field(F.col("value"), 3), split_fields(F.col("value"))).collect()
    for value, row in zip(values, got):
        parts = value.split(",")
        assert row[0] == len(parts)
        assert row[1] == parts[0]
        if len(parts) >= 3:
            assert row[2] == parts[2]
        assert row[3] == parts


# Python 3's repr() is the display rule the text reports follow.
odd_text = st.text(
    alphabet=st.one_of(
        st.sampled_from(list("ab '\"\\\t\n\r\x00\x7f é​ ﻿")),
        st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"]),
    ),
    max_size=12,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(odd_text, min_size=1, max_size=10))
def test_py_quote_matches_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(render.py_quote(F.col("value"))).collect()]
    assert got == [repr(v) for v in values]


def test_report_lines(spark):
    df = spark.createDataFrame([("Rye Loaf ", 3, 20, 7), ("Baker's Dozen", 1, 5, 5)],
                               "item string, n bigint, mx bigint, mn bigint")
    got = [r[0] for r in df.select(render.item_summary_line(F.col("item"), F.col("n"), F.col("mx"), F.col("mn"))).collect()]
    assert got == ["('Rye Loaf ', {'count': [3], 'max': [20], 'min': [7]})",
                   "(\"Baker's Dozen\", {'count': [1], 'max': [5], 'min': [5]})"]
    day = spark.createDataFrame([("2024-03-09", ["a", "it's"])], "d string, items array<string>") \
        .select(render.day_list_line(F.to_date("d"), F.col("items"))).first()[0]
    assert day == "('2024-03-09', ['a', \"it's\"])"


WORD_RE = re.compile(r"[\w']+", re.UNICODE)


def python_words(text):
    # The word rule: runs of letters, digits, underscore and apostrophe as Python 3 sees
    # them; Spark's \p{L}\p{N} class agrees with str.isalnum() on the characters below.
    return WORD_RE.findall(text)


word_text = st.text(alphabet=st.sampled_from(list("abcÉé ß'’_-.,:9٣ \t x²ﬁ🙂DžİΣ")), max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(word_text, min_size=1, max_size=8))
def test_tokens_match_python_regex(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(words.tokens(F.col("line"))).collect()]
    assert got == [python_words(t) for t in texts]


def test_count_line_parse(spark):
    lines = ["hello:3", "  x:12 trailing", "no count here", "a:b:7", ":5", "word:", "é:0"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = df.where(words.count_line_matches(F.col("line"))).select(
        words.count_line_word(F.col("line")), words.count_line_n(F.col("line"))).collect()
    assert [tuple(r) for r in got] == [("hello", 3), ("x", 12), ("a:b", 7), ("é", 0)]


def test_spelling_key(spark):
    variants = ["Rye Loaf", "rye loaf", "Rye Loaf ", '"Rye Loaf"', " \"RYE LOAF\"\r", "Cre\u0300me", "CR\u00c8ME"]
    df = spark.createDataFrame([(v,) for v in variants], "item string")
    got = [r[0] for r in df.select(spelling_key(F.col("item"))).collect()]
    assert got == [_spelling_key(v) for v in variants]
    assert set(got[:5]) == {"rye loaf"}
    assert got[5] == got[6] == unicodedata.normalize("NFC", "crème")


def test_client_key(spark):
    ids = ["c-7F3A9E01", " c-7f3a9e01", "c-7f3a9e01 ", "C-7F3A9E01\t"]
    df = spark.createDataFrame([(v,) for v in ids], "clientid string")
    got = {r[0] for r in df.select(client_key(F.col("clientid"))).collect()}
    assert got == {"c-7f3a9e01"}


def test_sale_hour(spark):
    from crumbline.functions.sales import sale_hour

    times = ["07:05:08", "7:05:08", "08:31", "23:59:59", "00:00:00", "24:00:00", "25:10",
             "12:60:00", "12:30:60", "Time", "", "12:30:00\r", "123:00", "9:5"]
    df = spark.createDataFrame([(t,) for t in times], "sale_time string")
    got = [r[0] for r in df.select(sale_hour(F.col("sale_time"))).collect()]
    assert got == [7, 7, 8, 23, 0, None, None, None, None, None, None, None, None, None]


def test_export_day(spark):
    import datetime as dt

    from crumbline.operators.quality import export_day

    paths = ["exports/2024/03/09/basket-000.csv", "exports/2024/02/30/a.csv", "exports/2024/3/09/a.csv",
             "other/2024/03/09/a.csv", "exports/2024/03/09", "s3://b/exports/2024/03/09/a.csv", "", None]
    df = spark.createDataFrame([(p,) for p in paths], "source_file string")
    got = [r[0] for r in df.select(export_day(F.col("source_file"))).collect()]
    assert got == [dt.date(2024, 3, 9), None, None, None, None, None, None, None]
