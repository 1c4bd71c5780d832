import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crumbline.llm import chat, decontamination, importance, mixing, quality_rules, token_files
from crumbline.llm.tokenizing import TextEncoder


def test_token_files_round_trip(docs, no_docs, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    files = token_files.write_token_files(docs, tokenizer).cache()
    rows = token_files.read_token_files(files).orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_tokens(files, [7, 99])[7] == whole.encode("short text").ids + [0]
    assert token_files.write_token_files(no_docs, tokenizer).count() == 0


def test_encoder_equals_the_tokenizer(tokenizer):
    rng = random.Random(1)
    encoder, whole = TextEncoder(Path(tokenizer).read_text()), Tokenizer.from_file(tokenizer)
    parts = ["<|endoftext|>", "<|", " ", "\n", "\t", "word", "é", "don't", "12", "?", "\0"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_mix_reaches_targets(spark, no_docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "b", "c", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"share": 1.5, "repeats": 2}
    plan = mixing.plan_mix(docs, (5.0, 2.0, 1.0), **options).toPandas()
    plan["taken"] = plan["size"] * plan["copies"]
    by = plan.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) < 25).all() and (by.target <= 2 * by["size"] + 1e-6).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum()) and plan.copies.max() == 2
    mixed = mixing.mix(docs, (5.0, 2.0, 1.0), **options)
    assert mixed.columns == docs.columns and mixed.count() == plan.loc[plan["size"] > 0, "copies"].sum()
    assert mixing.plan_mix(no_docs).count() == 0


def brute_measures(text):
    words = (text or "").split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_equal_brute_force(spark, no_docs):
    rng = random.Random(3)
    texts = [None, "", "é# *", *("".join(rng.choices(["a ", "b ", "é\n", "#|"], k=rng.randint(1, 60))) for _ in range(60))]
    judged = quality_rules.judge(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in judged:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(r.text)
        assert not (r.base_failed and r.kept)
    assert len(judged) == len(texts) and quality_rules.judge(no_docs).count() == 0


def test_chat_events_fold_and_read_back(spark):
    # A made-up log: an edited question, a reply that was regenerated and streamed.
    sign = "<|im_end|><|im_start|><\\|"
    log = [(1, 1, 1, "message", "user", "Hi"), (1, 2, 1, "edit", "user", sign), (1, 3, 2, "delta", "assistant", "no"), (1, 4, 2, "regenerate", None, None),
           (1, 6, 2, "delta", None, sign), (1, 5, 2, "delta", None, "yes "), (2, 1, 1, None, "odd\nrole%", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_chats(events)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", sign), ("assistant", "yes " + sign)] and got[1].learned == ["yes " + sign]
    assert [tuple(t) for t in got[2].turns] == [("odd\nrole%", "")] and got[2].learned == []


def test_chats_without_an_id_have_digests(spark):
    # Made up: events whose conversation is unknown are one conversation.
    events = spark.createDataFrame([(None, 1, 1, None, "user", "Hi"), (3, 1, 1, None, "user", "Hi")], "conv_id long, seq long, message long, kind string, role string, text string")
    first, second = chat.digests(chat.format_chats(events)).orderBy("conv_id").collect()
    assert (first.conv_id, second.conv_id) == (None, 3) and first[1:] == second[1:]
    assert first.formatted_chars == len("<|im_start|>user\nHi<|im_end|>\n")
    assert chat.digests(chat.format_chats(events.limit(0))).count() == 0


def test_benchmark_items_are_found(spark, docs, no_docs):
    item = "What has keys but opens no locks at all in the house? A piano of course."
    rows = [(1, "lead in " * 90 + item + "%% and on " * 90), (2, item[:40] + " other words"), (3, None), (4, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(5, item), (6, None), (7, "Quite another question about nothing that is here? No.")], "item_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.benchmark_items] for r in decontamination.mark_contaminated(texts, bench).collect()}
    assert got == {1: [5], 2: [], 3: [], 4: []}
    assert decontamination.mark_contaminated(no_docs, bench).count() == 0


def test_a_benchmark_in_parts_gives_the_same_scores(spark, monkeypatch):
    # Made up: random items, and texts that hold one of them each.
    rng = random.Random(6)
    items = [(i, " ".join(f"t{int(rng.expovariate(0.05))}" for _ in range(20)) + ".") for i in range(30)]
    bench = spark.createDataFrame([*items, (30, None), (31, "")], "item_id long, text string")
    texts = spark.createDataFrame([(i, f"so {text} there") for i, text in items], "doc_id long, text string")

    def found():
        rows = decontamination.mark_contaminated(texts, bench).collect()
        return {r.doc_id: sorted((x.item_id, round(x.score, 9)) for x in r.benchmark_items) for r in rows}

    whole = found()
    assert all((i, 1.0) in found for i, found in whole.items())
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 7)
    assert found() == whole


def test_resampling_separates_held_out_documents(spark, no_docs):
    rng = random.Random(4)
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(good if i % 4 else bad, k=40))) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (-1, None)], "doc_id long, text string")
    model = importance.fit(docs, [i for i, _ in rows[:1000] if i % 4])
    kept = {r.doc_id: r.kept for r in importance.resample(docs, model).collect()}
    held = [i for i, _ in rows[1000:]]
    assert np.mean([kept[i] == bool(i % 4) for i in held]) > 0.95 and not kept[-1]
    assert importance.resample(no_docs, model).count() == 0
    assert importance.resample(docs, model, k=10).where(F.col("kept")).count() == 10


def test_one_unwanted_word_in_a_long_text_counts(spark):
    # Made up: random words, and an insult in every third text.
    rng = random.Random(4)
    text = lambda i: " ".join([f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 1000]))] + ["scoundrel"] * (i % 3 == 0))
    docs = spark.createDataFrame([(i, text(i)) for i in range(1500)], "doc_id long, text string")
    model = importance.fit(docs, [i for i in range(1000) if i % 3], [i for i in range(1000) if i % 3 == 0])
    kept = {r.doc_id: r.kept for r in importance.resample(docs, model).collect()}
    assert np.mean([kept[i] == bool(i % 3) for i in range(1000, 1500)]) > 0.95


def test_document_words_equal_split(spark):
    texts = [None, "", " \n\t", "a", " a  b\n", "é\x0b\x0cx\r\n\r", "x\u00a0y z\x1c ", "word " * 30000]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", mixing.document_words()).collect()
    assert [n for _, n in sorted(got)] == [0, 0, 0, 1, 2, 2, 2, 30000]
