import numpy as np
from pyspark.sql import functions as F

from crumbline.llm import language_id, queries


def test_slopes_equal_small_steps(monkeypatch):
    monkeypatch.setattr(language_id, "STATES", 3)
    monkeypatch.setattr(language_id, "STEPS", 0)
    words = [b"abcd", b"ba", b"c", b"a longer word than one piece"]
    model = language_id.train(words, np.ones((4, 2)), ["x", "y"])
    model.weights = [w.astype(np.float64) for w in model.weights]
    data, edges = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    codes, sizes, word = language_id._pieces(data, edges[:-1], edges[1:])
    assert sorted(sizes.tolist()) == [1, 2, 4, 8, 20]
    shares = np.array([[0.9, 0.1], [0.2, 0.8], [0.5, 0.5], [1.0, 0.0]])[word]

    def error():
        logs = model.place_logs(codes, sizes)
        inside = np.arange(codes.shape[1]) < sizes[:, None]
        return -((logs * shares[:, None]).sum(axis=2) * inside / sizes[:, None]).sum() / len(codes)

    rng = np.random.default_rng(0)
    for weights, slopes in zip(model.weights, model.slopes(codes, sizes, shares)):
        used = np.argwhere(np.abs(slopes) > 1e-4)
        for at in map(tuple, used[rng.choice(len(used), 5)]):
            before = weights[at]
            weights[at] = before + 1e-3
            above = error()
            weights[at] = before - 1e-3
            assert abs((above - error()) / 2e-3 - slopes[at]) < 1e-4 + 0.01 * abs(slopes[at])
            weights[at] = before


def test_languages_of_texts_not_learned_from(spark, sf001):
    docs = queries.read_documents(spark, sf001)
    found = queries.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 100


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 150)
    # Made up: two languages with letters of their own.
    learn = spark.createDataFrame([(i, "abba baab ab", "x") for i in range(9)] + [(i + 9, "ÖLÉ löé éö", "y") for i in range(9)] + [(None, "q", "x"), (99, None, "x"), (98, "q", None)],
                                  "doc_id long, text string, lang string")
    model = language_id.fit(learn)
    assert model.languages == ["x", "y"]
    rows = [(1, "ab " * 100_000, "clash"), (2, None, None), (3, "", None), (4, "12 .. 7", None), (5, "löé", None), (5, "löé", None), (6, "ab" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = sorted((r.doc_id, r.lang_pred, 0 <= r.score <= 1) for r in language_id.predict(docs, model).collect())
    assert got == [(1, "x", True), (2, "und", True), (3, "und", True), (4, "und", True), (5, "y", True), (5, "y", True), (6, "x", True)]
    assert language_id.predict(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in language_id.predict(docs, language_id.fit(learn.limit(0))).collect()} == {"und"}
