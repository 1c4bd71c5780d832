import random
import re
from collections import Counter, defaultdict

import pytest

from crumbline.llm import collocations
from tests.helpers import rows


def brute_force(docs, min_count, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot", [False, True])
def test_collocations_equal_brute_force(spark, monkeypatch, hot):
    if hot:  # Nearly all leading words are too many for a task, and batches are small.
        monkeypatch.setattr(collocations, "ROUTE_SUFFIXES", 512)
        monkeypatch.setattr(collocations, "BATCH_WORDS", 700)
        monkeypatch.setattr(collocations, "SAMPLED", 8)
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "B", "b", "é", "É", "to be", "x y z x y z", "ab", "c-d", " ", "\x1f"])
    text = lambda n: "".join(word() + rng.choice([" "] * 8 + ["\t", ". ", ",", "\n", "\r\n", " ; ", ""]) for _ in range(n))
    docs = [(rng.choice(["en", "de", None]), text(rng.choice([0, 1, 5, 60]))) for _ in range(150)]
    docs += [("en", None), (None, ""), ("fr", "one two"), ("en", text(3000)), ("de", "a b"), ("de", "c")] + [("en", "x y z w v u")] * 9
    frame = spark.createDataFrame([(l, t, i) for i, (l, t) in enumerate(docs)], "lang string, text string, phrase long").repartition(3)
    got = rows(collocations.collocations(frame, min_count=7, most=40))
    assert got == brute_force(docs, 7, 40)
    assert len(got) > 60


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([(None, None), ("en", " . ")], "lang string, text string"), 1).count() == 0
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
