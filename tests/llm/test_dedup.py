import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crumbline.llm import line_dedup, near_duplicates, passage_dedup, repeated_bytes, sentence_dedup
from crumbline.llm.hashing import text_slices

L = repeated_bytes.LENGTH


def brute_force(texts):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + L] for b in bodies for k in range(len(b) - L + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for k in range(len(b) - L + 1):
            if seen[b[k : k + L]] > 1:
                gone[k : k + L] = b"\1" * L
        out.append((bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), sum(map(bool, bytes(gone).split(b"\0")))))
    return sorted(out)


@pytest.mark.parametrize("group", [1, 1 << 14])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_bytes, "GROUP_RUNS", group)
    rng = random.Random(1)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage, other = noise(450), noise(201)
    texts = [noise(300) + passage, passage + noise(90), noise(10) + passage[100:400] + noise(5) + other, other[:200], other[1:], "a" * 700, None, "", noise(L)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == brute_force(texts)


def test_repeated_bytes_of_odd_rows(docs, no_docs):
    got = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert len(got) == docs.count() and {r.doc_id: r.n_removed for r in got}[1] == len(docs.where("doc_id = 1").first().text)
    assert repeated_bytes.remove_repeated_bytes(no_docs).count() == 0


def test_later_sentences_go(docs, no_docs):
    got = {r.doc_id: r for r in sentence_dedup.drop_repeated_sentences(docs).collect()}
    assert got[9].text == "Before. After." and got[9].n_removed == 3
    assert got[None].n_removed == 0 and got[4].text is None
    assert sentence_dedup.drop_repeated_sentences(no_docs).count() == 0


def test_site_lines(spark):
    # Made-up pages: one site repeats a menu, another quotes it once, a small one has it on all pages.
    page = lambda i: f"<head><title>x</title></head><p>Menu</p><script>var t='</p>'</script><p>Text {i} &amp; more</p>"
    rows = [(i, f"http://A.example/{i}", page(i)) for i in range(6)] + [(9, "https://b.example", page(9)), (10, None, None)]
    rows += [(i, "http://c.example", page(i)) for i in (11, 12, 13)] + [(i, "http://d.example", page(i)) for i in (14, 15)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.text, r.n_dropped) for r in line_dedup.drop_site_lines(pages).collect()}
    assert got[3] == ("a.example", "Text 3 & more", 1) and got[9] == ("b.example", "Menu\nText 9 & more", 0) and got[10] == (None, "", 0)
    assert got[12] == ("c.example", "Text 12 & more", 1) and got[15][2] == 0
    assert line_dedup.drop_site_lines(pages.limit(0)).count() == 0


def test_near_duplicates(docs, no_docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got[1] == got[2] == got[3] == 1
    assert all(got[i] == i for i in (4, 5, 6, 7, 9, 10))
    assert near_duplicates.duplicate_classes(no_docs).count() == 0


def brute_classes(texts):
    """The lowest index of the texts that links of weighted Jaccard similarity 0.8 or more hold together.
    Words in one hash bucket count as one word where rarity is concerned."""
    words = [t.split() for t in texts]
    names = sorted({w for ws in words for w in ws})
    hashes = [part.span_hashes(*part.words()[:2]) for part in text_slices(pa.array(names))]
    bucket = dict(zip(names, near_duplicates._word_buckets(np.concatenate(hashes)).tolist(), strict=True))
    seen = Counter(b for ws in words for b in {bucket[w] for w in ws})
    weight = {w: max(-np.log(max(seen[b] / len(texts), near_duplicates.COMMON_SHARE)), 0.1) for w, b in bucket.items()}
    profiles = []
    for ws in words:
        profile = Counter()
        for k in range(len(ws) - 4):
            profile[tuple(ws[k : k + 5])] += sum(weight[w] for w in ws[k : k + 5]) / 5
        profiles.append(profile)
    root = list(range(len(texts)))
    for i, p in enumerate(profiles):
        for j, q in enumerate(profiles[:i]):
            common = (p & q).total()
            if common >= 0.8 * (p.total() + q.total() - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_brute_force(spark):
    # Made up: random words, and copies with a few words changed, so that many pairs are just above or below the threshold.
    rng = random.Random(12)
    texts = []
    for group in range(8):
        base = [f"g{group}w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(15):
            copy = list(base)
            for at in rng.sample(range(150), rng.randint(0, 5)):
                copy[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    got = [r.class_id for r in near_duplicates.duplicate_classes(docs).orderBy("doc_id").collect()]
    want = brute_classes(texts)
    assert 8 < len(set(want)) < len(texts) and got == want


def test_near_duplicates_far_apart_in_a_large_band(spark, monkeypatch):
    # All texts look alike by their samples, so that only comparing them tells which ones are.
    same = F.struct(
        F.array_repeat(F.lit(1).cast("long"), near_duplicates.BANDS).alias("bands"),
        F.unhex(F.repeat(F.lit("07"), near_duplicates.SAMPLES)).alias("samples"),
    )
    monkeypatch.setattr(near_duplicates, "sketches", lambda rarity, text: same)
    monkeypatch.setattr(near_duplicates, "more_samples", lambda rarity, text: F.unhex(F.repeat(F.lit("07"), near_duplicates.MORE_SAMPLES)))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 30)
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    rows = [(i, text(i)) for i in range(100)] + [(1000 + i, text(i) + " more") for i in (5, 60, 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: i - 1000 if i >= 1000 else i for i, _ in rows}


def test_samples_of_long_texts_follow_their_similarity():
    rng = np.random.default_rng(3)
    first, second, common = (rng.integers(0, 1 << 63, 100_000, np.uint64) * np.uint64(2) for _ in range(3))
    texts = [first, second, np.concatenate([first, common]), np.concatenate([second, common])]
    before = np.cumsum([0, *map(len, texts)])
    samples = near_duplicates._samples(np.concatenate(texts), np.full(before[-1], 4.6, np.float32), before)
    share = lambda i, j: (samples[i] == samples[j]).mean()
    assert share(0, 1) < 0.05 and abs(share(0, 2) - 1 / 2) < 0.2 and abs(share(2, 3) - 1 / 3) < 0.2


def test_near_duplicate_found_after_a_failed_comparison(spark, monkeypatch):
    # All samples agree: the last text must be compared with each of the others.
    same = F.struct(
        F.array_repeat(F.lit(1).cast("long"), near_duplicates.BANDS).alias("bands"),
        F.unhex(F.repeat(F.lit("07"), near_duplicates.SAMPLES)).alias("samples"),
    )
    monkeypatch.setattr(near_duplicates, "sketches", lambda rarity, text: same)
    monkeypatch.setattr(near_duplicates, "more_samples", lambda rarity, text: F.unhex(F.repeat(F.lit("07"), near_duplicates.MORE_SAMPLES)))
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(3)]
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[2] + " more")], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == {0: 0, 1: 1, 2: 2, 9: 2}


def test_passages_within_long_sentences_go(spark, docs, no_docs):
    word = lambda name, n: " ".join(f"{name}{k}é" for k in range(n))
    texts = [word("a", 30) + " " + word("p", 80) + " " + word("b", 30), word("c", 9) + "  " + word("p", 80).replace(" ", "\n") + " " + word("d", 9)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    first, second = (r.text for r in passage_dedup.drop_repeated_passages(rows).orderBy("doc_id").collect())
    edge = passage_dedup.PASSAGE - passage_dedup.RUN
    assert first == texts[0] and second.startswith(word("c", 9)) and second.endswith(word("d", 9))
    assert len(second.split()) <= 18 + 2 * edge
    got = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert got[1] == " ".join(f"w{i:03d}" for i in range(400)) and len(got[2].split()) <= 2 * edge and got[4] is None
    assert passage_dedup.drop_repeated_passages(no_docs).count() == 0


def brute_sentences(texts, span=3):
    """Sentences of each text that no later copy of a run of ``span`` covers."""
    split = [re.findall(r"[^.!?\n]+(?:[.!?\n]+\s*|\Z)|[.!?\n]+\s*", t or "") for t in texts]
    seen, out = set(), []
    for parts in split:
        bare, gone = [p.rstrip() for p in parts], set()
        for k in range(len(parts) - span + 1):
            run = tuple(bare[k : k + span])
            gone |= set(range(k, k + span)) if run in seen else set()
            seen.add(run)
        out.append("".join(p for k, p in enumerate(parts) if k not in gone))
    return out


def test_repeated_sentences_equal_brute_force(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["A b. ", "C d! ", "E\n", "F? ", "Gé h.  "], k=rng.randint(0, 9))) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    got = sentence_dedup.drop_repeated_sentences(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == brute_sentences(texts)


def test_no_passage_is_left_twice(spark):
    # Made up: random words around passages that several texts share, some of them cut short.
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [words(90) for _ in range(5)]
    texts = [words(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 30) :] + words(rng.randint(0, 60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = [r.text.split() for r in passage_dedup.drop_repeated_passages(docs).orderBy("doc_id").collect()]
    runs = Counter(tuple(t[k : k + passage_dedup.PASSAGE]) for t in left for k in range(len(t) - passage_dedup.PASSAGE + 1))
    assert max(runs.values()) == 1
    shared = {w for p in passages for w in p}
    assert all(set(before) - shared <= set(after) for before, after in zip(texts, left))
