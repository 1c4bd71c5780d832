"""Tell the language of texts with a small recurrent network over bytes.

Two gated recurrent layers read a word, one from its first byte and one from its last. At every byte,
both states together give a probability for each language. A word's mean log probabilities are added
up over a text's words.

The state starts anew at each word, so a word gives the same numbers wherever it stands, and each
distinct word of a batch is read only once. The network is trained by backpropagation through time,
on the most frequent words of a sample of texts and how they are spread over the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.llm.hashing import TextSlice, text_slices

UNKNOWN = "und"
# States per direction. Longer words are read in pieces of PIECE bytes.
STATES, PIECE = 8, 20
# Pieces read together, so that their states stay in a core's cache, and words whose numbers a task keeps.
GROUP, KEPT_WORDS = 2048, 1 << 18
STEPS, BATCH, RATE = 1200, 384, 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of each piece of the words, longest piece first, with its length and word."""
    counts = -(-(ends - starts) // PIECE)
    word = np.repeat(np.arange(len(starts)), counts)
    begin = starts[word] + PIECE * (np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts))
    sizes = np.minimum(ends[word] - begin, PIECE)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes, word = begin[order], sizes[order], word[order]
    at = begin[:, None] + np.arange(sizes[0] if len(sizes) else 0)
    return data[np.minimum(at, len(data) - 1)], sizes, word


def _turned(sizes: np.ndarray, width: int) -> np.ndarray:
    """For each place of a piece, the place as counted from its end."""
    return np.maximum(sizes[:, None] - 1 - np.arange(width), 0)


class Reader:
    """One direction. Pieces come longest first, so that those still being read are the first ones."""

    def __init__(self, inputs: np.ndarray, states: np.ndarray):
        self.inputs, self.states = inputs, states

    def read(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list]:
        """The state after each byte, and what :meth:`learn` needs."""
        h = self.states.shape[0]
        out = np.zeros((codes.shape[1] + 1, len(codes), h), np.float32)
        steps = []
        for t in range(codes.shape[1]):
            n = int(np.searchsorted(-sizes, -t))
            before = out[t - 1, :n]
            x, g = self.inputs[codes[:n, t]], before @ self.states
            gates = _sigmoid(x[:, : 2 * h] + g[:, : 2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h :] + reset * g[:, 2 * h :])
            out[t, :n] = new + keep * (before - new)
            steps.append((n, before, keep, reset, new, g[:, 2 * h :]))
        return out[:-1], steps

    def learn(self, codes: np.ndarray, steps: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of ``inputs`` and ``states``, given those of the states after each byte."""
        d_inputs, d_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        d = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            n, before, keep, reset, new, g = steps[t]
            d_out = d[:n] + slopes[t, :n]
            d_new = d_out * (1 - keep) * (1 - new * new)
            d_keep = d_out * (before - new) * keep * (1 - keep)
            d_reset = d_new * g * reset * (1 - reset)
            d_g = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_states += before.T @ d_g
            seen = np.zeros((256, n), np.float32)
            seen[codes[:n, t], np.arange(n)] = 1
            d_inputs += seen @ np.concatenate([d_keep, d_reset, d_new], axis=1)
            d[:n] = d_out * keep + d_g @ self.states.T
        return d_inputs, d_states


@dataclass
class LanguageModel:
    """``languages`` and the network's weights: for each direction those of bytes and states, then the
    output's for both directions and its offsets."""

    languages: list[str]
    weights: list[np.ndarray]

    def place_logs(self, codes: np.ndarray, sizes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log probability of each language at each byte of some pieces: piece, place, language."""
        ahead, back = Reader(*self.weights[:2]), Reader(*self.weights[2:4])
        turned = _turned(sizes, codes.shape[1])
        rows = np.arange(len(codes))[:, None]
        turned_codes = codes[rows, turned]
        left, left_steps = ahead.read(codes, sizes)
        right, right_steps = back.read(turned_codes, sizes)
        both = np.concatenate([left.transpose(1, 0, 2), right[turned, rows]], axis=2)
        logits = both @ self.weights[4] + self.weights[5]
        logits -= logits.max(axis=2, keepdims=True)
        if keep is not None:
            keep.update(ahead=ahead, back=back, turned=turned, turned_codes=turned_codes, left=left_steps, right=right_steps, both=both)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))

    def slopes(self, codes: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> list[np.ndarray]:
        """How the mean error changes with each weight, for pieces whose languages have these ``shares``."""
        seen: dict = {}
        logs = self.place_logs(codes, sizes, seen)
        inside = np.arange(codes.shape[1]) < sizes[:, None]
        error = (np.exp(logs) - shares[:, None]) * (inside / (sizes[:, None] * np.float32(len(codes))))[:, :, None].astype(np.float32)
        h = self.weights[1].shape[0]
        flat = error.reshape(-1, error.shape[2])
        d_both = error @ self.weights[4].T
        d_right = np.zeros((codes.shape[1], len(codes), h), np.float32)
        piece, place = np.nonzero(inside)
        d_right[seen["turned"][piece, place], piece] = d_both[piece, place, h:]
        left = seen["ahead"].learn(codes, seen["left"], d_both[:, :, :h].transpose(1, 0, 2))
        right = seen["back"].learn(seen["turned_codes"], seen["right"], d_right)
        return [*left, *right, seen["both"].reshape(-1, 2 * h).T @ flat, flat.sum(axis=0)]

    def word_logs(self, part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The mean log probability of each language over the bytes of each word."""
        out = np.zeros((len(starts), len(self.languages)))
        codes, sizes, word = _pieces(part.data, starts, ends)
        for k in range(0, len(codes), GROUP):
            some = slice(k, k + GROUP)
            width = sizes[k]
            logs = self.place_logs(codes[some, :width], sizes[some])
            logs[np.arange(width) >= sizes[some, None]] = 0
            np.add.at(out, word[some], logs.sum(axis=1))
        return out / (ends - starts)[:, None]


class WordMemory:
    """Numbers of words that were read before, by hash. It starts anew when it is full."""

    def __init__(self, model: LanguageModel):
        self.model, self.hashes, self.logs = model, np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))

    def word_logs(self, part: TextSlice, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """:meth:`LanguageModel.word_logs` for distinct words in order of their ``hashes``."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        out = np.empty((len(hashes), len(self.model.languages)))
        out[known], new = self.logs[at[known]], ~known
        out[new] = self.model.word_logs(part, starts[new], ends[new])
        if len(self.hashes) + new.sum() > KEPT_WORDS:
            self.hashes, self.logs = hashes, out
        else:
            self.hashes, self.logs = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.logs, at[new], out[new], axis=0)
        return out


def train(words: list[bytes], counts: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """A model of ``words`` that occur ``counts`` times in each language (a row per word)."""
    rng = np.random.default_rng(seed)
    h, k = STATES, len(languages)
    weight = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    model = LanguageModel(languages, [weight(256, 3 * h, scale=0.5), weight(h, 3 * h, scale=0.25), weight(256, 3 * h, scale=0.5),
                                      weight(h, 3 * h, scale=0.25), weight(2 * h, k, scale=0.25), np.zeros(k, np.float32)])
    if not words:
        return model
    # Shares as if all languages had as much text, with doubt about rare words.
    rates = counts / np.maximum(counts.sum(axis=0), 1)
    shares = ((rates + 1e-6) / (rates + 1e-6).sum(axis=1, keepdims=True)).astype(np.float32)
    chance = np.sqrt(rates.sum(axis=1))
    data = np.frombuffer(b"".join(words), np.uint8)
    edges = np.cumsum([0, *map(len, words)])
    codes, sizes, word = _pieces(data, edges[:-1], edges[1:])
    chance = chance[word] / chance[word].sum()
    mean, square = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        some = np.sort(rng.choice(len(codes), BATCH, p=chance))
        slopes = model.slopes(codes[some, : sizes[some[0]]], sizes[some], shares[word[some]])
        rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for w, m, v, d in zip(model.weights, mean, square, slopes):
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, lang = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
        for part in text_slices(batch.column(1), lower=True):
            starts, ends, bounds = part.core_words()
            _, first, word = np.unique(part.span_hashes(starts, ends), return_index=True, return_inverse=True)
            row = np.repeat(np.arange(part.first, part.first + len(part)), np.diff(bounds))
            pairs, n = np.unique(word * len(langs) + lang[row], return_counts=True)
            body, at = part.data.tobytes(), first[pairs // len(langs)]
            words = [body[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.record_batch([pa.array(langs[pairs % len(langs)].tolist(), pa.string()), pa.array(words, pa.binary()), pa.array(n)], names=["lang", "word", "n"])


def fit(docs: DataFrame, texts: int = 1000, words: int = 5000, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn the languages named in ``docs`` from up to ``texts`` texts of each, chosen by a hash of their id,
    and the ``words`` most frequent words in them. Rows without a language, text or id are left out."""
    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    named = named.where("lang IS NOT NULL AND text IS NOT NULL AND id IS NOT NULL")
    first = lambda *order: F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen = named.select("id", "lang").withColumn("k", first(F.xxhash64("id"), "id")).where(F.col("k") <= texts).select("id").distinct()
    counted = named.join(chosen, "id", "left_semi").select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n long")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    top = counted.withColumn("k", first(F.col("n").desc(), "word")).where(F.col("k") <= words).select("lang", "word", "n").toPandas()
    languages = sorted(named.select("lang").distinct().toPandas()["lang"])
    known = {w: k for k, w in enumerate(sorted(set(map(bytes, top["word"]))))}
    counts = np.zeros((len(known), len(languages)))
    for lang, word, n in top.itertuples(index=False):
        counts[known[bytes(word)], languages.index(lang)] = n
    return train(list(known), counts, languages)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's probability.

    All of a text counts. Null texts and those without a letter are ``und`` with a score of 0, all texts
    are if the model knows no language. Columns named like the new ones are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col(f"`{text_col}`")

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = WordMemory(known.value)
        for texts in batches:
            yield tell(texts, memory)

    def tell(texts: pa.Array, memory: WordMemory) -> pa.Array:
        languages = memory.model.languages
        sums = np.zeros((len(texts), len(languages)))
        for part in text_slices(texts, lower=True):
            starts, ends, bounds = part.core_words()
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                hashes, first, word = np.unique(part.span_hashes(starts, ends), return_index=True, return_inverse=True)
                logs = memory.word_logs(part, hashes, starts[first], ends[first])
                sums[part.first + filled] = np.add.reduceat(logs[word], bounds[filled])
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array([languages[k] for k in best.tolist()], pa.string()), pa.array(score)], ["lang", "score"])

    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    found = docs.withColumn("__found", F.arrow_udf(find, "struct<lang: string, score: double>")(text))
    letters = text.rlike(r"\p{L}")
    value = lambda name, other: F.when(letters, F.col("__found")[name]).otherwise(F.lit(other))
    return found.withColumn("lang_pred", value("lang", UNKNOWN)).withColumn("score", value("score", 0.0)).drop("__found")


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
