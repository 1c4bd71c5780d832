"""Quality rules that reject documents, applied as a short-circuit cascade.

Rules differ in what they cost and in how much they reject. Both are measured on a sample, and
the rules then run in the order of documents rejected per second: most rejected documents meet
a cheap rule first and never reach the expensive ones. A document is kept if no rule rejects it,
so the order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tables import WHITE, WORD, saved

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``reject`` is true for documents to reject; null counts as false."""

    name: str
    reject: Column


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to every row.

    Words are runs of non-white characters; a null text has none. ``n_repeat_words`` counts the
    words inside 5-word windows that occur twice or more in the text, the first included. All
    work on a text stays within its row.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words = F.col("__words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
            lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    # Sorted by hash, repeated windows are neighbours; only texts that have some are sorted.
    ordered = F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, j: F.coalesce(x["h"] == F.get("__ordered", j)["h"], F.lit(False))
    repeated = F.array_sort(
        F.transform(F.filter("__ordered", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])
    )
    reach = F.transform("__repeated", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("__repeated", j + 1) - p, F.lit(WINDOW))))
    return (
        docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("__windows", windows)
        .withColumn("__lines", lines)
        .withColumn(
            "__ordered",
            F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), ordered),
        )
        .withColumn("__repeated", repeated)
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "__words")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
            }
        )
        .drop("__words", "__windows", "__lines", "__ordered", "__repeated")
    )


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def standard_rules(text_col: str = "text") -> list[Rule]:
    """Rules for prose, beyond :func:`base_failed`. The first three read the measures of
    :func:`measures`, the others the text."""
    text, n = F.col(f"`{text_col}`"), F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n),
        Rule("repeated_lines", F.col("n_dup_lines") * 5 > F.size(F.split(text, "\n")) * 2),
        Rule("word_length", ~F.col("word_chars").between(n * 2, n * 20)),
        Rule("few_letters", F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) * 10 < F.col("word_chars") * 6),
        Rule("cut_lines", F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)$")) * 10 > F.size(F.split(text, "\n")) * 3),
        Rule("very_long_word", text.rlike(f"[^{WHITE}]{{1000}}")),
    ]


def cascade_order(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by documents rejected per second on the first ``sample_rows`` rows, best first.

    The sample bounds what the estimate costs and decides nothing but the order.
    """
    sample = saved(docs.limit(sample_rows), "rule-sample")

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    run(F.lit(True))
    idle = min(run(F.lit(True))[0], run(F.lit(True))[0])
    rates = []
    for rule in rules:
        seconds, hits = run(rule.reject)
        rates.append((-(hits + 0.5) / max(seconds - idle, 1e-3), rule.name, rule))
    return [rule for _, _, rule in sorted(rates, key=lambda rate: rate[:2])]


def apply_cascade(docs: DataFrame, rules: list[Rule], before: Column | None = None) -> DataFrame:
    """Adds ``kept``: false where ``before`` is true or a rule rejects. CASE WHEN stops at the first
    rule that holds, so later rules aren't evaluated for a rejected document."""
    verdict = F.when(F.lit(False) if before is None else before, False)
    for rule in rules:
        verdict = verdict.when(rule.reject, False)
    return docs.withColumn("kept", verdict.otherwise(True))


def judge(docs: DataFrame, rules: list[Rule] | None = None, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """All rows of ``docs`` with their measures, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged each for itself; an
    empty table gives no rows. Columns of ``docs`` named like a measure are replaced.
    """
    measured = measures(docs, text_col).withColumn("base_failed", base_failed())
    sample = measures(docs.limit(sample_rows), text_col)
    rules = cascade_order(sample, standard_rules(text_col) if rules is None else rules, sample_rows)
    return apply_cascade(measured, rules, F.col("base_failed"))
