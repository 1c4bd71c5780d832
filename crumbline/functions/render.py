"""Render result rows as the text report lines: Python-style quoted keys, tuples, lists.

Quoting follows Python 3 string display: single quotes, or double quotes when the text
holds ' and no "; backslash, the enclosing quote, tab, newline and carriage return are
escaped with a backslash, and the remaining non-printable characters (controls, format and
private-use characters and every space other than ' ') become \\xhh, \\uhhhh or \\Uhhhhhhhh.
Characters that the JVM's Unicode tables don't know, such as new emoji, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python does not print as they are, except the ASCII space.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Z}&&[^ ]]"


def _escape_code_point(ch: Column) -> Column:
    cp = F.ascii(ch)
    digits = F.lower(F.hex(cp))
    return (
        F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def py_quote(text: Column) -> Column:
    """``repr()`` of a Python 3 string, as a column expression."""
    use_double = (F.instr(text, "'") > 0) & (F.instr(text, '"') == 0)
    body = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    body = F.when(use_double, body).otherwise(F.replace(body, F.lit("'"), F.lit("\\'")))
    for raw, shown in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        body = F.replace(body, F.lit(raw), F.lit(shown))
    spelled = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit("(?s)."), 0),
            lambda ch: F.when(ch.rlike(NON_PRINTABLE), _escape_code_point(ch)).otherwise(ch),
        ),
        "",
    )
    body = F.when(body.rlike(NON_PRINTABLE), spelled).otherwise(body)
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, body, quote)


def py_list(items: Column, render=py_quote) -> Column:
    """``[a, b, ...]`` with each element rendered by ``render``; ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(F.transform(items, render), ", "), F.lit("]"))


def key_count_line(key: Column, n: Column) -> Column:
    """``('KEY', N)``."""
    return F.concat(F.lit("("), py_quote(key), F.lit(", "), n.cast("string"), F.lit(")"))


def item_summary_line(item: Column, n_lines: Column, max_txn: Column, min_txn: Column) -> Column:
    """``('ITEM', {'count': [N], 'max': [MAX], 'min': [MIN]})``."""
    return F.concat(
        F.lit("("), py_quote(item),
        F.lit(", {'count': ["), n_lines.cast("string"),
        F.lit("], 'max': ["), max_txn.cast("string"),
        F.lit("], 'min': ["), min_txn.cast("string"),
        F.lit("]})"),
    )


def day_list_line(day: Column, items: Column) -> Column:
    """``('YYYY-MM-DD', ['ITEM', ...])``."""
    return F.concat(F.lit("("), py_quote(F.date_format(day, "yyyy-MM-dd")), F.lit(", "), py_list(items), F.lit(")"))


def word_count_line(word: Column, n: Column) -> Column:
    """``WORD:N``."""
    return F.concat(word, F.lit(":"), n.cast("string"))
