"""Words of free text and ``word:count`` result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, Unicode numbers, underscore or ASCII apostrophe.
WORD = r"[\p{L}\p{N}_']+"

# White space as Python's str.isspace() sees it: Unicode White_Space plus U+001C..U+001F.
SPACE = r"\p{IsWhite_Space}\x{1c}-\x{1f}"

# In the first run of non-space characters that has one, the last ':' with a character
# of the run before it and an ASCII digit after it; group 1 is the word, group 2 the count.
COUNT_LINE = rf"([^{SPACE}]+):([0-9]+)"


def tokens(text: Column) -> Column:
    """Words of ``text`` in order, repeats kept; an empty array when there are none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def count_line_matches(line: Column) -> Column:
    return line.rlike(COUNT_LINE)


def count_line_word(line: Column) -> Column:
    return F.regexp_extract(line, COUNT_LINE, 1)


def count_line_n(line: Column) -> Column:
    """The count, null if it doesn't fit a bigint."""
    return F.regexp_extract(line, COUNT_LINE, 2).try_cast("bigint")
