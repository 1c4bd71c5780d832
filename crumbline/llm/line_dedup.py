"""Drop the lines that a web site repeats on many of its pages: menus, footers, notices.

A line's frequency counts within its own site only: the pages of a host that hold the line,
divided by all pages of the host. Text that many sites quote stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tables import WHITE, WORD

# Elements whose content no reader sees, and tags that end a line.
_HIDDEN = r"(?is)<(script|style|head|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|article|section|nav|aside|main|footer|header|form|pre|blockquote)\b[^>]*>"
_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&middot;", "·"), ("&copy;", "©"), ("&amp;", "&")]


def html_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, without empty ones. Null gives no lines."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[/!a-zA-Z][^>]*>", "")
    for name, sign in _ENTITIES:
        text = F.replace(text, F.lit(name), F.lit(sign))
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, f"^[{WHITE}]+|[{WHITE}]+$", ""))
    return F.filter(trimmed, lambda line: line != "")


def host(url: Column) -> Column:
    """The lower-case host of a URL, null if it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


# Two pages that agree may be copies; a third one makes a line a part of the site.
FEWEST_PAGES = 3
# The pages of a site are dealt to so many tasks; each gets the site's boilerplate.
SHARES = 16


def boilerplate(lines: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per host, the hashes of lines on more than ``ratio`` of its pages and on at least ``min_pages`` of
    them, or on all pages of a smaller site. ``lines`` has ``host, hashes``, a row per page.

    A page adds its distinct lines once, and Spark sums them before the shuffle. A host has
    fewer such lines than its pages have on average, divided by ``ratio``: the arrays stay short
    on sites of any size.
    """
    totals = lines.groupBy("host").agg(F.count("*").alias("pages"))
    counts = lines.select("host", F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("n"))
    enough = (F.col("n") > F.col("pages") * ratio) & (F.col("n") >= F.least("pages", F.lit(min_pages)))
    frequent = counts.where(F.col("n") >= min(min_pages, FEWEST_PAGES)).join(totals, "host").where(enough)
    return frequent.groupBy("host").agg(F.collect_set("hash").alias("dropped"))


def drop_site_lines(
    pages: DataFrame,
    ratio: float = 0.05,
    min_pages: int = 5,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Every page as text without its site's boilerplate: the columns of ``pages`` but the HTML,
    and ``host, n_lines, n_dropped, text``.

    A line goes that is on more than ``ratio`` of its site's pages and on ``min_pages`` or more; on a site
    with fewer pages, but three at least, one that is on all of them. Lines compare as 64-bit hashes within a host. Pages without a host keep all lines; a null
    page has none. Repeated rows count as pages of their own. Columns of ``pages`` named like a
    result column are replaced.
    """
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    share = F.pmod(F.xxhash64(url, html), F.lit(SHARES)).cast("int")
    read = pages.withColumns({"host": host(url), "lines": html_lines(html), "__share": share})
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    frequent = boilerplate(read.where("host is not null").select("host", hashes.alias("hashes")), ratio, min_pages)
    frequent = frequent.withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("dropped", F.xxhash64(line)), F.lit(False)))
    return (
        read.drop(html_col, "dropped", "text")
        .join(frequent, ["host", "__share"], "left")
        .withColumn("kept_lines", kept)
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dropped", (F.size("lines") - F.size("kept_lines")).cast("long"))
        .withColumn("text", F.array_join("kept_lines", "\n"))
        .drop("lines", "dropped", "kept_lines", "__share")
    )
