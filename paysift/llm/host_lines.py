"""How often each line occurs on the pages of its host.

Shared by the operators that remove repeated lines. A host is any text column
that names the origin of a page; NULL counts as the host ``''``. Pages with the
same text on one host count once, so plain copies of a page don't turn its own
lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import staged, whole_row

# Stands for the page itself among its lines, so one count gives both totals.
_PAGE = 0
# Lines of so many characters don't recur by chance.
LONG = 30
# Lines on at least one in so many pages of a host are kept in one array for the host, others are joined.
COMMON = 5000


def _hash(line: Column) -> Column:
    """63-bit hash of a normalised line; the lowest bit tells whether the line is long."""
    return F.xxhash64(line).bitwiseAND(F.lit(-2).cast("long")).bitwiseOR((F.length(line) >= LONG).cast("long"))


def line_hash(line: Column) -> Column:
    """Hash of a line, lower-cased and with runs of white space as one space."""
    return _hash(F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")))


def _page_lines(text: Column) -> Column:
    """Distinct hashes of a page's non-blank lines (normalised as in :func:`line_hash`)."""
    flat = F.trim(F.regexp_replace(F.lower(text), r"[\s&&[^\n]]+", " "))
    lines = F.filter(F.split(flat, " ?\n ?"), lambda line: line != "")
    return F.array_distinct(F.transform(lines, _hash))


def _host(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit("")).alias("line_host")


def _page(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("page"), F.length(text).alias("size")]


def frequent_lines(docs: DataFrame, text: str, host: str, min_pages: int, share: float = 0.0,
                   long_min_pages: int | None = None, long_share: float | None = None) -> DataFrame:
    """Per host, the hashes of lines on at least ``min_pages`` of its pages and ``share`` of them.

    Long lines can have limits of their own. Returns ``line_host``, ``line`` and
    ``common``, whether at least one in ``COMMON`` pages of the host has the
    line. Counts combine before the shuffle, so neither a large host nor a
    common line gathers rows in one task.
    """
    long = F.col("line").bitwiseAND(F.lit(1)) == 1
    least = F.when(long, min_pages if long_min_pages is None else long_min_pages).otherwise(min_pages)
    part = F.when(long, share if long_share is None else long_share).otherwise(share)
    pages = docs.select(
        _host(host), *_page(text), _page_lines(F.coalesce(text, F.lit(""))).alias("lines")
    ).dropDuplicates(["line_host", "page", "size"])
    counts = (
        pages.select("line_host", F.explode(F.concat(F.array(F.lit(_PAGE).cast("long")), "lines")).alias("line"))
        .groupBy("line_host", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where((F.col("pages") >= least) | (F.col("line") == _PAGE))
    )
    counts = staged(counts, "line-counts")
    totals = counts.where(F.col("line") == _PAGE).select("line_host", F.col("pages").alias("host_pages"))
    found = (
        counts.where(F.col("line") != _PAGE)
        .join(totals, "line_host")
        .where((F.col("pages") >= least) & (F.col("pages") >= part * F.col("host_pages")))
    )
    return staged(found.select("line_host", "line", (F.col("pages") * COMMON >= F.col("host_pages")).alias("common")), "frequent-lines")


def without_lines(docs: DataFrame, frequent: DataFrame, text: str, host: str) -> DataFrame:
    """Rows of ``docs`` as ``row`` with ``cleaned`` text and the number of lines ``removed``.

    A text without frequent lines stays as it is; a NULL text stays NULL. A
    host's array of common lines has at most ``COMMON`` times its mean number of
    lines per page, however many pages the host has.
    """
    common = staged(frequent.where("common").groupBy("line_host").agg(F.collect_set("line").alias("frequent")), "common-lines")
    packed = docs.select(whole_row(docs), _host(host), *_page(text)).join(common, "line_host", "left")
    others = frequent.where(~F.col("common")).select("line_host", "line")
    if others.isEmpty():
        packed = packed.withColumn("others", F.lit(None).cast("array<long>"))
    else:
        lines = docs.select(_host(host), *_page(text), F.explode(_page_lines(F.col(text))).alias("line"))
        held = lines.join(others, ["line_host", "line"]).groupBy("line_host", "page", "size").agg(F.collect_set("line").alias("others"))
        packed = packed.join(staged(held, "page-lines"), ["line_host", "page", "size"], "left")
    body, none = F.col("row").getField(text), F.array().cast("array<long>")
    packed = packed.select("row", F.concat(
        F.when(F.col("frequent").isNotNull() & body.isNotNull(), F.array_intersect(_page_lines(body), "frequent")).otherwise(none),
        F.coalesce("others", none),
    ).alias("hits"))
    kept = F.filter(F.split(body, "\n"), lambda line: ~F.array_contains(F.col("hits"), line_hash(line)))
    kept = F.when(F.size("hits") > 0, kept)
    return packed.select(
        "row",
        F.when(kept.isNull(), body).otherwise(F.array_join(kept, "\n")).alias("cleaned"),
        F.when(kept.isNull(), F.lit(0)).otherwise(F.size(F.split(body, "\n")) - F.size(kept)).alias("removed"),
    )
