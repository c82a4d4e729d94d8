"""Removal of boilerplate lines by their frequency relative to the site.

Pages are grouped by host; the number of pages that contain a line is divided
by the host's number of pages, and lines above a ratio are dropped. DataFrame
functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import tables as t
from paysift.llm.host_lines import frequent_lines, without_lines

# A line is boilerplate when at least this share of its host's pages has it ...
BOILERPLATE_RATIO = 0.05
# ... and at least this many pages: on a host of few pages a ratio says little.
MIN_PAGES = 10
# Long lines don't recur by chance, so far fewer pages tell.
LONG_RATIO = 0.001
LONG_MIN_PAGES = 5


def drop_boilerplate(docs: DataFrame, ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES,
                     long_ratio: float = LONG_RATIO, long_min_pages: int = LONG_MIN_PAGES,
                     text: str = "text", host: str = "source") -> DataFrame:
    """Every row of ``docs`` as ``row``, its ``cleaned`` text and how many lines were ``removed``.

    Lines compare without case and with white space collapsed; blank lines are
    never boilerplate. Equal texts of one host count as one page. A text of
    boilerplate only becomes ``''``; a NULL text stays NULL; a NULL host is the
    host ``''``. Repeated rows are all kept.
    """
    return without_lines(docs, frequent_lines(docs, text, host, min_pages, ratio, long_min_pages, long_ratio), text, host)


def cleaned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without its source's boilerplate: ``doc_id, text, n_removed_lines``."""
    out = drop_boilerplate(t.read(spark, tables, "documents"))
    return out.select("row.doc_id", F.col("cleaned").alias("text"), F.col("removed").alias("n_removed_lines"))
