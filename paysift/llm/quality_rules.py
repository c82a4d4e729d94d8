"""Document quality rules with removal of lines repeated across a host.

Plain counts over the words of each text reject fragments and repetitive
texts. Then lines on too many different documents of a host are taken out, and
a document that loses much of its text that way is rejected as well.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t
from paysift.llm.host_lines import frequent_lines, without_lines

# A line goes when it stands on at least so many documents of a host, however large the host is.
LINE_DOCUMENTS = 20
# A document is depleted when less than this share of its word characters is left. Most
# documents with a repeated line keep over 80 %; the few under 70 % are mainly boilerplate.
MIN_LEFT = 0.7

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list) -> int:
    """Words inside windows of five words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def count_words(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of one text.

    Words are runs of anything but ASCII white space; NULL has none.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        _repeated_words(words),
    )


@pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]))
def text_counts(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_words(x) for x in text], columns=_COUNTS)


def apply_rules(docs: DataFrame, min_documents: int = LINE_DOCUMENTS, min_left: float = MIN_LEFT,
                text: str = "text", host: str = "source") -> DataFrame:
    """Every row of ``docs`` as ``row`` with its counts and verdicts.

    Columns: ``row``, the counts of :func:`count_words`, ``cleaned`` (the text
    without repeated lines), ``base_failed`` (too few words or too many
    repeated ones), ``share_left`` (word characters left by the line removal;
    1.0 for a text without words) and ``kept``. NULL and empty texts fail.
    Equal texts of one host count as one document, NULL hosts as one host.
    """
    rows = without_lines(docs, frequent_lines(docs, text, host, min_documents), text, host)
    rows = rows.withColumn("counts", text_counts(F.col("row").getField(text))).select("row", "cleaned", "removed", "counts.*")
    left = F.length(F.regexp_replace("cleaned", r"[ \t-\r]+", "")) / F.col("word_chars")
    rows = rows.withColumns({
        "share_left": F.when((F.col("removed") > 0) & (F.col("word_chars") > 0), left).otherwise(F.lit(1.0)),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    })
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= min_left))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    return apply_rules(t.read(spark, tables, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "share_left",
    )
