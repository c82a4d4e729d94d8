"""Documents that hold benchmark items, by SimHashes of item-sized windows.

A shingle that a document shares with an item lines the two up and gives a window of
the item's length; a window without a common shingle has a similarity of 0. Windows
and items have 64-bit SimHashes of their five-word shingles. Each window is compared
with the item that lined it up: if their SimHashes are within a radius of each other,
the weighted share of common shingles decides. So the work grows with the shared
shingles, not with windows times items. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import tables as t

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ in 10 of 64 bits on average, and hardly ever in more than 20.
RADIUS = 20


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` may need it for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words (letters and digits, without case); none for a shorter text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return _with(words, lambda words: F.when(
        F.size(words) >= SHINGLE,
        F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1), lambda at: F.xxhash64(F.slice(words, at, F.lit(SHINGLE)))),
    ).otherwise(F.array().cast("array<long>")))


def sim_hash(shingles: Column) -> Column:
    """Bit by bit, what the majority of the shingles' hashes has; a repeated shingle votes each time."""
    def votes(place: Column) -> Column:
        return F.size(F.filter(shingles, lambda h: F.getbit(h, place) == 1))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, place: F.shiftleft(bits, 1).bitwiseOR((2 * votes(place) > F.size(shingles)).cast("long")),
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Common shingles divided by all, each weighted by how often it occurs."""
    def times(shingles: Column, h: Column) -> Column:
        return F.size(F.filter(shingles, lambda other: other == h))

    common = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, h: total + F.least(times(a, h), times(b, h))
    )
    return common / (F.size(a) + F.size(b) - common)


def leaked_items(docs: DataFrame, items: DataFrame, text: str = "text", radius: int = RADIUS,
                 similarity: float = SIMILARITY) -> DataFrame:
    """``fingerprint, items``: the items that a text holds; texts without one are absent.

    ``items`` has ``item_id`` and ``text``. Items of fewer than five words have
    no shingle and are never found.
    """
    known = t.staged(
        items.select("item_id", shingle_hashes(F.col("text")).alias("item_shingles")).where("size(item_shingles) > 0")
        .withColumns({"item_print": sim_hash(F.col("item_shingles")), "item": F.monotonically_increasing_id()}), "item-prints",
    )
    spots = known.select("item", F.posexplode("item_shingles").alias("offset", "hash")).distinct()
    texts = docs.select(F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("fingerprint"), shingle_hashes(F.col(text)).alias("shingles"))
    stretches = (
        texts.select("fingerprint", F.posexplode("shingles").alias("at", "hash"))
        .join(t.staged(spots, "item-shingles"), "hash")
        .select("fingerprint", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "item").distinct()
        .groupBy("fingerprint").agg(F.collect_list(F.struct("start", "item")).alias("stretches"))
    )
    stretches = t.staged(stretches, "stretches")
    windows = (
        texts.join(stretches, "fingerprint").dropDuplicates(["fingerprint"])
        .select("fingerprint", "shingles", F.explode("stretches").alias("stretch"))
        .join(known, F.col("stretch.item") == known["item"])
        .select("fingerprint", "item_id", "item_shingles", "item_print",
                F.slice("shingles", F.col("stretch.start") + 1, F.size("item_shingles")).alias("window"))
    )
    return (
        t.staged(windows.distinct(), "windows")
        .where(F.bit_count(sim_hash(F.col("window")).bitwiseXOR(F.col("item_print"))) <= radius)
        .where(weighted_similarity(F.col("window"), F.col("item_shingles")) >= similarity)
        .groupBy("fingerprint").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``items``, the ids of the benchmark items in its text (maybe none)."""
    found = t.staged(leaked_items(docs, items, text), "leaks")
    rows = docs.select(t.whole_row(docs), F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("fingerprint"))
    return rows.join(found, "fingerprint", "left").select("row", F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def checked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items in every document: ``doc_id, contaminated, items``."""
    docs = t.read(spark, tables, "documents").select("doc_id", "text")
    rows = find_leaks(docs, t.read(spark, tables, "benchmark"))
    return rows.select("row.doc_id", (F.size("items") > 0).alias("contaminated"), "items")
