"""Near-duplicate texts by order-preserving MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it
occurred before, so that repetitions count. A sketch keeps, for several hash
functions, the shingles with the smallest hashes in the order they have in the
text: equal sketches need common shingles in a common order. Texts that share a
sketch are compared by aligning their shingles within a band; chains of similar
texts form a class.

Equal texts are one text throughout. All texts with a common sketch are compared,
however many there are, but each group of copies meets only once and links no text
that is already in the same class.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t
from paysift.llm.links import connected, intersections, links_by_keys, merged

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES, KEPT = 20, 4
# Characters of all texts that one task compares with one another.
LOAD = 16_000_000
# Texts with more shingles are hashed for one sketch at a time.
WIDE = 50_000

_WORD = re.compile(r"\w+")
_SEEDS = np.random.default_rng(20).integers(1, 2**63, (3, 64), np.int64).astype(np.uint64) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's labelled shingles in order; one for all words of a text of fewer than five."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    chars = np.frombuffer(" ".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(chars)) - np.repeat(starts, lengths)[:len(chars)]) & 63
    word = _mixed(np.add.reduceat(_mixed(chars + np.uint64(1)) * _SEEDS[0][place], starts))
    size = min(SHINGLE, len(words))
    h = _mixed(sum(word[k:len(word) - size + 1 + k] * _SEEDS[1][k] for k in range(size)))
    order = np.argsort(h, kind="stable")
    ordered = h[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    if len(first) < len(h):
        before = np.arange(len(h)) - np.repeat(first, np.diff(np.append(first, len(h))))
        h[order] = _mixed(ordered + before.astype(np.uint64) * _SEEDS[1][-1])
    return h


def sketches(h: np.ndarray) -> np.ndarray:
    """One 64-bit key per sketch: its smallest shingles in text order."""
    if not len(h):
        return np.zeros(0, np.int64)
    keys = []
    for part in ([slice(0, SKETCHES)] if len(h) <= WIDE else [slice(k, k + 1) for k in range(SKETCHES)]):
        hashed = (h ^ (h >> np.uint64(29))) * _SEEDS[2][:SKETCHES][part, None]
        hashed ^= hashed >> np.uint64(31)
        at = np.argpartition(hashed, KEPT - 1, axis=1)[:, :KEPT] if len(h) > KEPT else np.tile(np.arange(len(h)), (len(hashed), 1))
        chosen = h[np.sort(at, axis=1)]
        keys.append(_mixed((chosen * _SEEDS[1][:chosen.shape[1]]).sum(1, dtype=np.uint64) + _SEEDS[0][:SKETCHES][part]))
    return np.concatenate(keys).view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether an alignment matches at least ``similarity`` of the longer text's shingles.

    Texts this similar can't have matches further from the diagonal than the
    shingles left unmatched, so only that band is searched.
    """
    longer = max(len(a), len(b))
    needed = int(np.ceil(similarity * longer - 1e-9))
    if min(len(a), len(b)) < max(needed, 1):
        return False
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at - to) <= longer - needed
    at, to = at[inside], to[inside]
    to = to[np.argsort(at)]
    if len(to) < needed or (np.diff(to) > 0).all():
        return len(to) >= needed
    ends: list[int] = []  # smallest end of an increasing run of each length
    for place in to.tolist():
        k = bisect_left(ends, place)
        ends[k:k + 1] = [place]
    return len(ends) >= needed


def similar_texts(texts: list[str], resident: np.ndarray, among: bool) -> np.ndarray:
    """Classes of texts connected by alignments of residents with others or, if ``among``, with any residents.

    Only pairs with enough common shingles are aligned, and only while their classes differ.
    """
    hashed = [shingles(text) for text in texts]
    sizes, classes = np.fromiter(map(len, hashed), np.int64, len(hashed)), np.arange(len(hashed))
    left, right = np.arange(len(hashed)) if among else np.flatnonzero(~resident), np.flatnonzero(resident)
    enough = intersections(hashed, left, right) >= SIMILARITY * np.maximum(sizes[left][:, None], sizes[right]) - 1e-6
    for x, others in zip(left, enough):
        for y in right[others]:
            if classes[x] != classes[y] and aligned(hashed[x], hashed[y]):
                merged(classes, np.array([x, y]))
    return classes


@pandas_udf(T.ArrayType(T.LongType()))
def _sketch_keys(texts: pd.Series) -> pd.Series:
    return pd.Series([sketches(shingles(x)) for x in texts], dtype=object)


def fingerprint(text: Column) -> Column:
    """128 bits that stand for a text; NULL and ``''`` are the same text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def similar_links(docs: DataFrame, text: str = "text") -> DataFrame:
    """``a, b``: fingerprints of different texts in one class; every class of similar texts is connected."""
    texts = docs.select(fingerprint(F.col(text)).alias("a"), F.coalesce(text, F.lit("")).alias("body"))
    rows = t.staged(texts.select("a", F.length("body").alias("size"), _sketch_keys("body").alias("keys")), "sketches")
    entries = rows.select("a", F.explode("keys").alias("key")).withColumn("key", F.col("key").bitwiseAND(F.lit(-64).cast("long")))
    items = rows.select("a", "size", F.lit(0).alias("kind"), F.lit(1).alias("need"))
    return links_by_keys(entries, items, texts, similar_texts, load=LOAD)


def text_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, class_id, class``.

    ``class_id`` is the smallest ``doc_id`` of the class (NULL if it has only
    NULL ids). A text without words is similar to equal texts only.
    """
    classes = connected(similar_links(docs, text)).withColumnRenamed("a", "fingerprint")
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint"))
    rows = t.staged(
        rows.join(classes, "fingerprint", "left").withColumn("class", F.coalesce("class", "fingerprint")), "text-classes"
    )
    names = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "class").select("doc_id", "fingerprint", "class_id", "class")


def one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The row of ``docs`` with the smallest id of each class; of rows equal in id and text, one."""
    best = (
        text_classes(docs, doc_id, text).groupBy("class").agg(F.min(F.struct("doc_id", "fingerprint")).alias("best"))
        .select("best.*")
    )
    rows = docs.select(t.whole_row(docs), F.col(doc_id).alias("id"), fingerprint(F.col(text)).alias("fingerprint"))
    kept = rows.join(best, (rows["fingerprint"] == best["fingerprint"]) & rows["id"].eqNullSafe(best["doc_id"]), "left_semi")
    return kept.dropDuplicates(["fingerprint"]).select("row.*")


def classed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near duplicates of every document: ``doc_id, class_id``."""
    return text_classes(t.read(spark, tables, "documents")).select("doc_id", "class_id")
