"""Texts connected by equal word shingles: an exact self-join on Jaccard similarity.

A text's set holds its distinct shingles. Small sets list all their subsets of the
size that two linked sets must have in common at least: linked sets list an equal
one, and sets that list an equal one are linked, so no text is read again. For
large sets that would be too many. Their shingles are dealt into more parts than
two linked sets can differ in, so some parts are equal. Inverted lists of parts
bring sets together that have enough of them in common, and inverted lists of their
shingles give the exact sizes of all intersections. The boundary between small and large is the size
at which subsets begin to cost more than lists.

Shingles and texts stand for themselves by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t
from paysift.llm.links import ROOM, connected, intersections, links_by_keys, merged

SHINGLE = 4
# Two sets are linked when their intersection has so many percent of their union.
PERCENT = 85
# Sizes from one limit to the next are dealt into equally many parts.
STEP = 1.5
# Parts that linked sets have in common beyond one: so many, and one more for so many
# differences. Sets that share some shingles by chance have fewer.
SPARE, SPARE_SHARE = 8, 8
# Bytes of a text that are hashed at once.
PIECE = 1 << 20

# A line break separates words and counts nothing.
_BYTES = np.random.default_rng(6).integers(1, 2**63, 256, np.int64).astype(np.uint64) * (np.arange(256) != 10).astype(np.uint64)
_FACTORS = np.random.default_rng(4).integers(1, 2**63, 64, np.int64).astype(np.uint64) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTORS[0]
    h = (h ^ (h >> np.uint64(29))) * _FACTORS[1]
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=32)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base, and of its inverse modulo 2**64."""
    base = int(_FACTORS[2])
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64))) for x in (base, pow(base, -1, 1 << 64)))


def _word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word between line breaks, in order: a polynomial in its bytes."""
    found, at = [], 0
    while at < len(text):
        end = text.find(b"\n", at + PIECE)
        end = len(text) if end < 0 else end
        raw = np.frombuffer(text, np.uint8, end - at, at)
        filled = raw != 10
        starts = np.flatnonzero(filled & ~np.append(False, filled[:-1]))
        if len(starts):
            powers, inverse = _powers(1 << int(len(raw)).bit_length())
            found.append(_mixed(np.add.reduceat(_BYTES[raw] * powers[:len(raw)], starts) * inverse[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


_BLANKS = bytes.maketrans(b" \t\v\f\r", b"\n\n\n\n\n")


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``size`` words; a shorter text is one shingle.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. NULL
    and texts without words have none.
    """
    words = _word_hashes((text or "").encode("utf-8", "surrogatepass").lower().translate(_BLANKS))
    if not len(words):
        return words
    size = min(size, len(words))
    found = _mixed(sum(words[k:len(words) - size + 1 + k] * _FACTORS[3 + k] for k in range(size)) + np.uint64(size))
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]


def common_at_least(a: int, b: int, percent: int = PERCENT) -> int:
    """The smallest intersection that links sets of sizes ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


def _partner_sizes(size: int, percent: int) -> range:
    """Sizes of sets that a set of ``size`` can be linked with."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


@lru_cache
def _part_classes(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """Number, parts and spare parts of the size classes in which a set of ``size`` is listed.

    A pair belongs to the class of its larger set, so a set also stands in the
    next class if partners can be that large.
    """
    found, number, low = [], 0, 1
    while low <= 100 * size // percent:
        high = int(low * STEP)
        if size <= high:
            differences = (100 - percent) * 2 * high // (100 + percent)  # of linked sets with ``high`` shingles at most
            spare = SPARE + differences // SPARE_SHARE
            found.append((number, differences + 1 + spare, spare))
        number, low = number + 1, high + 1
    return tuple(found)


@lru_cache
def small_limit(percent: int = PERCENT) -> int:
    """The largest set size for which listing subsets costs no more than lists of parts and shingles."""
    size = 1
    while True:
        subsets = sum(comb(size, common_at_least(size, other, percent)) for other in _partner_sizes(size, percent))
        if subsets > size + sum(parts for _, parts, _ in _part_classes(size, percent)):
            return size - 1
        size += 1


def subset_keys(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a small set's subsets, for each size of small partners.

    The lowest bit of a key tells whether it is for partners of the same size.
    """
    keys, total, size = [], elements.sum(dtype=np.uint64), len(elements)
    for other in _partner_sizes(size, percent):
        if 0 < other <= small_limit(percent):
            common = common_at_least(size, other, percent)
            if common > size:
                continue
            without = np.array(list(combinations(range(size), size - common)), np.int64).reshape(comb(size, common), size - common)
            sums = total - elements[without].sum(1, dtype=np.uint64)
            sizes = np.uint64(min(size, other) << 32 | max(size, other))
            keys.append((_mixed(sums + _mixed(sizes[None])) & ~np.uint64(1)) | np.uint64(size == other))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def part_keys(elements: np.ndarray, percent: int = PERCENT) -> list[dict]:
    """Keys of a large set's parts in each of its size classes, and how many it has in common with a linked set.

    Linked sets have one more equal part than there are spare ones. Empty parts
    aren't listed unless a set has more of them than that.
    """
    found, mixed = [], _mixed(elements)
    for number, parts, spare in _part_classes(len(elements), percent):
        part = (elements >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # ascends with the elements
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums, filled, empty = np.add.reduceat(mixed, starts), part[starts], parts - len(starts)
        if empty > spare:
            sums = np.append(sums, np.zeros(empty, np.uint64))
            filled, empty = np.append(filled, np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)), spare
        keys = _mixed(sums + _mixed(filled + np.uint64(number << 32))) & ~np.uint64(63) | np.uint64(number)
        found.append({"kind": number, "need": spare + 1 - empty, "keys": keys.view(np.int64)})
    return found


def linked_sets(sets: list[np.ndarray], resident: np.ndarray, among: bool, percent: int = PERCENT) -> np.ndarray:
    """Classes of sets connected by links between residents and others or, if ``among``, any residents."""
    sizes, classes = np.fromiter(map(len, sets), np.int64, len(sets)), np.arange(len(sets))
    left, right = np.arange(len(sets)) if among else np.flatnonzero(~resident), np.flatnonzero(resident)
    common = intersections(sets, left, right)
    linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
    for x, others in zip(left, linked):
        merged(classes, np.append(right[others], x))
    return classes


_KEYS = T.StructType([T.StructField("n", T.LongType()), T.StructField("subsets", T.ArrayType(T.LongType())),
                      T.StructField("parts", T.ArrayType(T.StructType([
                          T.StructField("kind", T.IntegerType()), T.StructField("need", T.IntegerType()),
                          T.StructField("keys", T.ArrayType(T.LongType()))])))])


@pandas_udf(_KEYS)
def _keys(texts: pd.Series) -> pd.DataFrame:
    rows, none = [], np.zeros(0, np.int64)
    for text in texts:
        elements = shingle_set(text)
        n, most = len(elements), small_limit()
        rows.append((
            n, subset_keys(elements).view(np.int64) if 0 < n <= most else none,
            part_keys(elements) if 100 * n // PERCENT > most else [],
        ))
    return pd.DataFrame(rows, columns=_KEYS.names)


def _compare(texts: list, resident: np.ndarray, among: bool) -> np.ndarray:
    return linked_sets([shingle_set(text) for text in texts], resident, among)


def shingle_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", room: int = ROOM) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Texts are linked when their sets of four-word shingles are at least 85 %
    similar; ``component_id`` is the smallest ``doc_id`` reachable by links (NULL if
    all are NULL). A NULL text and one without words have no shingles and are
    linked with nothing, not even with each other. Other columns play no part. One
    task compares ``room`` sets with one another at most.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("a"), body.alias("body"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("a"), _keys(body).alias("keys"))
    rows = t.staged(rows.select("doc_id", "a", "keys.*"), "shingle-keys")

    subsets = rows.where("size(subsets) > 0").select("a", "n", F.explode("subsets").alias("key"))
    stars = subsets.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last"), F.min("n").alias("low"), F.max("n").alias("high"))
    same_size = F.col("key").bitwiseAND(F.lit(1)) == 1
    stars = stars.where((F.col("b") != F.col("last")) & (same_size | (F.col("low") < F.col("high")))).select("key", "b")
    small = subsets.join(stars, "key").where("a != b").select("a", "b").distinct()

    items = rows.select("a", F.col("n").alias("size"), F.inline("parts")).drop("keys")
    entries = rows.select("a", F.explode(F.flatten("parts.keys")).alias("key"))
    classes = connected(links_by_keys(entries, items, texts, _compare, room).unionByName(small))
    rows = rows.select("doc_id", "n", "a").join(classes, "a", "left").withColumn("class", F.coalesce("class", "a"))
    rows = t.staged(rows, "component-members")
    names = rows.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "class").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document by its four-word shingles."""
    return shingle_components(t.read(spark, tables, "documents"))
