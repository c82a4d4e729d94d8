"""The documents that match each item of a query set best, by exact integer term scores.

A document is a vector of impacts, one for each term of the items it holds; an
item is a vector of term weights. Both are scaled by the roots of the weights, so
the inner product stays the score while bounds get tighter. Documents are stored
in buckets by the length of their vectors. The longest are searched first, which
gives each item a score to beat. For the others, an item passes over a bucket if
the product of the lengths can't reach that score (Cauchy-Schwarz). Inside a bucket
the coordinates of rare terms are multiplied out and only the rest is bounded by its
length. What is left gets its exact score in integers, so nothing is approximate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t

BEST = 10
# Items searched in one pass over the documents; more take further passes.
ITEMS = 2_000
# One in so many documents, those with the longest vectors, is searched first.
FIRST = 16
# Documents whose vectors are held as a matrix at once.
BUCKET = 256
# Terms in at most one in so many documents are multiplied out before the others.
RARE = 20

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased; NULL has none."""
    return _TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have terms, their terms in all, and their number by term."""

    documents: int
    length: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        """Weight of each term, 1000 times the logarithm of its rarity."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in self.frequency], np.int64)

    def impacts(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Impact of a term by its occurrences in a document with ``length`` terms."""
        spread = 25 + 75 * length * self.documents // max(self.length, 1)
        return 1_000_000_000 * times // (1000 * times + 8 * spread)


class Search:
    """The items as a matrix, ready to be scored against buckets of documents."""

    def __init__(self, items: list[dict[int, int]], corpus: Corpus):
        self.corpus, self.weights = corpus, corpus.weights()
        self.counts = np.zeros((len(items), len(self.weights)), np.int64)
        for row, item in enumerate(items):
            self.counts[row, list(item)] = list(item.values())
        self.held = [np.flatnonzero(row) for row in self.counts]
        self.roots = np.sqrt(self.weights)
        self.rare = corpus.frequency * RARE <= corpus.documents
        scaled = self.counts * self.roots
        self.lengths = np.linalg.norm(scaled, axis=1)
        self.rare_part, self.rest = scaled[:, self.rare], np.linalg.norm(scaled[:, ~self.rare], axis=1)
        self.least = np.ones(len(items))  # scores that a document must reach

    def vectors(self, batch: pd.DataFrame) -> np.ndarray:
        """Impacts of a bucket's documents, one row each."""
        sizes = batch["terms"].map(len).to_numpy()
        out = np.zeros((len(batch), len(self.weights)), np.int64)
        row = np.repeat(np.arange(len(batch)), sizes)
        if len(row):
            times = np.concatenate(batch["times"].to_list()).astype(np.int64)
            out[row, np.concatenate(batch["terms"].to_list())] = self.corpus.impacts(times, batch["n"].to_numpy()[row])
        return out

    def scores(self, batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``item, rows, scores`` of all documents of a bucket that reach the item's least score."""
        slack = 1 + 1e-9
        alive = np.flatnonzero(self.lengths * batch["size"].max() * slack >= self.least)
        if not len(alive):
            return
        impacts = self.vectors(batch)
        scaled = impacts * self.roots
        bounds = self.rare_part[alive] @ scaled[:, self.rare].T
        bounds += self.rest[alive][:, None] * np.linalg.norm(scaled[:, ~self.rare], axis=1)
        for item, reaches in zip(alive, bounds * slack >= self.least[alive][:, None]):
            rows, held = np.flatnonzero(reaches), self.held[item]
            exact = impacts[np.ix_(rows, held)] @ (self.counts[item, held] * self.weights[held])
            good = exact >= self.least[item]
            if good.any():
                yield item, rows[good], exact[good]


_HITS = "item int, doc_id {0}, score long"
_VECTOR = T.StructType([T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                        T.StructField("times", T.ArrayType(T.IntegerType()))])


def _best(hits: DataFrame, best: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return hits.withColumn("rank", place).where(F.col("rank") <= best)


def _search(vectors: DataFrame, search: Search, best: int) -> DataFrame:
    """``item, doc_id, score``: for each task and item, at least the ``best`` documents that reach the least score."""
    shared = vectors.sparkSession.sparkContext.broadcast(search)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = shared.value
        least, hits = search.least.copy(), {}
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                bucket = batch.iloc[at:at + BUCKET]
                for item, rows, scores in search.scores(bucket):
                    new = pd.DataFrame({"doc_id": bucket["doc_id"].iloc[rows].to_numpy(), "score": scores})
                    kept = pd.concat([hits[item], new]) if item in hits else new
                    kept = kept.sort_values(["score", "doc_id"], ascending=[False, True]).head(best)
                    hits[item] = kept
                    if len(kept) == best:
                        search.least[item] = kept["score"].iloc[-1]
        search.least = least  # the next task in this process starts afresh
        for item, kept in hits.items():
            yield kept.assign(item=item)[["item", "doc_id", "score"]]

    return vectors.mapInPandas(found, _HITS.format(vectors.schema["doc_id"].dataType.simpleString()))


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents with a score above 0 for each row of ``items``.

    ``items`` has ``item_id`` and ``text``. Equal scores rank by ascending ``doc_id``,
    NULL last. Items without terms, and those that no document shares a term with, have no
    rows. Repeated rows rank one by one.
    """
    numbered = t.staged(items.select("item_id", "text").withColumn("place", F.monotonically_increasing_id()), "search-items")
    found, after = [], -1
    while True:
        part = numbered.where(F.col("place") > after).orderBy("place").limit(ITEMS).toPandas()
        if part.empty and found:
            break
        found.append(_best_of(docs, part, best, doc_id, text))
        if len(part) < ITEMS:
            break
        after = int(part["place"].max())
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    names = numbered.select(F.col("place").alias("item_place"), "item_id")
    return out.join(names, "item_place").select("item_id", "rank", "doc_id", "score")


def _best_of(docs: DataFrame, items: pd.DataFrame, best: int, doc_id: str, text: str) -> DataFrame:
    """``item_place, rank, doc_id, score`` for one part of the items."""
    spark = docs.sparkSession
    counted = [Counter(terms(x)) for x in items["text"]]
    numbers = {term: k for k, term in enumerate(dict.fromkeys(term for item in counted for term in item))}
    vocabulary = spark.sparkContext.broadcast(numbers)

    @pandas_udf(_VECTOR)
    def occurrences(texts: pd.Series) -> pd.DataFrame:
        known, rows = vocabulary.value, []
        for x in texts:
            times = Counter(terms(x))
            shared = [term for term in times if term in known]
            rows.append((times.total(), [known[term] for term in shared], [times[term] for term in shared]))
        return pd.DataFrame(rows, columns=_VECTOR.names)

    rows = t.staged(docs.select(F.col(doc_id).alias("doc_id"), occurrences(text).alias("own")).select("doc_id", "own.*").where("n > 0"), "occurrences")
    documents, length = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(numbers), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more rows than terms of the items
        frequency[term] = n
    search = Search([{numbers[term]: n for term, n in item.items()} for item in counted], Corpus(documents, length, frequency))

    @pandas_udf(T.DoubleType())
    def size(n: pd.Series, terms: pd.Series, times: pd.Series) -> pd.Series:
        found = []
        for length, term, own in zip(n, terms, times):
            found.append(float(np.linalg.norm(corpus.value[0].impacts(own.astype(np.int64), length) * corpus.value[1][term])))
        return pd.Series(found, dtype=float)

    corpus = spark.sparkContext.broadcast((search.corpus, search.roots))
    sized = rows.where("size(terms) > 0").withColumn("size", size("n", "terms", "times"))
    sized = t.staged(sized, "impact-vectors")
    buckets = t.staged(sized.repartitionByRange(F.desc("size")).sortWithinPartitions(F.desc("size")), "length-buckets")
    cut = buckets.agg(F.percentile_approx("size", 1 - 1 / FIRST)).first()[0] or 0.0
    first = t.staged(_best(_search(buckets.where(F.col("size") >= cut), search, best), best), "first-hits")
    for item, n, score in first.groupBy("item").agg(F.count(F.lit(1)), F.min("score")).collect():  # one row per item at most
        if n == best:
            search.least[item] = score
    hits = first.drop("rank").unionByName(_search(buckets.where(F.col("size") < cut), search, best))
    places = spark.createDataFrame([(k, int(x)) for k, x in enumerate(items["place"])], "item int, item_place long")
    return _best(hits, best).join(F.broadcast(places), "item").select("item_place", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(t.read(spark, tables, "documents"), t.read(spark, tables, "benchmark"))
