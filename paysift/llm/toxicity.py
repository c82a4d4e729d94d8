"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's feature is its presence in the text times the logarithm of how
much likelier it is in toxic texts than in others (the naive Bayes log-count
ratio); a logistic regression over these features gives the score. The ratios
and weights come from labelled documents; scoring reads only the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t

SIZES = (4, 5)
BITS = 20
# Characters that are hashed at a time; a longer text is cut with an overlap.
BLOCK = 1 << 18
# Labelled documents the classifier is fitted on, at most (those with the smallest hash of their id).
MAX_LABELLED = 20_000
# An n-gram is used when its share among toxic texts differs by this many standard errors.
MIN_Z = 4.0
# Features of the classifier, at most: those n-grams that differ most. Bounds the memory that fitting takes.
MAX_GRAMS = 2_000
THRESHOLD = 0.3


def gram_ids(chars: np.ndarray) -> np.ndarray:
    """Hashed ids of all n-grams in an array of code points."""
    found = []
    for n in SIZES:
        if len(chars) >= n:
            h = np.full(len(chars) - n + 1, n, np.uint32)
            for k in range(n):
                h *= np.uint32(0x01000193)
                h ^= chars[k:len(chars) - n + 1 + k]
                h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            found.append(h >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def present(text: str | None, used: np.ndarray | None = None) -> np.ndarray:
    """Distinct n-gram ids of a text (only those marked in ``used``), without case and with a space around it."""
    text = f" {(text or '').lower()} "
    found = []
    for at in range(0, len(text), BLOCK):
        ids = gram_ids(np.frombuffer(text[at:at + BLOCK + max(SIZES) - 1].encode("utf-32-le", "surrogatepass"), np.uint32))
        found.append(np.unique(ids if used is None else ids[used[ids]]))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def _class_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of either class that contain each n-gram, summed over a partition."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label), present(text)] += 1
    ids = np.flatnonzero(counts.sum(0))
    yield pd.DataFrame({"gram": ids, "clean": counts[0, ids], "toxic": counts[1, ids]})


def _fit_logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, labels: np.ndarray, n_features: int,
                  penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on sparse features, by Adam with an L2 penalty."""
    n = len(labels)
    rate = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    w = np.append(np.zeros(n_features), np.log(rate / (1 - rate)))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(rows, values * w[cols], n) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        grad = np.append(np.bincount(cols, values * error[rows], n_features) / n + penalty * w[:-1], error.mean())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def telling_grams(labelled: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """``gram, ratio, z``: every n-gram that tells the classes apart, its log-count ratio and how far it differs.

    Counted over all ``labelled`` texts, of which ``n_toxic`` and ``n_clean`` are of
    either class; at most ``2 ** BITS`` rows.
    """
    p, q = (F.col("toxic") + 1) / (n_toxic + 2), (F.col("clean") + 1) / (n_clean + 2)
    both = (F.col("toxic") + F.col("clean") + 1) / (n_toxic + n_clean + 2)
    return (
        labelled.mapInPandas(_class_counts, "gram int, clean int, toxic int")
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic >= 5")
        .select("gram", F.log(p / q).alias("ratio"),
                (F.abs(p - q) / F.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_clean))).alias("z"))
        .where(F.col("z") >= MIN_Z)
    )


def fit(labelled: DataFrame, most_grams: int = MAX_GRAMS) -> tuple[np.ndarray, float]:
    """Weight per n-gram id and offset from ``labelled`` (``text``, ``label`` 0 or 1).

    Spark sums the n-gram counts of both classes and picks the ``most_grams`` most telling n-grams;
    only these and their places in the labelled texts reach the driver. Labels of one class only, or none, tell nothing: then no text scores as toxic.
    """
    totals = {int(r["label"]): r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    weights = np.zeros(1 << BITS, np.float32)
    if not n_toxic or not n_clean:
        return weights, float("-inf")
    telling = telling_grams(labelled, n_toxic, n_clean).orderBy(F.desc("z"), "gram").limit(most_grams).toPandas()
    grams, ratio = telling["gram"].to_numpy(), telling["ratio"].to_numpy()
    used = np.zeros(1 << BITS, bool)
    used[grams] = True

    @pandas_udf("array<int>")
    def used_grams(text: pd.Series) -> pd.Series:
        return pd.Series([present(x, used).astype(np.int32) for x in text], dtype=object)

    sample = labelled.select("label", used_grams("text").alias("grams")).toPandas()
    column = np.zeros(1 << BITS, np.int64)
    column[grams] = np.arange(len(grams))
    lengths = sample["grams"].map(len).to_numpy()
    cols = column[np.concatenate([*sample["grams"], np.zeros(0, np.int32)]).astype(np.int64)]
    w, offset = _fit_logistic(np.repeat(np.arange(len(sample)), lengths), cols, ratio[cols],
                              sample["label"].to_numpy(float), len(grams))
    weights[grams] = w * ratio
    return weights, offset


def score_texts(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``score``, the probability (0 to 1) that its text is toxic.

    NULL and empty texts score as texts without any telling n-gram.
    """
    weights, offset = fit(labelled)
    model = docs.sparkSession.sparkContext.broadcast((weights, weights != 0, offset))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, used, offset = model.value
        z = np.array([weights[present(x, used)].sum(dtype=np.float64) for x in texts]) + offset
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.select(t.whole_row(docs), score(F.col(text)).alias("score"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents that aren't held out.

    The ids with the smallest hash are taken, whatever the order of the tables.
    A document labelled more than once is toxic if any of its labels says so.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return t.staged(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled-texts")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score and verdict of every document: ``doc_id, held_out, score, predicted``."""
    docs = t.read(spark, tables, "documents")
    scored = score_texts(docs, labelled_texts(docs, t.read(spark, tables, "labels")))
    return scored.select("row.*", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
