"""Text probabilities under a hierarchical Pitman-Yor model of words and spellings.

The top restaurant serves words; a word's parent probability is that of its
spelling, given by restaurants for the contexts of two, one and no preceding
bytes, each sharing the parent of the shorter context. So every text has a
probability, however rare its words. Every word also has a restaurant for the
words that follow it; their parent is the top restaurant. The seating (how many
tables serve a dish) is drawn by Gibbs sampling: each sweep seats all words given
the spelling model and then the spelling model given the tables of the words;
then the words after each word are seated given the word model. Predictive
probabilities are averaged over sweeps.

The counts of words and word pairs grow with the corpus and stay in tables; only
the spelling counts, at most one per three bytes, meet in one place. Word pairs
take many times the room of the texts while Spark shuffles them, so a large
corpus has its contexts dealt into parts that are summed, seated and looked up
one after the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t
from paysift.sources import fs

# Ends a text; no word is empty.
END = b""
LN_10 = float(np.log(10))
# Words and word pairs with more than this part of all tokens are looked up in memory: at most so many exist.
FREQUENT = 500_000
BURN_IN, SAMPLES = 1, 2
STRENGTH = 1.0
# Weight of the word model in each context: high, so that words in random order lose little.
CONTEXT_STRENGTH = 100.0
# Distinct words, and tokens, that a task counts before it passes them on.
HELD_WORDS, HELD_TOKENS = 300_000, 2_000_000
# Parts that the contexts are dealt into, and the tokens up to which one part holds all.
PARTS, UNDIVIDED = 6, 1_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_pairs(words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Each token of a text after the one before it; an end stands before the first."""
    return zip([END, *words], words)


def discount_of(once: int, twice: int) -> float:
    """Discount of a restaurant by how many of its dishes have one customer and how many have two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def seat(counts: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables that serve each dish, given its customers.

    ``pull`` is the weight of a new table: strength plus discount times the
    tables of the restaurant, times the dish's probability in the parent. The
    first customers come one by one, later ones in groups of an eighth of those
    seated, within which the chance of a new table stays.
    """
    tables = np.minimum(counts, 1)
    at = np.flatnonzero(counts > 1)
    seated, own, total, weight = np.ones(len(at), np.int64), np.ones(len(at), np.int64), counts[at], pull[at]
    while len(at):
        group = np.minimum(total - seated, np.maximum(1, seated // 8))
        own = own + rng.binomial(group, weight / (weight + seated - discount * own))
        seated = seated + group
        tables[at] = own
        left = seated < total
        at, seated, own, total, weight = at[left], seated[left], own[left], total[left], weight[left]
    return tables


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-byte codes of all words in a row, where each word starts, and which codes lie between words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    raw = np.frombuffer(b"\n\n" + b"\n\n".join(words) + b"\n\n", np.uint8).astype(np.int64)
    starts = np.cumsum(lengths + 2) - lengths - 2
    return raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:], starts, starts + lengths + 1


class Spelling:
    """Byte restaurants with contexts of two, one and no bytes over a uniform base."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, rng: np.random.Generator, discount: float = 0.5, sweeps: int = 3):
        contexts, row = np.unique(codes >> 8, return_inverse=True)
        full = np.zeros((len(contexts), 256), np.int64)
        full[row, codes & 255] = counts
        short, none = np.zeros((256, 256), np.int64), np.zeros((1, 256), np.int64)
        by_short, by_none = np.full((256, 256), 1 / 256), np.full((1, 256), 1 / 256)
        tables = np.minimum(full, 1)
        for _ in range(sweeps):
            tables = self._seat(full, tables, by_short[contexts & 255], discount, rng)
            short[:] = 0
            np.add.at(short, contexts & 255, tables)
            short_tables = self._seat(short, np.minimum(short, 1), np.repeat(by_none, 256, 0), discount, rng)
            none = short_tables.sum(0, keepdims=True)
            none_tables = self._seat(none, np.minimum(none, 1), np.full((1, 256), 1 / 256), discount, rng)
            by_none = self._predict(none, none_tables, np.full((1, 256), 1 / 256), discount)
            by_short = self._predict(short, short_tables, np.repeat(by_none, 256, 0), discount)
        by_full = self._predict(full, tables, by_short[contexts & 255], discount)
        # Rows 0 to 255 serve contexts of two bytes that never occurred.
        self.logs = np.log(np.concatenate([by_short, by_full])).astype(np.float32)
        self.row = np.arange(65536) & 255
        self.row[contexts] = 256 + np.arange(len(contexts))

    @staticmethod
    def _seat(counts, tables, parent, discount, rng):
        pull = (STRENGTH + discount * tables.sum(1, keepdims=True)) * parent
        return seat(counts.ravel(), pull.ravel(), discount, rng).reshape(counts.shape)

    @staticmethod
    def _predict(counts, tables, parent, discount):
        rest = STRENGTH + discount * tables.sum(1, keepdims=True)
        return (counts - discount * tables + rest * parent) / (counts.sum(1, keepdims=True) + STRENGTH)

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word's spelling up to its end; that of a long word has no float of its own."""
        if not words:
            return np.zeros(0)
        codes, starts, between = _spelled(words)
        logs = self.logs[self.row[codes >> 8], codes & 255].astype(np.float64)
        logs[between] = 0
        return np.add.reduceat(logs, starts)


def _token_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word of a partition with its count in training texts (0 if only in others), then their word pairs."""
    places: dict = {}
    codes: list = []
    held = 0

    def flush() -> Iterator[pd.DataFrame]:
        words = np.empty(len(places), object)
        words[:] = list(places)
        pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
        before, own = pairs >> 32, pairs & 0xFFFFFFFF
        yield pd.DataFrame({"before": None, "word": words, "n": np.bincount(own, n, len(words)).astype(np.int64)})
        yield pd.DataFrame({"before": words[before], "word": words[own], "n": n})
        places.clear()
        codes.clear()

    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"]):
            at = np.array([places.setdefault(word, len(places)) for word in [END, *tokens(text)]])
            if learn:
                codes.append(at[:-1] << 32 | at[1:])
                held += len(at)
            if len(places) > HELD_WORDS or held > HELD_TOKENS:
                yield from flush()
                held = 0
    yield from flush()


def _spelling_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each three-byte code is spelled, once for each table of a word."""
    for batch in batches:
        words = list(batch["word"])
        if words:
            codes, starts, between = _spelled(words)
            times = np.repeat(batch["tables"].to_numpy(), np.diff(np.append(starts, len(codes))))
            times[between] = 0
            found, at = np.unique(codes, return_inverse=True)
            yield pd.DataFrame({"code": found, "n": np.bincount(at, times).astype(np.int64)})


def pair_discount(pairs: DataFrame) -> float:
    """Discount of the contexts whose ``pairs`` these are."""
    return discount_of(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())


def seat_contexts(pairs: DataFrame, words: DataFrame, discount: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Seat the words that follow each word, given their probabilities by themselves.

    ``pairs``: ``before``, ``word`` and how often (``n``) the word follows;
    ``words``: ``word`` and ``log_p``; ``discount``: that of ``pairs`` if not given.
    Returns the contexts (``before`` and ``log_rest``, the log of the share left to
    their parent) and the pairs with ``gain``: log of how much likelier the word is
    there than by that share alone.
    """
    spark = pairs.sparkSession
    pairs, pairs_path = t.stage(pairs.join(words.select("word", "log_p"), "word"), "context-pairs")
    discount = pair_discount(pairs) if discount is None else discount
    # One customer sits at one table in every sweep.
    fixed = pairs.where("n = 1").withColumn("mean", F.lit(1.0))
    alone = fixed.groupBy("before").agg(F.count("*").alias("tables"))
    state = pairs.where("n > 1").select("*", F.lit(1).cast("long").alias("tables"), F.lit(0.0).alias("mean"))
    schema = state.schema
    # Work tables to remove: that of the pairs at the end, that of a sweep after the next one.
    old = [pairs_path]
    for sweep in range(BURN_IN + SAMPLES):
        opened = state.groupBy("before").agg(F.sum("tables").alias("tables")).unionByName(alone)

        def resample(batches: Iterator[pd.DataFrame], sweep: int = sweep) -> Iterator[pd.DataFrame]:
            for at, batch in enumerate(batches):
                counts = batch["n"].to_numpy()
                pull = (CONTEXT_STRENGTH + discount * batch.pop("opened").to_numpy()) * np.exp(batch["log_p"].to_numpy())
                tables = seat(counts, pull, discount, np.random.default_rng([sweep, at, len(batch), int(counts.sum())]))
                if sweep >= BURN_IN:
                    batch["mean"] += tables / SAMPLES
                yield batch.assign(tables=tables)

        state, path = t.stage(
            state.join(opened.groupBy("before").agg(F.sum("tables").alias("opened")), "before")
            .select(*schema.names, "opened").mapInPandas(resample, schema), "context-seating",
        )
        if sweep:
            fs.remove(spark, old.pop())
        old.append(path)
    seated = fixed.unionByName(state.drop("tables"))
    contexts = t.staged(
        seated.groupBy("before").agg(F.sum("n").alias("n"), (CONTEXT_STRENGTH + discount * F.sum("mean")).alias("rest"))
        .select("before", "rest", F.log(F.col("rest") / (F.col("n") + CONTEXT_STRENGTH)).alias("log_rest")), "contexts",
    )
    # The log of 1 + exp(more), for any size of more.
    more = F.log((F.col("n") - discount * F.col("mean")) / F.col("rest")) - F.col("log_p")
    gain = F.greatest(more, F.lit(0.0)) + F.log1p(F.exp(-F.abs(more)))
    gains = t.staged(seated.join(contexts, "before").select("before", "word", "n", gain.alias("gain")), "gains")
    for path in old:
        fs.remove(spark, path)
    return contexts.drop("rest"), gains


@dataclass
class Model:
    """``words``: every word with ``n`` (training count), ``log_p`` (log of its probability without a context)
    and ``log_rest`` (of its context, see :func:`seat_contexts`).

    ``pairs``: the word pairs of training texts with their ``gain``, in parts by :func:`crc32` of ``before``.
    """

    words: DataFrame
    pairs: list[DataFrame]
    tokens: int
    distinct: int


def fit(docs: DataFrame, learn: Column, text: str = "text") -> Model:
    """Model learned from the rows where ``learn`` holds; the words of all rows get a probability."""
    with t.little_disk(docs.sparkSession):
        return _fit(docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")))


def _fit(texts: DataFrame) -> Model:
    spark = texts.sparkSession
    # Counted by task, so the texts are read once; every part is then summed by itself.
    counted, counted_path = t.stage(texts.mapInPandas(_token_counts, "before binary, word binary, n long"), "token-counts")
    known = counted.where("before IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = PARTS if known > UNDIVIDED else 1
    dealt = F.crc32(F.coalesce("before", "word")) % parts
    counts = [
        t.stage(counted.where(dealt == part).groupBy("before", "word").agg(F.sum("n").alias("n")), "part-counts") for part in range(parts)
    ]
    fs.remove(spark, counted_path)
    both = reduce(DataFrame.unionByName, [found for found, _ in counts])
    words = both.where("before IS NULL").select("word", "n")
    total, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    discount = discount_of(once, twice)
    state = words.select("word", "n", F.least("n", F.lit(1)).cast("long").alias("tables"), F.lit(float("-inf")).alias("log_p"))
    old = []
    for sweep in range(BURN_IN + SAMPLES):
        spelled = (
            state.where("tables > 0").mapInPandas(_spelling_counts, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).where("n > 0").orderBy("code").toPandas()
        )
        all_tables = state.agg(F.coalesce(F.sum("tables"), F.lit(0))).first()[0]
        spelling = Spelling(spelled["code"].to_numpy(np.int64), spelled["n"].to_numpy(np.int64), np.random.default_rng(sweep))
        shared = spark.sparkContext.broadcast((spelling, STRENGTH + discount * all_tables, sweep))

        def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            spelling, rest, sweep = shared.value
            for at, batch in enumerate(batches):
                parent = np.log(rest) + spelling.log_probability(list(batch["word"]))
                counts = batch["n"].to_numpy()
                tables = seat(counts, np.exp(parent), discount, np.random.default_rng([sweep, at, len(batch), int(counts.sum())]))
                if sweep >= BURN_IN:
                    with np.errstate(divide="ignore"):  # a word without customers has its parent's share only
                        own = np.log(counts - discount * tables)
                    batch["log_p"] = np.logaddexp(batch["log_p"], np.logaddexp(own, parent) - np.log((total + STRENGTH) * SAMPLES))
                yield batch.assign(tables=tables)

        state, path = t.stage(state.mapInPandas(resample, state.schema), "seating")
        if old:
            fs.remove(spark, old.pop())
        old.append(path)
    discount = pair_discount(both.where("before IS NOT NULL"))
    contexts, gains = [], []
    for found, path in counts:
        for seated, table in zip((contexts, gains), seat_contexts(found.where("before IS NOT NULL"), state, discount)):
            seated.append(table)
        fs.remove(spark, path)
    # A word that nothing followed leaves all to the parent.
    words = state.join(reduce(DataFrame.unionByName, contexts).withColumnRenamed("before", "word"), "word", "left").select(
        "word", "n", "log_p", F.coalesce("log_rest", F.lit(0.0)).alias("log_rest")
    )
    words = t.staged(words, "words")
    for path in old:
        fs.remove(spark, path)
    return Model(words, gains, total, distinct)


_SUMS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base", T.DoubleType()), ("score", T.DoubleType()),
    ("words", T.ArrayType(T.BinaryType())), ("times", T.ArrayType(T.IntegerType())))])


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Rows of ``docs`` without their text, as ``row``, with the log10 probabilities of the text.

    ``docs`` must be among the rows given to :func:`fit`. Columns: ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``base_score`` (word
    frequencies with one added to each count), ``score`` (the model) and
    ``perplexity``. NULL counts as an empty text, which has its end only.

    Every token of a text, its end included, is once a word and once the context
    of another, so both are looked up together. The few frequent words and pairs
    are summed where the text is read; the others are joined with their tables.
    None of them has more than one in ``FREQUENT`` tokens, so the joins have no large keys.
    """
    with t.little_disk(docs.sparkSession):
        rows, rare = _sums(docs, model, text)
    rare = rare.groupBy("id").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")])

    def both(sums: str, rare: str) -> Column:
        return F.col(f"sums.{sums}") + F.coalesce(rare, F.lit(0))

    return rows.join(rare, "id", "left").select(
        "row", "sums.n_tokens", both("n_known", "rare_known").alias("n_known"), both("base", "rare_base").alias("base_score"),
        both("score", "rare_score").alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def _sums(docs: DataFrame, model: Model, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows with the sums over their frequent words and pairs, and by ``id`` the terms of the others."""
    spread = model.tokens + model.distinct + 1
    words = model.words.select(
        "word", "n", (F.col("n") > 0).cast("long").alias("known"),
        F.log10((F.col("n") + 1) / F.lit(float(spread))).alias("base"), ((F.col("log_p") + F.col("log_rest")) / LN_10).alias("score"),
    )
    frequent = F.col("n") * FREQUENT > model.tokens
    table, gains = words.where(frequent).toPandas(), reduce(DataFrame.unionByName, model.pairs).where(frequent).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (dict(zip(table["word"], range(len(table)))), table["base"].to_numpy(), table["score"].to_numpy(),
         dict(zip(zip(gains["before"], gains["word"]), gains["gain"] / LN_10)))
    )

    @pandas_udf(_SUMS)
    def sums(texts: pd.Series) -> pd.DataFrame:
        places, base, score, gains = shared.value
        rows = []
        for x in texts:
            words = tokens(x)
            gain = sum(gains.get(pair, 0.0) for pair in word_pairs(words))
            found = Counter(words)
            at = np.array([places.get(word, -1) for word in found])
            times = np.fromiter(found.values(), np.int64, len(found))
            here = at >= 0
            known, n = at[here], times[here]
            rare = [word for word, yes in zip(found, here) if not yes]
            rows.append((times.sum(), n.sum(), n @ base[known], n @ score[known] + gain, rare, times[~here].astype(np.int32)))
        return pd.DataFrame(rows, columns=_SUMS.names)

    parts = len(model.pairs)

    def rare_pairs(part: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            gains = shared.value[3]
            for batch in batches:
                found, ids, sizes = [], batch["id"].to_numpy(), []
                for x in batch["text"]:
                    words = tokens(x)
                    here = {word for word in {END, *words} if crc32(word) % parts == part}
                    own = [pair for pair in word_pairs(words) if pair[0] in here and pair not in gains]
                    found += own
                    sizes.append(len(own))
                before, word = zip(*found) if found else ((), ())
                yield pd.DataFrame({"id": np.repeat(ids, sizes), "before": before, "word": word})

        return find

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = t.staged(
        docs.select(t.whole_row(kept), F.monotonically_increasing_id().alias("id"), sums(text).alias("sums"), F.col(text).alias("text")),
        "text-sums",
    )
    rare = rows.select("id", F.inline(F.arrays_zip("sums.words", "sums.times")).alias("word", "times"))
    rare = rare.join(words.where(~frequent).drop("n"), "word").select(
        "id", *[(F.col("times") * F.col(c)).alias(c) for c in ("known", "base", "score")]
    )
    for part, pairs in enumerate(model.pairs):
        after = rows.select("id", "text").mapInPandas(rare_pairs(part), "id long, before binary, word binary")
        after = after.join(pairs.where(~frequent).drop("n"), ["before", "word"]).groupBy("id").agg((F.sum("gain") / LN_10).alias("score"))
        rare = rare.unionByName(t.staged(after.select("id", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "score"), "pair-sums"))
    return rows, rare


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probabilities of every document, learned from those not held out."""
    docs = t.read(spark, tables, "documents").select("doc_id", held_out().alias("held_out"), "text")
    model = fit(docs, ~F.col("held_out"))
    return score_texts(docs, model).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )
