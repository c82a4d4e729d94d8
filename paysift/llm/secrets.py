"""Secret scan: fixed patterns plus a character network over every candidate.

Patterns find assignments of credentials, access keys and long hex strings. A
small convolutional network then reads every other long token together with the
text around it and adds those it takes for secrets. The network is trained on
labelled findings; its threshold is set on findings it hasn't seen so that a
given share of the true ones is found.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Any of these is in a text with an assignment.
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")
# A candidate is a long token with a digit; its neighbourhood helps to judge it.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ["assign", "access", "hex", "model"]

# Characters the network sees: before a candidate, of it, and after it. A longer
# candidate is read in several windows, and its highest score counts.
BEFORE, INSIDE, AFTER = 16, 48, 8
WIDTH = BEFORE + INSIDE + AFTER
# Documents that labelled findings are drawn from, at most (the rows with the smallest hash).
MAX_DOCUMENTS = 20_000
MAX_FINDINGS = 20_000
MIN_RECALL = 0.98


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all fixed patterns, by start and then by kind as listed."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED):
        found += [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(start + m.start(), start + m.end(), "hex") for start, word in long_words(text, 24) for m in HEX.finditer(word)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def long_words(text: str, least: int) -> list[tuple[int, str]]:
    """Start and text of every word of ``least`` characters or more, between white space."""
    found, at = [], 0
    for word in text.split():
        if len(word) >= least:
            at = text.index(word, at)
            found.append((at, word))
            at += len(word)
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every long token that holds a digit."""
    return [
        (start + m.start(), start + m.end())
        for start, word in long_words(text, 16) for m in CANDIDATE.finditer(word) if re.search("[0-9]", m[0])
    ]


def windows(text: str, start: int, end: int) -> list[str]:
    """The strings of ``WIDTH`` characters the network reads for one candidate."""
    out = []
    for at in range(start, end, INSIDE):
        before, inside = text[max(0, at - BEFORE):at], text[at:min(end, at + INSIDE)]
        after = text[at + len(inside):at + len(inside) + AFTER]
        out.append(before.rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + after.ljust(AFTER, "\0"))
    return out


def bare_windows(text: str, start: int, end: int, kind: str) -> list[str]:
    """Windows of a pattern's finding without the key word or prefix that gave it away."""
    found = ASSIGNMENT.match(text, start) if kind == "assign" else None
    value = text[found.start(2) if found else start + 4 * (kind == "access"):end]
    before = text[max(0, start - BEFORE):start]
    bare = before + value + text[end:end + AFTER]
    return [w for a, b in candidates(value) for w in windows(bare, len(before) + a, len(before) + b)]


class Network:
    """Embedding, convolution, maximum over positions and a logistic output, in numpy."""

    SYMBOLS, EMBED, FILTERS, SPAN = 128, 8, 24, 5

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = [
            rng.normal(0, 0.5, (self.SYMBOLS, self.EMBED)),
            rng.normal(0, 0.2, (self.SPAN * self.EMBED, self.FILTERS)), np.zeros(self.FILTERS),
            rng.normal(0, 0.2, self.FILTERS), np.zeros(1),
        ]
        self.slope, self.offset, self.threshold = 1.0, 0.0, 0.5

    @staticmethod
    def codes(texts: list[str]) -> np.ndarray:
        """Character codes; all beyond ASCII count as one symbol."""
        raw = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        return np.minimum(raw, 127).astype(np.int64).reshape(-1, WIDTH)

    def _forward(self, codes: np.ndarray):
        embed, filters, bias, out, last = self.weights
        wide = np.lib.stride_tricks.sliding_window_view(embed[codes], self.SPAN, axis=1)
        wide = wide.transpose(0, 1, 3, 2).reshape(len(codes), WIDTH - self.SPAN + 1, -1)
        maps = wide @ filters + bias
        best = maps.argmax(1)
        top = np.take_along_axis(maps, best[:, None], 1)[:, 0]
        return wide, best, np.maximum(top, 0), np.maximum(top, 0) @ out + last[0]

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, seed: int = 11) -> None:
        """Minimise the logistic loss by Adam."""
        rng = np.random.default_rng(seed)
        mean, square, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                grads = self._gradients(codes[rows], labels[rows])
                step += 1
                for w, g, m, v in zip(self.weights, grads, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        embed, filters, _, out, _ = self.weights
        wide, best, top, z = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(codes)
        to_top = error[:, None] * out * (top > 0)
        seen = wide[np.arange(len(codes))[:, None], best]  # row, filter, input of the best position
        to_seen = to_top[:, :, None] * filters.T
        to_embed = np.zeros_like(embed)
        for k in range(self.SPAN):
            symbols = np.take_along_axis(codes, best + k, 1)
            np.add.at(to_embed, symbols, to_seen[:, :, k * self.EMBED:(k + 1) * self.EMBED])
        return [to_embed, np.einsum("bf,bfi->if", to_top, seen), to_top.sum(0), top.T @ error, error.sum(keepdims=True)]

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the logistic calibration, and the highest threshold that finds ``recall`` of the true findings."""
        z = self._forward(codes)[-1]
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.slope * z + self.offset, -30, 30))) - labels
            self.slope -= 0.05 * ((error * z).mean() + 1e-3 * (self.slope - 1))
            self.offset -= 0.05 * error.mean()
        true = np.sort(self.probability(codes)[labels > 0])
        self.threshold = true[int((1 - recall) * len(true))]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        z = np.concatenate([self._forward(codes[at:at + 512])[-1] for at in range(0, len(codes), 512)] or [np.zeros(0)])
        return 1 / (1 + np.exp(-np.clip(self.slope * z + self.offset, -30, 30)))


def train(findings: DataFrame, recall: float = MIN_RECALL) -> Network | None:
    """A network from ``findings`` (``window`` of ``WIDTH`` characters, ``label`` 0 or 1).

    Each fifth window by checksum sets the calibration and the threshold, the
    others train. Equal windows count once. None if either part lacks a class.
    """
    rows = findings.distinct().orderBy(F.xxhash64("window"), "label").limit(MAX_FINDINGS).toPandas()
    if rows.empty:
        return None
    held = rows["window"].map(lambda x: int(hashlib.md5(x.encode("utf-8", "surrogatepass")).hexdigest(), 16) % 5 == 0).to_numpy()
    codes, labels = Network.codes(list(rows["window"])), rows["label"].to_numpy(float)
    if any(len(set(labels[part])) < 2 for part in (held, ~held)):
        return None
    network = Network()
    network.fit(codes[~held], labels[~held])
    network.calibrate(codes[held], labels[held], recall)
    return network


def findings_by_pattern(docs: DataFrame, most: int = MAX_DOCUMENTS, text: str = "text") -> DataFrame:
    """Labelled findings from at most ``most`` texts: every candidate, true where a fixed pattern covers it.

    The patterns' findings come a second time without their key word or prefix,
    so the network learns what a secret looks like where no pattern can see it.
    Other candidates count as clean.
    """

    @pandas_udf("array<struct<window:string,label:int>>")
    def labelled(texts: pd.Series) -> pd.Series:
        out = []
        for x in texts:
            spans = pattern_spans(x)
            out.append([
                {"window": window, "label": int(any(a < end and start < b for a, b, _ in spans))}
                for start, end in candidates(x) for window in windows(x, start, end)
            ] + [{"window": window, "label": 1} for span in spans for window in bare_windows(x, *span)])
        return pd.Series(out)

    place = F.xxhash64(*docs.columns)
    last = docs.select(place.alias("place")).orderBy("place").limit(most).agg(F.max("place")).first()[0]
    sample = docs.where(F.col(text).isNotNull() & (place <= F.lit(last)))
    return sample.select(F.inline(labelled(text)))


_SPANS = T.StructType([T.StructField("n_assign", T.LongType()), T.StructField("n_access", T.LongType()),
                       T.StructField("n_hex", T.LongType()), T.StructField("patterns", T.StringType()),
                       T.StructField("spans", T.StringType())])


def scan_texts(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with the secrets of its text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the patterns' spans,
    ``patterns`` lists them as ``kind:start:end`` in code points (end exclusive),
    comma-joined by start and kind, and ``spans`` lists them with those the
    network adds (kind ``model``, never over a pattern's span). A NULL text
    counts as empty; without a network only the patterns apply.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @pandas_udf(_SPANS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        network = shared.value
        spans = [pattern_spans(x or "") for x in texts]
        places, seen = [], []
        for at, x in enumerate(texts if network else []):
            for start, end in candidates(x or ""):
                if not any(a < end and start < b for a, b, _ in spans[at]):
                    parts = windows(x, start, end)
                    places += [(at, start, end)] * len(parts)
                    seen += parts
        added: dict[int, set] = {}
        if seen:
            for place, p in zip(places, network.probability(Network.codes(seen))):
                if p >= network.threshold:
                    added.setdefault(place[0], set()).add((*place[1:], "model"))
        rows = []
        for at, found in enumerate(spans):
            both = sorted([*found, *added.get(at, ())], key=lambda span: (span[0], KINDS.index(span[2])))
            rows.append((*(sum(kind == k for *_, kind in found) for k in KINDS[:3]), *(
                ",".join(f"{kind}:{start}:{end}" for start, end, kind in part) for part in (found, both))))
        return pd.DataFrame(rows, columns=_SPANS.names)

    return docs.select(t.whole_row(docs), scan(F.col(text)).alias("found")).select("row", "found.*")


def scanned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, with a digest of the patterns' spans."""
    docs = t.read(spark, tables, "documents")
    rows = scan_texts(docs, train(findings_by_pattern(docs)))
    return rows.select("row.doc_id", "n_assign", "n_access", "n_hex", F.sha2("patterns", 256).alias("base_sha256"), "spans")
