"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads normalised characters and writes piece ids. Its arcs are
the pieces of a byte-pair model, plus byte fallback for characters no piece
has; a state is the last piece written. An arc costs nothing when merging by
rank would leave the boundary between the two pieces standing, and infinitely
much when it would merge across it. The shortest path of a text in the tropical
semiring (minimum over paths, sum along a path) is then exactly the byte-pair
encoding. Pieces hold the space mark at their start only, so a text falls into
short spans that are composed one by one and remembered.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from paysift.llm import tables as t

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# A Python worker remembers the paths of up to twice so many spans, and so many boundaries.
REMEMBERED, BOUNDARIES = 150_000, 400_000
# Texts whose ids are held at a time.
ROWS = 500
FALLBACK = -2


def read_pieces(model_file: str) -> list[tuple[str, float, str]]:
    """``(piece, score, kind)`` by id; kind is ``piece``, ``byte`` or ``control``.

    Refuses models that the transducer would encode wrongly: other kinds than
    byte-pair models, and normalisers that do more than mark spaces.
    """
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    with open(model_file, "rb") as file:
        stored = ModelProto.FromString(file.read())
    rules = stored.normalizer_spec
    if stored.trainer_spec.model_type != TrainerSpec.BPE:
        raise ValueError(f"{model_file} is not a byte-pair model")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{model_file} normalises texts by {rules.name or 'its own rules'}, which is not supported")
    model = SentencePieceProcessor(model_file=model_file)
    kinds = [
        "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "piece"
        for i in range(model.get_piece_size())
    ]
    return [(model.id_to_piece(i), model.get_score(i), kind) for i, kind in enumerate(kinds)]


class Transducer:
    """Encoder and decoder for one table of pieces (a byte-pair model with byte fallback).

    The normaliser marks spaces with U+2581 and puts one before the text. A
    U+2581 that a text has itself is read as a space, as the model defines it.
    """

    def __init__(self, pieces: list[tuple[str, float, str]]):
        self.ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == "piece"}
        self.lengths = [len(piece) for piece, _, _ in pieces]
        self.rank = {piece: -pieces[i][1] for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a space mark after other characters are not supported")
        self.byte_ids = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(pieces) if kind == "byte"}
        self.arcs = {piece[:n]: -1 for piece in self.ids for n in range(1, len(piece))} | self.ids  # -1: a piece goes on
        self.output = [
            bytes([int(piece[3:5], 16)]) if kind == "byte" else b"" if kind == "control"
            else piece.replace(SPACE, " ").encode()
            for piece, _, kind in pieces
        ]
        apart = "".join(c for c in "\n\t" if not any(c in piece for piece in self.ids))
        self.spans = re.compile(f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + (f"|[{apart}]" if apart else ""))
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                self.halves[piece] = self._last_merge(piece)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.edges = {i: (self._edge(piece, 1), self._edge(piece, 0)) for piece, i in self.ids.items()}
        self.apart: dict[int, bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str]:
        """The two symbols whose merge makes ``piece`` when merging by rank."""
        symbols = list(piece)
        while len(symbols) > 2:
            rank, at = min((self.rank.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == math.inf:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols[0], "".join(symbols[1:])

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """Symbols at the right (1) or left (0) edge while ``piece`` is built: symbol, rank it appears, rank it goes."""
        edge, goes = [], math.inf
        while True:
            appears = self.rank.get(piece, 0) if len(piece) > 1 else -1
            edge.append((piece, appears, goes))
            if piece not in self.halves:
                return edge
            goes, piece = appears, self.halves[piece][side]

    def boundary_stands(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps two pieces apart (of equal merges, the leftmost comes first)."""
        stands = True
        for a, a_from, a_to in self.edges[left][0]:
            for b, b_from, b_to in self.edges[right][1]:
                rank = self.rank.get(a + b)
                if rank is not None and max(rank, a_from, b_from) < a_to and max(rank, a_from, b_from) <= b_to:
                    stands = False
        if len(self.apart) >= BOUNDARIES:
            self.apart.clear()
        self.apart[left << 32 | right] = stands
        return stands

    def shortest_path(self, span: str) -> bytes:
        """Ids (32-bit integers) along the cheapest path of one span.

        Characters without a piece cost one fallback each on every path and all
        other open arcs are free, so the first path that reaches the end is a
        shortest one. Longer pieces are tried first; a state that led nowhere
        isn't entered again.
        """
        size, arc, apart, lengths = len(span), self.arcs.get, self.apart.get, self.lengths
        ids: list[int] = []
        taken: list[tuple[int, int, int, list[int]]] = []  # start, piece before, ids before, arcs not tried
        closed: set[tuple[int, int]] = set()
        start, before = 0, -1
        while start < size:
            untried: list[int] = []
            if not closed or (start, before) not in closed:
                end = start + 1
                found = arc(span[start:end])
                if found is None or found < 0:
                    untried.append(FALLBACK)
                while found is not None:
                    if found >= 0:
                        untried.append(found)
                    if end == size:
                        break
                    end += 1
                    found = arc(span[start:end])
            while True:
                while not untried:  # back to the last state with an arc left
                    closed.add((start, before))
                    start, before, depth, untried = taken.pop()
                    del ids[depth:]
                piece = untried.pop()
                if before < 0 or piece < 0:
                    break
                stands = apart(before << 32 | piece)
                if stands or stands is None and self.boundary_stands(before, piece):
                    break
            taken.append((start, before, len(ids), untried))
            if piece >= 0:
                ids.append(piece)
                start += lengths[piece]
            else:
                ids.extend(self.byte_ids[b] for b in span[start].encode())
                start += 1
            before = piece
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        spans = self.spans.findall(SPACE + text.replace(" ", SPACE))
        paths = list(map(self.known.get, spans))
        if None in paths:
            for at, path in enumerate(paths):
                if path is None:
                    paths[at] = self._remembered(spans[at])
        return np.frombuffer(b"".join(paths), np.int32)

    def _remembered(self, span: str) -> bytes:
        """Path of a span that isn't among the latest; the older half is dropped when the latest are full."""
        path = self.known.get(span) or self.older.get(span) or self.shortest_path(span)
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        if len(span) <= 64:
            self.known[span] = path
        return path

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before it."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _compiled(pieces: tuple) -> Transducer:
    return Transducer(list(pieces))


def _model_file(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def decoder(spark: SparkSession, model_file: str | None = None):
    """Column function that gives the text of an array of piece ids; NULL stays NULL."""
    pieces = spark.sparkContext.broadcast(tuple(read_pieces(_model_file(model_file))))

    @pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = _compiled(pieces.value)
        return pd.Series([None if x is None else model.decode(x) for x in ids], dtype=object)

    return decode


def encode_texts(docs: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``piece_ids`` and whether they decode to the text (``exact``).

    ``model_file`` defaults to the 32k model in the folder that the environment
    variable TOKENIZER_DIR names. It is read where the session runs; its pieces,
    a table of fixed size, go to the executors. An empty text has no ids; a NULL
    text has NULL for both columns. U+2581 in a text compares as a space.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(_model_file(model_file))))
    packed = docs.select(t.whole_row(docs))
    place = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _compiled(pieces.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS).column(0)
                ids, exact = [], []
                for x in rows.field(place):
                    x = x.as_py()
                    ids.append(None if x is None else model.encode(x))
                    exact.append(None if x is None else model.decode(ids[-1]) == x.replace(SPACE, " "))
                columns = [rows, pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "piece_ids", "exact"])

    added = T.StructType().add("piece_ids", T.ArrayType(T.IntegerType())).add("exact", T.BooleanType())
    return packed.mapInArrow(encode, T.StructType([*packed.schema, *added]))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document: ``doc_id, piece_ids, n_pieces, exact``."""
    rows = encode_texts(t.read(spark, tables, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "exact")
