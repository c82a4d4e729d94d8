"""Ranked search against a score of every document, on small texts made here."""

from __future__ import annotations

import math
import random
import re

from paysift.llm import lexical_search

COLUMNS = "doc_id long, text string, score string"


def expected(docs, items, best=10):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in found]

    texts = [(doc, terms(text)) for doc, text, *_ in docs]
    texts = [x for x in texts if x[1]]
    total, out = sum(len(x) for _, x in texts), []
    for item, text in items:
        scores = []
        for doc, own in texts:
            m, score = 25 + 75 * len(own) * len(texts) // total, 0
            for term in terms(text):
                df, tf = sum(term in x for _, x in texts), own.count(term)
                score += math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        out += [(item, k + 1, None if doc == math.inf else doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(out, key=str)


def made_rows(seed, n):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    docs = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(n)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 30])))) for i in range(12)]
    return docs + [(n + k, docs[k][1].upper() + " Éa éa") for k in range(20)], items + [(90, "éa Éa"), (91, None), (92, "?!"), (93, "unseen")]


def test_ranks_match_a_score_of_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 9)
    docs, items = made_rows(1, 250)
    docs += [(None, docs[0][1]), (0, docs[0][1]), (7000, None), (7001, ""), (7002, "w1 " * 50_000)]
    got = lexical_search.best_documents(
        spark.createDataFrame([(*row, "x") for row in docs], COLUMNS).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect()), key=str) == expected(docs, items)


def test_empty_tables_have_no_ranks(spark):
    none, item = spark.createDataFrame([], COLUMNS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(none, item).count() == 0
    assert lexical_search.best_documents(spark.createDataFrame([(1, "a", "x")], COLUMNS), item.limit(0)).count() == 0
