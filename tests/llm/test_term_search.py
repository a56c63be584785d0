"""Ranked search against scoring every document for every item."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.term_search import DocumentTree, benchmark_search, rank_documents
from tests.llm.rows import ODD_TEXTS, alnum, documents, prose


def expected(docs, items, top=10):
    vectors = [(doc_id, Counter(alnum(text))) for doc_id, text in docs]
    vectors = [(doc_id, v, sum(v.values())) for doc_id, v in vectors if v]
    total, held = sum(n for *_, n in vectors), Counter(t for _, v, _ in vectors for t in v)
    weight = {t: math.floor(1000 * math.log((2 * len(vectors) + 2) / (2 * df + 1))) for t, df in held.items()}
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, v, n in vectors:
            m = 100 - 75 + 75 * n * len(vectors) // total
            score = sum(weight[t] * (10**9 * v[t] // (1000 * v[t] + 8 * m)) for t in alnum(text) if t in v)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def items_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("leaf, tree_rows, block_terms", [(2, 50, 10), (16, 1000, 50_000)])
def test_matches_scoring_everything(spark, monkeypatch, leaf, tree_rows, block_terms):
    monkeypatch.setattr(DocumentTree.__init__, "__defaults__", (leaf,))
    rng = random.Random(leaf)
    common = [prose(rng, 1) for _ in range(30)]
    texts = [" ".join(rng.choices(common, k=rng.randint(1, 60)) + [prose(rng, 5)]) for _ in range(300)]
    texts += texts[:40] + [texts[7]] * 50 + [common[0] * 1 + " " + (common[1] + " ") * 70_000] + ODD_TEXTS
    queries = [prose(rng, 8) + " " + " ".join(rng.choices(common, k=6)) for _ in range(15)] + [texts[7], None, "", "nowhereatall", "12 x x x ß 漢字"]
    found = rank_documents(documents(spark, texts).repartition(3), items_of(spark, queries), block_terms=block_terms, tree_rows=tree_rows)
    assert sorted(map(tuple, found.collect())) == expected(list(enumerate(texts)), list(enumerate(queries)))


def test_bounds_hold_and_prune():
    rng = np.random.default_rng(3)
    rows = [np.sort(rng.choice(40, rng.integers(1, 9), replace=False)) for _ in range(4000)]
    starts = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    tree = DocumentTree(np.arange(4000), rng.integers(30, 900, 4000), starts, np.concatenate(rows), rng.integers(1, 30, starts[-1]), 40, leaf=32)
    terms, weights = np.array([3, 17, 39]), np.array([900, 2500, 4000])
    of_term = np.zeros(40, np.int64)
    of_term[terms] = weights
    bounds = tree._bounds(np.arange(len(tree.rows)), terms, weights)
    for (first, end), bound in zip(tree.rows, bounds):
        best = tree._scored(first, end, of_term, [], 1)
        assert not best or best[0][0] <= bound
    visited, scored = [], tree._scored
    tree._scored = lambda first, end, *rest: visited.append(end - first) or scored(first, end, *rest)
    assert tree.search(terms, weights, []) == scored(0, 4000, of_term, [], 10)
    assert sum(visited) < 3000


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (2, "a b"), (9, None), (8, "c")], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("a") for c in ("n", "codes", "item", "score")})
    got = rank_documents(docs, items_of(spark, ["a"])).orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == [2, 5, 5, None]
    assert rank_documents(docs, items_of(spark, ["", None])).collect() == []
    assert rank_documents(docs.where("doc_id = 9"), items_of(spark, ["a"])).collect() == []


def test_whole_documents(spark, odd):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(F.col("doc_id" if name == "documents" else "item_id"), "text").collect()]
    assert sorted(map(tuple, benchmark_search(spark, odd).collect())) == expected(read("documents"), read("benchmark"))
