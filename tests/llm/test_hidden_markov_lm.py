import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import hidden_markov_lm
from quayside.llm.hidden_markov_lm import HiddenMarkovModel, Lookup, document_scores, score_texts
from tests.llm.rows import ODD_TEXTS, documents, plain_words, prose


def _model(rng, states=3, symbols=5):
    rows = [rng.random(shape) + 0.05 for shape in ((states,), (states, states), (symbols, states))]
    return HiddenMarkovModel(rows[0] / rows[0].sum(), rows[1] / rows[1].sum(1, keepdims=True), rows[2] / rows[2].sum(0))


def test_recursions_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = _model(rng)
    texts = [rng.integers(0, 5, n) for n in (5, 4, 4, 1)]
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    want_start, want_move, want_emit, logs = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)), []
    for text in texts:
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
            paths[path] = p
        total = sum(paths.values())
        logs.append(math.log10(total))
        for path, p in paths.items():
            want_start[path[0]] += p / total
            for t, state in enumerate(path):
                want_emit[text[t], state] += p / total
                if t:
                    want_move[path[t - 1], state] += p / total
    model.expected(texts, start, move, emit)
    assert np.allclose(model.forward(texts), logs)
    assert np.allclose(start, want_start) and np.allclose(move, want_move) and np.allclose(emit, want_emit)


def test_blocks_of_long_texts_change_nothing(monkeypatch):
    rng = np.random.default_rng(2)
    model = _model(rng)
    texts = [rng.integers(0, 5, n) for n in (23, 20, 14, 14, 7, 1)]
    found = []
    for block in (1_000, 7, 1):
        monkeypatch.setattr(hidden_markov_lm, "BLOCK", block)
        counts = np.zeros((1 + 3 + 5, 3))
        model.expected(texts, counts[0], counts[1:4], counts[4:])
        found.append((counts, model.forward(texts)))
    for counts, logs in found[1:]:
        assert np.allclose(counts, found[0][0]) and np.allclose(logs, found[0][1])


def test_frequent_words_get_symbols_of_their_own(spark):
    rows = [(b"w%d" % i, 0, 500 if i < 30 else 499) for i in range(50)]
    counts = spark.createDataFrame(rows, "word binary, class int, count long")
    assert [Lookup(counts, symbols).symbols for symbols in (10, 40, 99)] == [30, 40, 50]


def test_held_out_texts_score_above_word_frequencies(spark, scratch):
    rng = random.Random(13)
    topics = [[prose(rng, 1) + end for _ in range(60)] for end in ("ka", "mi", "zo")]  # each text keeps to one
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(topics[i % 3]) for _ in range(80)) for i in range(200))]
    documents(spark, texts).write.parquet(f"{scratch}/t/documents.parquet")
    rows = {r["doc_id"]: r for r in document_scores(spark, f"{scratch}/t").collect()}
    assert len(rows) == len(texts)
    tokens = {i: [*plain_words(t), None] for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = sum(counts.values())
    for i, r in rows.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i in held, len(tokens[i]), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens[i]) and math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert math.isfinite(r["score"])
    later = [rows[i] for i in held if i >= len(ODD_TEXTS)]
    assert sum(r["score"] for r in later) > sum(r["base_score"] for r in later) + 10 * len(later)


def test_small_lookups_change_only_where_counts_come_from(spark):
    rng = random.Random(14)
    docs = documents(spark, [prose(rng, 40) for _ in range(30)]).withColumn("held_out", F.col("doc_id") % 5 == 0)
    few, many = (
        {r["doc_id"]: r for r in score_texts(docs, states=2, rounds=1, symbols=10, words=words).collect()} for words in (10, 5_000)
    )
    for i, r in few.items():
        assert r["n_known"] == many[i]["n_known"] and math.isclose(r["base_score"], many[i]["base_score"])
        assert math.isclose(r["score"], many[i]["score"])
    assert score_texts(docs.limit(0)).count() == 0
