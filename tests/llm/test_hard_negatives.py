"""Hard negatives against comparing every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.hard_negatives import embedding_negatives, mine_hard_negatives, score_intervals

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, every, low=50, high=95):
    fit = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = {r[0]: (r[1], [math.floor(256 * x) for x in r[2]]) for r in fit}
    out = []
    for anchor, (label, v) in vectors.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), other, other_label) for other, (other_label, w) in vectors.items() if other != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and low * -positive <= 100 * -s[0] <= high * -positive][:3]
            out += [(anchor, positive_id, n, s[1], -positive, -s[0]) for n, s in enumerate(inside, 1)]
    return sorted(out)


def made_up(seed, n, size):
    """Vectors around a few centres, with near copies, exact copies and unfit rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = [(i, int(rng.integers(0, 4)), (centres[rng.integers(0, 6)] + rng.normal(size=size) * rng.choice([0.01, 0.5])).tolist()) for i in range(n)]
    rows += [(n + i, i % 3, rows[5][2]) for i in range(60)]
    unfit = [(None, 1, [1.0] * size), (n + 100, None, [1.0] * size), (n + 101, 1, None), (n + 102, 1, [float("nan")] * size)]
    return rows + unfit + [(n + 103, 1, [float("inf")] * size), (n + 104, 2, [None] * size), (n + 105, 1, []), (n + 106, 1, [3.0])]


@pytest.mark.parametrize("block, group, size", [(16, 4, 3), (4096, 1024, 8)])
def test_matches_comparing_everything(spark, block, group, size):
    rows = made_up(size, 400, size)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("v", "block", "group", "row", "window")})
    found = mine_hard_negatives(table, lambda i: i % 10 == 0, block=block, group=group)
    want = expected(rows, 10)
    assert len(want) > 200
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_ids_and_tables_without_rows(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (0, 2, [9.0]), (1, 1, [1.0]), (2, 2, [0.75]), (3, 2, [0.97])]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), lambda i: i == 0).collect() == []


def test_intervals_hold_all_scores():
    rng = np.random.default_rng(2)
    anchors, rows = rng.integers(-99, 99, (50, 7)), rng.integers(-20, 99, (30, 7))
    least, most = score_intervals(anchors, rows.min(0), rows.max(0))
    scores = anchors @ rows.T
    assert (least <= scores.min(1)).all() and (scores.max(1) <= most).all()


def test_whole_embeddings(spark, odd):
    rows = [(r[0], None if r[1] is None else (r[1] + 1) % 10 if r[0] % 7 == 0 else r[1], r[2]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    assert sorted(map(tuple, embedding_negatives(spark, odd).collect())) == expected(rows, 50)
