import random

import numpy as np
from pyspark.sql import functions as F

from quayside.llm.paragraph_dedup import bands_for, linked_in_cell, remove_repeated_passages, repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, plain_words, prose


def _similar(a, b):
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a, b)]
    return len(shingles[0] & shingles[1]) >= 0.8 * len(shingles[0] | shingles[1])


def _passages(texts):
    """Groups of paragraphs (document, line) by comparing all pairs."""
    lines = [(d, n, plain_words(line)) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if len(plain_words(line)) >= 20]
    root = list(range(len(lines)))
    for i, (*_, a) in enumerate(lines):
        for j, (*_, b) in enumerate(lines[:i]):
            if root[i] != root[j] and _similar(a, b):
                root = [root[j] if r == root[i] else r for r in root]
    groups = {}
    for (d, n, _), r in zip(lines, root):
        groups.setdefault(r, set()).add((d, n))
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def test_passages_match_all_pairs(spark):
    rng = random.Random(15)
    shared = [prose(rng, n) for n in (60, 25, 200)]

    def edited(text):
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    texts = [prose(rng, 40) + "\n" + rng.choice([edited, str, str.upper])(rng.choice(shared)) + "\n" + prose(rng, 30) for _ in range(40)]
    texts += [*ODD_TEXTS, shared[0] + "\n" + shared[0], "short line\nshort line", shared[2]]
    docs = documents(spark, texts)
    want = _passages(texts)
    for cell in (2_000, 4):
        groups = {}
        for r in repeated_passages(docs, cell=cell).collect():
            line = (texts[r["doc_id"]] or "").encode()[: r["start"]].count(b"\n")
            groups.setdefault((r["first_doc_id"], r["first_start"]), []).append(((r["doc_id"], line), r["removed"]))
        assert {frozenset(p for p, _ in g) for g in groups.values()} == want
        assert all([p for p, removed in g if not removed] == [min(p for p, _ in g)] for g in groups.values())


def test_first_occurrence_stays(spark):
    rng = random.Random(16)
    passage, own = prose(rng, 55), [prose(rng, 30) for _ in range(3)]
    docs = documents(spark, [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", passage, own[2], None, ""]).withColumn("key", F.lit(1))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert {i: r["text"] for i, r in got.items()} == {0: f"{own[0]}\n{passage}", 1: own[1], 3: own[2], 4: None, 5: ""}
    assert got[1]["n_chars"] == len(own[1]) and got[0]["key"] == 1
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_bands_and_cells():
    assert 1 - (1 - 0.8**4) ** bands_for(0.8, 0.999, 4) >= 0.999
    sets = [np.arange(a, a + 10, dtype=np.uint64) for a in (0, 1, 2, 50, 51, 90)]
    assert len(linked_in_cell(sets, 0.8)) == 3 and linked_in_cell(sets, 0.95) == []


def test_runs_are_found_in_any_lines(spark):
    rng = random.Random(18)
    passage, own = prose(rng, 55), [prose(rng, 120) for _ in range(8)]
    wrapped = "\n".join(" ".join(passage.split()[i : i + 9]) for i in range(0, 55, 9))
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage.upper()} {own[3]}", f"{own[4]}\n{wrapped}\n{own[5]}", passage, f"{own[6]} {passage[:150]} {own[7]}"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert got == {0: texts[0], 1: f"{own[2]} {own[3]}", 2: f"{own[4]}\n{own[5]}", 4: texts[4]}
    rows = repeated_passages(docs).collect()
    assert sorted((r["doc_id"], r["n_words"], r["copies"], r["first_doc_id"], r["first_start"], r["removed"]) for r in rows) == [
        (i, 55, 4, 0, len(own[0]) + 1, i > 0) for i in range(4)
    ]


def test_runs_repeated_within_a_document_and_single_words(spark):
    rng = random.Random(19)
    passage, own = prose(rng, 70), [prose(rng, 90) for _ in range(3)]
    texts = [f"{own[0]} {passage} {own[1]} {passage} {own[2]}", "x " * 500, "y " * 300 + own[0][:60], "y " * 400 + own[1][:60]]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: f"{own[0]} {passage} {own[1]} {own[2]}", 1: texts[1], 2: texts[2], 3: own[1][:60]}


def test_missing_and_repeated_ids_and_clashing_columns(spark):
    rng = random.Random(20)
    passage, own = prose(rng, 60), [prose(rng, 80) for _ in range(7)]
    rows = [(None, f"{passage} {own[0]}"), (None, f"{passage} {own[1]}"), (None, f"{passage}\n{own[2]}"), (4, f"{own[3]} {passage}"), (4, f"{own[4]} {passage}"), (5, own[5]), (5, own[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(c) for c in ("_id", "_spans", "doc", "spans", "document", "of")})
    out = remove_repeated_passages(docs)
    assert out.columns == docs.columns
    texts = [r["text"] for r in out.collect()]
    assert len(texts) == 7 and sum(passage in t for t in texts) == 1
    assert sorted(t.replace(passage, "").strip() for t in texts) == sorted([*own[:5], own[5], own[5]])
