"""Shared lines against a plain restatement over whole small tables."""

import random
import re

from pyspark.sql import functions as F

from quayside.llm.line_dedup import document_line_drops, drop_common_lines, without_common_lines
from tests.llm.rows import documents, prose


def key_of(line):
    stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)


def expected(rows, min_chars=20, min_documents=3):
    """(id, lines, dropped, kept text) by comparing all documents with each other; ids must differ."""
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key_of(x)) < min_chars or len(holders[key_of(x)]) < min_documents or doc_id == max(holders[key_of(x)])]
        out.append((doc_id, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out)


def test_matches_a_plain_comparison(spark):
    rng = random.Random(5)
    shared = [prose(rng, n) for n in (2, 6, 9, 12, 15)] + ["ÄÖÜ ß é ñ 漢字漢字漢字漢字", "nineteen characters", "twenty characters ok", " edge is no blank here "]
    texts = [None, "", "\n\n", "x" * 200_000 + "\n" + shared[3]]
    for _ in range(60):
        lines = rng.choices(shared, k=rng.randint(0, 5)) + [prose(rng, rng.randint(0, 12)) for _ in range(3)]
        rng.shuffle(lines)
        texts.append("\n".join(rng.choice(["", " ", "\t\x0b"]) + rng.choice([x, x.upper() if x.isascii() else x]) + rng.choice(["", "\r"]) for x in lines))
    rows = list(enumerate(texts))
    found = without_common_lines(documents(spark, texts)).select("document.doc_id", "n_lines", "n_dropped", "document.text", "document.n_chars")
    got = sorted((r[0], r[1], r[2], r[3] or "") for r in found.collect())
    assert got == expected(rows)
    assert sum(r[2] for r in got) > 50
    assert all(r["n_chars"] == len(r["text"]) for r in found.collect() if r["text"] is not None)


def test_missing_and_repeated_ids_and_clashing_columns(spark):
    line = "this very line is in every text"
    rows = [(None, f"{line}\na"), (None, f"{line}\nb"), (7, f"{line}\nc"), (7, f"{line}\nc"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(c) for c in ("doc", "hash", "drop", "last", "document", "n_lines", "odd name, too")})
    out = drop_common_lines(docs)
    assert out.columns == docs.columns
    assert sorted(r["text"] or "" for r in out.collect()) == ["", "a", "b", f"{line}\nc", f"{line}\nc"]
    # Two rows that are equal are one document, so here only two hold the line.
    assert drop_common_lines(docs.where("doc_id = 7 or text like '%a'")).where(F.col("text").contains(line)).count() == 3


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_whole_documents(spark, odd):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    want = [r[:3] for r in expected(rows)]
    assert sorted((r[0], r[1], r[2]) for r in document_line_drops(spark, odd).collect()) == want
