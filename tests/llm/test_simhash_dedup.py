import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quayside.llm.simhash_dedup import drop_near_duplicates, has_chain, linked_fingerprints, near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, plain_words, prose


def _fingerprint(text):
    words = plain_words(text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _groups(prints):
    """Smallest reachable id by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [prose(rng, n) for n in (5, 80, 400, 900)]
    edited = [t.replace(" ", f" {prose(rng, 1)} ", 1) for t in base] + [t + " end" for t in base]
    texts = [*base, *edited, base[1], *ODD_TEXTS]
    got = {r["doc_id"]: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == _groups(prints)


def test_no_link_is_lost_even_in_split_buckets(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-(2**63), 2**63 - 1, 6)
    near = [int(c) ^ (1 << int(i)) ^ (1 << int(j)) for c in centres for i, j in rng.integers(0, 63, (25, 2))]
    prints = sorted({int(c) for c in centres} | set(near))
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for limit in (2_000, 3):
        assert {tuple(r) for r in linked_fingerprints(frame, bucket_limit=limit).collect()} == want


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(5)
    text = prose(rng, 60)
    docs = documents(spark, [text, text, prose(rng, 60), None, ""]).withColumn("fingerprint", F.lit("mine"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    no_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["text"] or "" for r in drop_near_duplicates(no_ids).collect()) == sorted(["", text, docs.collect()[2]["text"]])


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (2, c)], key=str)


def test_chains_rule_out_pairs_before_the_full_comparison_and_lose_none(spark):
    rng = np.random.default_rng(7)
    widths = [np.uint64(1) << np.uint64(16 * i) for i in range(4)]
    # Differences with two equal segments of four, as the lookup finds them, and all kinds within the limit.
    apart = [int(sum(int(w) * int(v) for w, v in zip(widths, segments))) for segments in rng.integers(1, 2**16, (300, 4)) * rng.permuted([[0, 0, 1, 1]] * 300, axis=1)]
    close = [(1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (300, 2))]
    signed = [(d - 2**64 if d >= 2**63 else d,) for d in apart + close]
    rows = spark.createDataFrame(signed, "difference long").select("difference", has_chain(F.col("difference"), 2, 4).alias("chain")).collect()
    assert all(r["chain"] for r in rows if (r["difference"] % 2**64).bit_count() <= 2)
    left = sum(r["chain"] for r in rows[:300])
    assert left < 250  # the others need no full comparison
