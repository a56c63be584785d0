import random
import zlib

from pyspark.sql import functions as F

from quayside.llm.hilbert_shards import assign_shards, document_shards, with_hilbert_index, with_range_number
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_curve_visits_every_cell_in_single_steps(spark):
    for axes, bits in ((2, 4), (3, 3)):
        side = 1 << bits
        cells = spark.range(side**axes).select(*[(F.col("id") / side**i).cast("int").alias(f"x{i}") for i in range(axes)])
        cells = cells.select(*[(F.col(c) % side).alias(c) for c in cells.columns])
        rows = sorted(with_hilbert_index(cells, cells.columns, "at", bits).collect(), key=lambda r: r["at"])
        assert [r["at"] for r in rows] == list(range(side**axes))
        for a, b in zip(rows, rows[1:]):
            assert sum(abs(a[f"x{i}"] - b[f"x{i}"]) for i in range(axes)) == 1


def test_ranges_follow_the_order_and_are_equally_full(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id") * 3).alias("v"))
    got = sorted(((r["v"] or -1, r["n"]) for r in with_range_number(rows, "v", "n", 3).collect()))
    numbers = [n for _, n in got]
    assert numbers == sorted(numbers) and all(abs(numbers.count(n) - 125) <= 1 for n in range(8))


def test_shards_are_even_and_gapless(spark, scratch):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 30)) for _ in range(150))]
    docs = documents(spark, texts).unionAll(documents(spark, texts[:5])).unionAll(documents(spark, [None]).select(F.lit(None).cast("long"), *documents(spark, []).columns[1:]))
    docs.write.parquet(f"{scratch}/t/documents.parquet")
    rows = document_shards(spark, f"{scratch}/t").collect()
    assert len(rows) == len(texts) + 6
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        if r["doc_id"] is not None:
            text = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(docs.limit(0), ["lang", "source"], ["doc_id"]).count() == 0


def test_plan_has_no_python(spark, scratch):
    documents(spark, ["a b", "c"]).write.parquet(f"{scratch}/t/documents.parquet")
    plan = document_shards(spark, f"{scratch}/t")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
