import random

import corpus_pipeline
from quayside.llm.texts import read_documents
from tests.llm.rows import ODD_TEXTS, alnum, documents, prose


def test_stages_act_and_keep_clean_documents(spark, scratch):
    rng = random.Random(17)
    clean = [prose(rng, 120) for _ in range(12)]
    item, passage = prose(rng, 30), prose(rng, 60)
    texts = [*clean, clean[0], f"{prose(rng, 80)}\n{passage}", f"{prose(rng, 80)}\n{passage}", f"{prose(rng, 90)} {item}", "so short", *ODD_TEXTS]
    documents(spark, texts).write.parquet(f"{scratch}/t/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/t/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/t/labels.parquet")
    docs = read_documents(spark, f"{scratch}/t")
    columns = docs.columns
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, f"{scratch}/t").write.parquet(f"{scratch}/stage-{n}")
        docs = spark.read.parquet(f"{scratch}/stage-{n}")
        assert docs.columns == columns
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i: left.get(i) for i in range(12)} == dict(enumerate(clean))
    assert sorted(left) == [*range(12), 13, 14, 15]
    assert passage in left[13] and passage not in left[14] and " ".join(alnum(item)) not in " ".join(alnum(left[15]))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{scratch}/t").collect()} == set(left)
