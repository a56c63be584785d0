import argparse
import base64
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quayside.llm.compression_quality import keep_good_documents, learn_limits, middle_of, score_documents
from tests.llm.rows import ODD_TEXTS, documents, plain_words, prose


def _expected(text):
    words = (text or "").split() if (text or "").isascii() else None
    windows = list(zip(*(words[i:] for i in range(5))))
    counts = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return len(words), len(hit)


def test_counts_and_verdicts(spark):
    rng = random.Random(1)
    good = [prose(rng, n) for n in (40, 200, 3000)]
    looped = (prose(rng, 12) + "\n") * 40
    noise = "".join(chr(rng.randrange(33, 127)) for _ in range(9000)).replace(" ", "") + " a" * 12
    half_noise = prose(rng, 3000) + " " + " ".join("".join(chr(rng.randrange(48, 123)) for _ in range(70)) for _ in range(400))
    texts = [*good, looped, noise, half_noise, *[t for t in ODD_TEXTS if (t or "").isascii()]]
    got = {r["doc_id"]: r for r in score_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == _expected(text)
    assert [got[i]["kept"] for i in range(6)] == [True, True, True, False, False, False]
    assert got[3]["n_dup_lines"] == 39 and got[3]["base_failed"] and not got[5]["base_failed"]
    assert got[0]["word_chars"] == len(texts[0].replace(" ", ""))
    assert not any(got[i]["kept"] for i in range(6, len(texts)))


def test_filter_keeps_columns_and_verdicts(spark):
    rng = random.Random(2)
    docs = documents(spark, [prose(rng, 50), None, "short", prose(rng, 60)]).selectExpr("*", "1 as kept", "'x' as ratio")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_encoded_stretch_fails_wherever_it_stands(spark):
    rng = random.Random(3)
    # Random bytes made up for the test, encoded as they are where a page embeds a file.
    encoded = lambda size: base64.b64encode(rng.randbytes(size)).decode()[:size]
    text = lambda size: prose(rng, size)[:size]
    clean = [text(n) for n in (400, 700, 1_500, 4_100, 60_000)]
    tailed = [f"{text(a)} {encoded(b)}" for a, b in ((4_100, 4_000), (3_000, 1_000), (600, 600), (60_000, 800))]
    inside = [f"{text(a)} {encoded(800)} {text(2_000)}" for a in (100, 1_300, 9_000)]
    got = {r["doc_id"]: r["kept"] for r in score_documents(documents(spark, [*clean, *tailed, *inside])).collect()}
    assert [got[i] for i in sorted(got)] == [True] * 5 + [False] * 7


def test_symbols_equal_brute_force_in_any_script(spark):
    texts = ["a # b * c $ % & | < >", "价格 ＃ # 五 元 $5 & 更多|", "naïve <b>é</b> — №5 ¦ | |", None, ""]
    got = {r["doc_id"]: r for r in score_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert got[i]["word_chars"] == len("".join(plain_words(text))) and got[i]["n_words"] == len(plain_words(text))


def test_other_scripts_and_source_code_are_kept(spark):
    chinese = (
        "春天 来了，公园 里 的 花 都 开 了，孩子们 在 草地 上 奔跑，老人 坐 在 长椅 上 晒 太阳。昨天 下午 我 和 朋友 去 了 一家 新开 的 餐馆，"
        "点 了 几道 当地 的 特色 菜，味道 相当 不错。科学家 发现，深海 中 生活 着 许多 从未 见过 的 生物，它们 依靠 海底 热泉 提供 的 能量 生存。"
        "这座 城市 的 历史 可以 追溯 到 两千 多 年 前，当时 商人 沿着 河流 运输 丝绸、茶叶 与 瓷器。冬季 气温 很低，湖面 结冰，许多 游客 前来 滑雪。"
    )
    code = open(argparse.__file__).read()
    ruled = "\n".join(f"{'-' * 300}\n{prose(random.Random(i), 250)}" for i in range(4))
    looped = prose(random.Random(8), 900) + "\n" + "=- " * 700 + prose(random.Random(9), 900)
    got = {r["doc_id"]: r["kept"] for r in score_documents(documents(spark, [chinese, code, ruled, looped])).collect()}
    assert got == {0: True, 1: True, 2: True, 3: False}


def test_limits_learned_from_good_texts_find_symbol_strewn_ones(spark):
    rng = random.Random(4)
    good = [prose(rng, 300)[:1_500] for _ in range(90)]
    strewn = [" ".join(w + "$$$" for w in prose(rng, 300).split())[:1_500] for _ in range(10)]
    docs = documents(spark, good + strewn)
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(0, 0), (None, 1), (5, 1), (99, 0)], "doc_id long, quality int")
    limits = learn_limits(docs, labels)
    assert list(limits) == ["en"] and len(limits["en"]) == 1
    assert {r["doc_id"] for r in keep_good_documents(docs, limits=limits).collect()} == set(range(90))
    assert learn_limits(docs, labels.limit(0)) == {} and learn_limits(docs.limit(0), labels) == {}
    assert keep_good_documents(docs.withColumn("lang", F.lit(None).cast("string")), limits=limits).count() == 100


def test_limits_are_learned_from_every_good_text(spark):
    # Made up: 50,100 short good texts, in languages that each have just enough.
    text = prose(random.Random(6), 12)
    docs = spark.range(50_100).selectExpr("id AS doc_id", f"'{text}' AS text", "string(id div 20) AS lang")
    assert len(learn_limits(docs, docs.selectExpr("doc_id", "1 AS quality"))) == 2_505


def test_middle_of_counted_values():
    values, counts = np.array([0.5, 0.1, 0.3]), np.array([3, 2, 1])
    assert middle_of(values, counts) == np.median(np.repeat(values, counts))
