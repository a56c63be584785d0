import random

from quayside.llm.decontamination import find_items, remove_items
from tests.llm.rows import ODD_TEXTS, alnum, documents, prose


def _brute(text, items, window=10):
    words, hit, found = alnum(text), set(), set()
    for item, content in items:
        own = alnum(content)
        width = min(window, len(own))
        for k in range(len(own) - width + 1 if own else 0):
            for i in range(len(words) - width + 1):
                if words[i : i + width] == own[k : k + width]:
                    hit.update(range(i, i + width))
                    found.add(str(item))
    return len(words), hit, sorted(found)


def test_matches_equal_brute_force(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, n)) for i, n in enumerate((25, 40, 10, 3, 12))] + [(9, None), (10, ""), (11, "a a a a a a a a a a a a")]
    cut = lambda text, a, b: " ".join(text.split()[a:b])
    texts = [
        prose(rng, 50) + ". " + cut(items[0][1], 3, 14).upper() + ", " + prose(rng, 20),
        cut(items[0][1], 0, 9) + " x " + cut(items[1][1], 0, 9),
        items[2][1] + "-" + items[3][1] + "\n" + items[1][1],
        "a " * 15,
        prose(rng, 300),
        *ODD_TEXTS,
    ]
    docs = documents(spark, texts)
    tests = spark.createDataFrame(items, "item_id int, text string")
    for block_words in (10**6, 30):
        for r in find_items(docs, tests, block_words=block_words).collect():
            n, hit, found = _brute(texts[r["doc_id"]], items)
            assert (r["n_words"], r["items"]) == (n, found)
            assert {i for s in r["spans"] for i in range(s["first"], s["end"])} == hit


def test_passages_are_cut_and_copies_dropped(spark):
    rng = random.Random(7)
    item, left, right = prose(rng, 30), prose(rng, 60), prose(rng, 60)
    docs = documents(spark, [f"{left} {item}. {right}", item, left, None]).selectExpr("*", "7 as spans")
    tests = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = {r["doc_id"]: r for r in remove_items(docs, tests).collect()}
    assert sorted(got) == [0, 2, 3]
    assert alnum(got[0]["text"]) == alnum(left + " " + right) and got[0]["n_chars"] == len(got[0]["text"])
    assert got[2]["text"] == left and got[3]["text"] is None and got[0]["spans"] == 7
    assert remove_items(docs, tests.limit(0)).count() == 4


def test_removal_does_not_depend_on_blocks(spark):
    rng = random.Random(8)
    words, other, left, right = prose(rng, 35).split(), prose(rng, 30), prose(rng, 60), prose(rng, 60)
    items = [(1, " ".join(words[:30])), (2, " ".join(words[20:])), (3, other)]
    both = f"{items[0][1]} {prose(rng, 40)} {other}"  # under half of it lies in either item, over half in both
    split = f"{left} {' '.join(words[:8])} {other} {' '.join(words[8:16])} {right}"  # only the cut joins enough words of an item
    docs = documents(spark, [f"{left} {' '.join(words)} {right}", both, left, None, split])
    tests = spark.createDataFrame(items, "item_id int, text string")
    for block_words in (10**6, 30):
        got = {r["doc_id"]: r for r in remove_items(docs, tests, block_words=block_words).collect()}
        assert {i: alnum(r["text"]) for i, r in got.items()} == {0: alnum(f"{left} {right}"), 2: alnum(left), 3: [], 4: alnum(f"{left} {right}")}
        assert got[0]["n_chars"] == len(got[0]["text"]) and got[3]["text"] is None
