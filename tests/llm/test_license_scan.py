import random

from pyspark.sql import functions as F

from quayside.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm.rows import ODD_TEXTS, alnum, documents, prose


def test_phrases_equal_brute_force_and_edited_notices_are_found(spark):
    rng = random.Random(12)
    notices = dict(NOTICES)
    edited = notices["bsd"].replace("source and", "source form and").replace("without ", "")
    texts = [
        "The MIT License, mit-license; mit  license mit", prose(rng, 30) + " GNU General\nPublic License cc by apache license",
        "gnu general public", prose(rng, 20) + " " + edited.title() + " " + prose(rng, 20),
        " ".join(w + " " + prose(rng, 3) for w in notices["bsd"].split()), "cc\u212a by \u212a cc by", "mit license" * 2, "cc by " * 500, *ODD_TEXTS,
    ]
    docs = documents(spark, texts).unionAll(documents(spark, ["other mit license"])).unionAll(documents(spark, texts[:1])).withColumn("pair", F.lit(1))
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "other mit license" if r["doc_id"] == 0 and r["n_words"] == 3 else texts[r["doc_id"]]
        words = alnum(text)
        places = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places] or [None]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts), max(starts))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[3]["labels"] == "bsd" and by_id[3]["score"] < 1 and by_id[4]["labels"] == ""
    assert scan_licenses(docs.limit(0)).count() == 0
    assert "Python" not in scan_licenses(docs)._jdf.queryExecution().toString()


def test_the_closest_notice_of_a_family_gives_the_label(spark):
    rng = random.Random(13)
    texts = {
        "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
        "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    }
    both = f"{texts['isc']} {prose(rng, 5)} {texts['lgpl']}"
    bodies = [f"{prose(rng, 30)} {t} {prose(rng, 30)}" for t in texts.values()]
    rows = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(spark, [*bodies, both, *dict(NOTICES).values()])).collect()}
    assert [rows[i] for i in range(len(texts) + 1)] == [*texts, "isc,lgpl"]
    for i, label in enumerate(dict(NOTICES), len(texts) + 1):
        assert label in rows[i].split(","), label
