"""Finding licence phrases and notices in texts, by voting on diagonals.

Every rolling pair of words of every text is joined with the places where the
same pair stands in a template. A match at word p of the text and word t of the
template votes for the diagonal p - t, which is where the template would start.

* A **phrase** must match word for word: all its pairs vote for one diagonal.
* A **notice** may have been edited. Words put in or left out move the rest of
  it to a neighbouring diagonal, so diagonals close to each other are merged,
  and the span is verified: it must hold most of the notice's pairs, each
  counted once, in little more room than the notice takes.

Licences of one family share most of their words, so where spans overlap, the notice
that fits best gives the label: of equal shares the one with more pairs.

Templates are a list of bounded length, small enough for every task. Everything is native
SQL. Words are lower-cased runs of letters, digits and non-ASCII characters.
Null and empty texts have no words. Texts are told apart by id and content, so
repeated ids get results of their own and repeated rows equal ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quayside.llm.texts import read_documents, written

#: (label, phrase), found word for word.
PHRASES = (("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license"))
#: (label, opening words of a well-known licence or of the notice that names it), found with edits.
NOTICES = (
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial international license"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives international license"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike international license"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages"),
)
#: Longest template; its word pairs are the bits of a 64-bit number.
MAX_WORDS = 64
#: Diagonals at most this far apart belong to one span.
NEAR_DIAGONALS = 3
#: Lowest share of a notice's word pairs that a span must hold.
MIN_COVERAGE = 0.6
#: Longest span, as a multiple of the notice's length.
MAX_STRETCH = 1.5


def words_of(text: str) -> Column:
    # The Kelvin sign is the one character outside ASCII that lower() turns into an ASCII letter alone.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _rows(spark: SparkSession, names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])))


def template_tables(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> tuple[DataFrame, DataFrame]:
    """All templates, and one row per word pair of each. Notices leave out pairs of two short words, which stand everywhere."""
    templates, pairs = [], []
    for exact, listed in ((True, phrases), (False, notices)):
        for label, text in listed:
            words, number = text.split(), len(templates)
            if len(words) > MAX_WORDS:
                raise ValueError(f"a template has at most {MAX_WORDS} words: {text}")
            held = [(number, i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if exact or len(a) > 3 or len(b) > 3]
            templates.append((number, label, exact, len(words), len(held)))
            pairs += held
    return (
        _rows(spark, ("template", "label", "exact", "n_template", "n_pairs"), templates),
        _rows(spark, ("template", "at", "first", "second"), pairs).withColumn("pair", F.xxhash64("first", "second")),
    )


def find_templates(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``(doc_id, text_hash, label, first_word, exact, coverage)`` for every span that passes."""
    templates, pairs = template_tables(docs.sparkSession, phrases, notices)
    key = ["doc_id", "text_hash"]
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("words"))
    rolling = words.select(*key, "words", F.posexplode("words").alias("place", "word")).select(
        *key, "place", "word", F.get("words", F.col("place") + 1).alias("next_word")
    )
    rolling = rolling.withColumn("pair", F.xxhash64("word", "next_word"))
    same = (F.col("first") == F.col("word")) & (F.col("second") == F.col("next_word"))
    votes = rolling.join(F.broadcast(pairs), "pair").where(same)
    # The template's pairs that a diagonal holds are the bits of one number.
    diagonals = votes.groupBy(*key, "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("held"), F.min("place").alias("from"), F.max("place").alias("to")
    )
    diagonals = written(diagonals, "license_diagonals")  # few rows, and the texts are searched once for both kinds
    diagonals = diagonals.join(F.broadcast(templates), "template")
    whole = diagonals.where(F.col("exact") & (F.bit_count("held") == F.col("n_pairs")))
    template = [*key, "template", "label", "n_template", "n_pairs"]
    in_text = W.partitionBy(*template).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_text) > NEAR_DIAGONALS, F.lit(True))
    merged = diagonals.where("not exact").withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_text))
    merged = merged.groupBy(*template, "span").agg(
        F.bit_count(F.bit_or("held")).alias("n_held"), F.min("from").alias("diagonal"), F.max("to").alias("to")
    )
    coverage = F.col("n_held") / F.col("n_pairs")
    close = F.col("to") + 2 - F.col("diagonal") <= MAX_STRETCH * F.col("n_template")
    verified = merged.withColumn("coverage", coverage).where((coverage >= MIN_COVERAGE) & close)
    # Spans that overlap, directly or through others, are one place of the text.
    by_place = W.partitionBy(*key).orderBy("diagonal", "to", "template")
    so_far = F.max("to").over(by_place.rowsBetween(W.unboundedPreceding, -1))
    verified = verified.withColumn("new_place", F.coalesce(F.col("diagonal") > so_far, F.lit(True)).cast("int"))
    verified = verified.withColumn("text_place", F.sum("new_place").over(by_place))
    closest = W.partitionBy(*key, "text_place").orderBy(F.desc("coverage"), F.desc("n_pairs"), "label", "diagonal")
    verified = verified.withColumn("fit", F.row_number().over(closest)).where("fit = 1")
    out = [*key, "label", F.col("diagonal").cast("long").alias("first_word")]
    return whole.select(*out, F.lit(True).alias("exact"), F.lit(1.0).alias("coverage")).unionAll(
        verified.select(*out, F.lit(False).alias("exact"), "coverage")
    )


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per document: its words, its phrases' places and labels, all labels, and the best coverage."""
    key = ["doc_id", "text_hash"]
    phrase = lambda column: F.when(F.col("exact"), F.col(column))
    labels = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = find_templates(docs, phrases, notices).groupBy(*key).agg(
        F.count(phrase("first_word")).alias("n_base"),
        F.min(phrase("first_word")).alias("first_word"),
        F.max(phrase("first_word")).alias("last_word"),
        labels(phrase("label")).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("coverage").alias("score"),
    )
    found = written(found, "license_spans").withColumnsRenamed({k: f"_{k}" for k in key})
    # Counting needs no lower case.
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.cast("long").alias("n_words"))
    rows = counts.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_documents(spark, base_dir))
