"""Quality rules from how well a text compresses.

Text that repeats itself compresses far better than prose, and random or
encoded data far worse. A text is judged by its Zstandard ratio (compressed
bytes over bytes) against bands for its length, since short texts compress less.

* **The whole text** must lie within a wide band that holds for any prose. Where texts
  are labelled, its ratio must also reach a limit learned from the good ones of its
  language and length. This finds texts that are strewn with symbols or cut into cells.
* **Chunks** find a random or repetitive stretch that the whole ratio averages out. They
  overlap by half and the last one ends with the text, so a stretch of one and a half
  chunks fills one of them, wherever it stands. One incompressible chunk is enough to
  fail. Compressible ones must follow each other, as a heading's rule, a table or the
  indentation of source code fills one or two in good texts.

Scripts of two or three bytes a character compress less, so texts and chunks that are
mostly such characters may have a higher ratio.

Two plain rules come first: a text of under ten words, or one in which over a
fifth of the words lie in repeated five-word windows, fails.

Null and empty texts have no words and fail. Repeated rows get equal verdicts.
Languages and lengths with few good labelled texts have no learned limit.
"""

import math
from collections import Counter
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import byte_column, map_batches, read_documents

#: From this many bytes on: the lowest and the highest ratio of ordinary text.
BANDS = (
    (0, 0.0, 99.0),
    (100, 0.35, 1.10),
    (300, 0.30, 0.88),
    (500, 0.30, 0.81),
    (1_000, 0.25, 0.74),
    (3_000, 0.20, 0.66),
    (10_000, 0.15, 0.62),
)
CHUNK_BYTES = 512
#: Successive compressible chunks that fail a text.
COMPRESSIBLE_CHUNKS = 3
#: Added to the highest ratio where most bytes belong to characters outside ASCII.
SCRIPT_ROOM = 0.25
#: The fewest good labelled texts for one limit.
FEWEST_TEXTS = 20
#: How far below the good texts' middle ratio a limit lies, in standard deviations.
DEVIATIONS = 5.0

#: ``{language: {length class: lowest ratio}}``
Limits = dict[str | None, dict[int, float]]

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


_ASCII = bytes(range(128))


def ratio_of(text: bytes, packer: zstandard.ZstdCompressor) -> float:
    return len(packer.compress(text)) / len(text) if text else 0.0


def length_class(size: int) -> int:
    """Two classes for each doubling of the length."""
    return int(2 * math.log2(size)) if size else 0


def too_compressible(text: bytes, ratio: float) -> bool:
    return ratio < _band(text)[1]


def incompressible(text: bytes, ratio: float) -> bool:
    high = _band(text)[2]
    if ratio <= high:
        return False
    return ratio > high + SCRIPT_ROOM or 2 * len(text.translate(None, _ASCII)) <= len(text)


def _band(text: bytes) -> tuple[int, float, float]:
    return next(b for b in reversed(BANDS) if len(text) >= b[0])


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found at least twice in the text."""
    windows = list(zip(*(islice(words, i, None) for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def plain_rules(text: bytes) -> tuple[list[bytes], int, bool]:
    """The words, how many of them lie in repeated windows, and whether the text fails for it."""
    words = text.split()
    repeats = repeated_window_words(words)
    return words, repeats, len(words) < 10 or 100 * repeats > 20 * len(words)


def measure(text: bytes, packer: zstandard.ZstdCompressor, lowest: dict[int, float] | None = None) -> tuple:
    """The values of ``MEASURES``; ``lowest`` has the learned limits of the text's language."""
    words, repeats, failed = plain_rules(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio = ratio_of(text, packer)
    usual = ratio >= (lowest or {}).get(length_class(len(text)), 0.0) and not too_compressible(text, ratio) and not incompressible(text, ratio)
    last = len(text) - CHUNK_BYTES
    chunks = [text[i : i + CHUNK_BYTES] for i in [*range(0, last, CHUNK_BYTES // 2), last]] if last > 0 else []
    ratios = [ratio_of(chunk, packer) for chunk in chunks]
    dense = sum(map(incompressible, chunks, ratios))
    loose = [len(list(run)) for found, run in groupby(map(too_compressible, chunks, ratios)) if found]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed and usual and not dense and max(loose, default=0) < COMPRESSIBLE_CHUNKS,
        ratio,
        (dense + sum(loose)) / len(chunks) if chunks else 0.0,
    )


def middle_of(values: np.ndarray, counts: np.ndarray) -> float:
    """The median of ``values`` that occur ``counts`` times each."""
    order = np.argsort(values)
    ends = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(ends, [(ends[-1] - 1) // 2, ends[-1] // 2], side="right")].mean())


def learn_limits(docs: DataFrame, labels: DataFrame) -> Limits:
    """Lowest ratios from texts whose ``quality`` is 1 in ``labels`` (doc_id, quality) and that pass the plain rules.

    All such texts count. Their ratios are counted to four digits, so what reaches the
    driver does not grow with the texts. Texts labelled both ways are left out.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")

    def run(batch: pa.RecordBatch) -> dict:
        packer = zstandard.ZstdCompressor(level=3)
        texts = byte_column(batch, "text")
        ratios = [None if plain_rules(text)[2] else ratio_of(text, packer) for text in texts]
        sizes = pa.array(map(length_class, map(len, texts)), pa.int32())
        return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "size": sizes, "ratio": pa.array(ratios, pa.float64())}

    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(good), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Repeated ids are dropped after measuring, so that no text is shuffled.
    measured = map_batches(texts, run, f"doc_id {kind}, lang string, size int, ratio double").where("ratio is not null")
    counted = measured.dropDuplicates(["doc_id"]).groupBy("lang", "size", F.round("ratio", 4).alias("ratio")).count()
    ratios: dict = {}
    for row in counted.toArrow().to_pylist():
        ratios.setdefault((row["lang"], row["size"]), []).append((row["ratio"], row["count"]))
    limits: Limits = {}
    for (lang, size), found in ratios.items():
        values, counts = np.array([v for v, _ in found]), np.array([n for _, n in found])
        if counts.sum() >= FEWEST_TEXTS:
            middle = middle_of(values, counts)
            # The median distance from the middle, as a standard deviation: a few odd texts do not move the limit.
            deviation = 1.4826 * middle_of(np.abs(values - middle), counts)
            limits.setdefault(lang, {})[size] = middle - DEVIATIONS * deviation
    return limits


def _measured(batch: pa.RecordBatch, text_col: str, limits: Limits | None) -> list[tuple]:
    packer = zstandard.ZstdCompressor(level=3)
    langs = batch.column("lang").to_pylist() if limits else [None] * batch.num_rows
    return [measure(text, packer, limits and limits.get(lang)) for text, lang in zip(byte_column(batch, text_col), langs)]


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Limits | None = None) -> DataFrame:
    """One row per document: its id, the counts, the ratios and whether it is kept. ``limits`` need a column ``lang``."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def run(batch: pa.RecordBatch) -> dict:
        return {id_col: batch.column(id_col)} | dict(zip(names, map(list, zip(*_measured(batch, text_col, limits)))))

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col, *(["lang"] if limits else [])), run, f"`{id_col}` {kind}, {MEASURES}")


def keep_good_documents(docs: DataFrame, text_col: str = "text", limits: Limits | None = None) -> DataFrame:
    """The documents that pass every rule, with all their columns."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([row[6] for row in _measured(batch, text_col, limits)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document, with limits learned from the labelled ones."""
    docs = read_documents(spark, base_dir)
    return score_documents(docs, limits=learn_limits(docs, read_labels(spark, base_dir)))
