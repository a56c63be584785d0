"""Removing benchmark passages from training text, with a suffix automaton.

Test items and documents are reduced to lower-cased runs of letters and digits.
All items go into one generalised suffix automaton over words. Streaming a
document through it gives, at every word, the longest run of words ending there
that some item holds. Where that reaches ``window`` words, the window lies in an
item, and its words are hit. An item of fewer words counts as a window itself.

Items are taken in blocks of ``BLOCK_WORDS`` words, each with an automaton of its
own, so any number of items works: the documents then pass once for each block, and
what a pass found is written for the next. Documents are never shuffled.

Null and empty texts have no words; items without words match nothing. Repeated
items count once by their id, and repeated documents each get their own row.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import alnum_words, byte_column, read_documents, rewrite_texts, with_new_texts, written

WINDOW = 10
#: Words of items in one automaton, which takes some 500 bytes a word.
BLOCK_WORDS = 500_000
#: A document with a higher share of its words hit is dropped, not cut.
MAX_COVERAGE = 0.5

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    A state stands for runs of words that end at the same places of the items;
    its runs are ``size[link] + 1`` to ``size`` words long.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.items: dict[int, dict[int, set[str]]] = {}
        self.shortest = window
        self._marks: dict[int, list[tuple[int, set[str]]]] = {}

    def _state(self, size: int, step: dict[int, int], link: int) -> int:
        self.size.append(size)
        self.step.append(step)
        self.link.append(link)
        return len(self.size) - 1

    def _target(self, source: int, word: int) -> int:
        """The state of exactly ``size[source] + 1`` words behind an existing step, split off if need be."""
        there = self.step[source][word]
        if self.size[there] == self.size[source] + 1:
            return there
        part = self._state(self.size[source] + 1, dict(self.step[there]), self.link[there])
        self.link[there] = part
        while source >= 0 and self.step[source].get(word) == there:
            self.step[source][word] = part
            source = self.link[source]
        return part

    def _append(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._target(last, word)
        new, at = self._state(self.size[last] + 1, {}, 0), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._target(at, word)
        return new

    def add_items(self, items: list[tuple[str, list[bytes]]]) -> "ItemAutomaton":
        """Add all items at once; marks need the finished automaton."""
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._append(last, word)
        for item, words in coded:
            width, state = min(len(words), self.window), 0
            self.shortest = min(self.shortest, width)
            for n, word in enumerate(words, 1):
                state = self.step[state][word]
                if n >= width:
                    at = state
                    while self.size[self.link[at]] >= width:
                        at = self.link[at]
                    self.items.setdefault(at, {}).setdefault(width, set()).add(item)
        return self

    def marks(self, state: int) -> list[tuple[int, set[str]]]:
        """Windows that end where the state's runs end: their widths and items."""
        if state not in self._marks:
            found, at = [], state
            while at > 0:
                found += self.items.get(at, {}).items()
                at = self.link[at]
            self._marks[state] = found
        return self._marks[state]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The runs of hit words, as first word and end, and the items that have a window there."""
        codes = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        edges = np.concatenate(([-1], np.flatnonzero(codes < 0), [len(codes)]))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for k in np.flatnonzero(np.diff(edges) > self.shortest).tolist():  # only here a window has room
            state = length = 0
            for i, word in enumerate(codes[edges[k] + 1 : edges[k + 1]].tolist(), int(edges[k]) + 1):
                while state and word not in self.step[state]:
                    state = self.link[state]
                    length = self.size[state]
                if word in self.step[state]:
                    state, length = self.step[state][word], length + 1
                if length >= self.shortest:
                    for width, found in self.marks(state):
                        if width <= length:
                            items |= found
                            first = i + 1 - width
                            while spans and spans[-1][1] >= first:
                                first = min(first, spans.pop()[0])
                            spans.append((first, i + 1))
        return spans, items


def item_automata(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over the items' texts, a bounded number of words each."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
    for item, text in rows:
        words = alnum_words(bytes(text or b""))
        if block and size + len(words) > block_words:
            yield ItemAutomaton(window).add_items(block)
            block, size = [], 0
        block.append((item or "", words))
        size += len(words)
    yield ItemAutomaton(window).add_items(block)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` per document: the hit runs of words and the matching item ids."""
    return _with_all_matches(docs.select("doc_id", "text"), items, window, block_words).drop("text")


def _with_all_matches(rows: DataFrame, items: DataFrame, window: int, block_words: int) -> DataFrame:
    """``rows`` with ``n_words``, ``spans`` and ``items`` of their texts, over all blocks of items."""
    spans, names = "array<struct<first:long,end:long>>", "array<string>"
    rows = rows.select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast(spans).alias("spans"), F.array().cast(names).alias("items")
    )
    for block, automaton in enumerate(item_automata(items, window, block_words)):
        rows = _with_matches(written(rows, "item_matches") if block else rows, automaton)
    return rows


def _with_matches(rows: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            old = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for text, (old_spans, old_items) in zip(byte_column(batch, "text"), old):
                words = alnum_words(text)
                hits, found = shared.value.match(words)
                counts.append(len(words))
                spans.append([{"first": a, "end": b} for a, b in _merged([*hits, *((s["first"], s["end"]) for s in old_spans)])])
                items.append(sorted(found.union(old_items)))
            for name, values in (("n_words", counts), ("spans", spans), ("items", items)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return rows.mapInArrow(run, rows.schema)


def _merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def remove_items(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The documents without the runs of words that test items hold, with all their columns.

    A document that has more than ``max_coverage`` of its words in such runs is dropped.
    The runs of all blocks of items are found before anything is cut, so the result
    does not depend on how items fall into blocks.
    """
    automata = item_automata(items, window, block_words)
    automaton = next(automata)
    if next(automata, None) is None:
        return _without_items(docs, automaton, max_coverage)
    del automaton, automata

    def cut(batches: Iterator[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[(s["first"], s["end"]) for s in spans] for spans in batch.column("spans").to_pylist()]
            sizes = batch.column("n_words").to_pylist()
            batch = batch.select(["document", "text"])
            yield with_new_texts(batch, lambda i, text: None if _n_hit(hits[i]) > limit * sizes[i] else without_words(text, hits[i]))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_column(batch, "text")
            document = pa.RecordBatch.from_struct_array(batch.column("document"))
            yield with_new_texts(document, lambda i, _: texts[i])

    rows, clean, limit = docs.select(F.struct(*docs.columns).alias("document"), "text"), None, max_coverage
    while True:
        found = written(_with_all_matches(rows, items, window, block_words), "item_matches")
        free = found.where("size(spans) = 0").select("document", "text")
        clean = free if clean is None else clean.union(free)
        hit = found.where("size(spans) > 0")
        if hit.isEmpty():
            return clean.mapInArrow(restore, docs.schema)
        # Again, as what a cut joins may match too; the limit is for the unchanged text.
        rows, limit = hit.mapInArrow(partial(cut, limit=limit), rows.schema), 1.0


def _n_hit(hits: list[tuple[int, int]]) -> int:
    return sum(end - first for first, end in hits)


def without_words(text: bytes, hits: list[tuple[int, int]]) -> bytes:
    """The text without these runs of words, given in order."""
    places = [m.span() for m in _WORD.finditer(text)]
    for first, end in reversed(hits):
        text = text[: places[first][0]] + text[places[end - 1][1] :]
    return text


def _without_items(docs: DataFrame, automaton: ItemAutomaton, max_coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def clean(text: bytes) -> bytes | None:
        words = alnum_words(text)
        hits = _merged(shared.value.match(words)[0])
        if _n_hit(hits) > max_coverage * len(words):
            return None
        while hits:  # again, as what a cut joins may match too
            text = without_words(text, hits)
            hits = _merged(shared.value.match(alnum_words(text))[0])
        return text

    return rewrite_texts(docs, clean)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark windows, and a digest of the items concerned."""
    found = find_items(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
