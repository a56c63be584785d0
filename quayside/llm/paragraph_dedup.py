"""Removing passages that repeat across documents: similar paragraphs, then equal runs of words.

**Paragraphs** are found by MinHash. A paragraph is a line of at least ``MIN_WORDS`` words; shorter ones (headings,
list items) repeat for good reasons. Two paragraphs are linked where the Jaccard
similarity of their five-word shingles is ``SIMILARITY`` or more.

1. Every paragraph gets MinHash values, joined into bands. Their number is tuned
   so that a pair at the limit shares a band with probability ``RECALL``.
2. Equal paragraphs are one from here on, however often they occur.
3. Paragraphs that share a band meet, and their exact similarity is computed from
   all their shingles. A band that over ``CELL`` paragraphs share is cut into
   blocks, and each pair of blocks meets in a task of its own. What leaves a task
   is at most one link per paragraph, enough to connect all that are linked there.
4. Linked paragraphs form a passage. Its first occurrence, by document id and
   position, stays; the others are removed.

**Runs** are found in what then remains, whatever lines they stand in: every run of
``RUN`` or more words that also stands elsewhere, to its exact ends.

1. Of the hashes of all ``ANCHOR``-word windows, those stay that are the lowest of
   some ``RUN - ANCHOR + 1`` neighbours. Equal runs keep equal ones, at least one each.
2. Only near hashes that occur twice outside the removed paragraphs, all ``RUN``-word
   windows are compared. The first place of each window stays, and neighbouring
   windows that are removed form a run.

A window that overlaps its own next occurrence (one word over and over) does not
count as repeated within its document, only across documents.

A document is known by its id and text: rows that are equal in both keep or lose the
same passages, and rows with a missing or repeated id are told apart by
their texts. A missing id comes before all others. Null and empty texts have no
paragraphs. All columns are carried along, whatever their names.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.texts import Scratch, byte_column, read_documents, with_new_texts, written
from quayside.operators.components import component_roots

MIN_WORDS = 20
SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: MinHash values in a band.
ROWS = 4
#: Most paragraphs of one band that a task compares at a time.
CELL = 2_000
#: Fewest words of a repeated run that is found in any place.
RUN = 50
ANCHOR = 25


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """The fewest bands that find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def paragraphs(text: bytes, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, list[bytes]]]:
    """Start and end (in bytes), number of words before, and lower-cased words of each paragraph."""
    found, at, before = [], 0, 0
    for line in text.split(b"\n"):
        words = line.lower().split()
        if len(words) >= min_words:
            found.append((at, at + len(line), before, words))
        at += len(line) + 1
        before += len(words)
    return found


def documents_by_content(docs: DataFrame) -> DataFrame:
    """``(doc, text)``: texts with what tells documents apart, their id and a hash of the text."""
    return docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")).alias("doc"), "text")


def same_document(a: Column, b: Column) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])


def _schema(docs: DataFrame, columns: str) -> StructType:
    """``doc`` as ``docs`` has it, and further columns."""
    return StructType([docs.schema["doc"], *StructType.fromDDL(columns)])


def shingle_hashes(paragraphs: list[list[bytes]], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every run of ``size`` words of each paragraph, and where each one's hashes start.

    A paragraph of fewer words has one for all of them.
    """
    lengths = np.array([len(words) for words in paragraphs])
    if lengths.min() < size:
        parts = [shingle_hashes([words], min(size, len(words)))[0] for words in paragraphs]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])[:-1]
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(paragraphs)), np.uint64, lengths.sum())
    total = np.zeros(len(own) - size + 1, np.uint64)
    for i in range(size):
        total = mix(total + own[i : len(total) + i])
    inside, ends = np.ones(len(own), bool), np.cumsum(lengths)
    for back in range(1, size):  # the last runs would reach into the next paragraph
        inside[ends - back] = False
    counts = lengths - size + 1
    return total[inside[: len(total)]], np.cumsum(counts) - counts


def band_hashes(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One 32-bit number per band for each paragraph; ``starts`` says where its shingles begin in ``hashes``."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    out = np.zeros((len(starts), bands), np.uint64)
    for i, seed in enumerate(seeds):
        low = np.minimum.reduceat((hashes ^ seed) * np.uint64(0x9E3779B97F4A7C15), starts)
        out[:, i // rows] = mix(out[:, i // rows] + low)
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def paragraph_key(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def find_paragraphs(docs: DataFrame, bands: int, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, start, end, before, n_words, key, bands)`` for every paragraph."""
    names = ["doc", "start", "end", "before", "n_words", "key", "bands"]

    def rows_of(found: list, docs: pa.Array) -> pa.RecordBatch:
        rows, begins, ends, before, words = zip(*found)
        values = pa.array(band_hashes(*shingle_hashes(words), bands).ravel())
        numbers = [pa.array(c, pa.int64()) for c in (begins, ends, before, [len(w) for w in words])]
        columns = [docs.take(pa.array(rows)), *numbers, pa.array([paragraph_key(w) for w in words], pa.binary())]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, bands), pa.int32()), values)
        return pa.RecordBatch.from_arrays([*columns, lists], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row, text in enumerate(byte_column(batch, "text")):
                found += [(row, *p) for p in paragraphs(text, min_words)]
                size += len(text)
                if size > 400_000 and found:
                    yield rows_of(found, batch.column("doc"))
                    found, size = [], 0
            if found:
                yield rows_of(found, batch.column("doc"))

    return docs.mapInArrow(run, _schema(docs, "start long, end long, before long, n_words long, key binary, bands array<int>"))


def linked_in_cell(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets reachable over pairs of at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    holders, edges = owners[order], np.concatenate(([0], np.cumsum(np.bincount(codes))))
    group, links, at = np.arange(len(sets)), [], 0
    for i, size in enumerate(sizes.tolist()):
        own = codes[at : at + size]
        at += size
        shared = np.bincount(np.concatenate([holders[edges[c] : edges[c + 1]] for c in own.tolist()]), minlength=len(sets))
        near = np.flatnonzero(shared >= similarity * (sizes + size - shared) - 1e-9)
        for other in np.unique(group[near]).tolist():
            if other != group[i]:
                links.append((i, other))
                group[group == other] = group[i]
    return links


def link_paragraphs(docs: DataFrame, distinct: DataFrame, scratch: Scratch, similarity: float = SIMILARITY, cell: int = CELL) -> DataFrame:
    """Links ``(a, b)`` between the numbers of distinct paragraphs, enough to connect all similar ones.

    ``distinct`` has each paragraph's ``number``, ``key``, ``bands`` and one occurrence ``at``.
    """
    banded = distinct.select("number", F.posexplode("bands").alias("band", "value")).select(
        "number", (F.shiftleft(F.col("band").cast("long"), 32) + F.col("value")).alias("band")
    )
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.written(banded.join(shared, "band"), "shared_bands")
    # Similar paragraphs share several bands; bands of the same paragraphs are compared once.
    contents = [F.bit_xor(F.xxhash64("number", F.lit(seed))).alias(f"contents{seed}") for seed in (0, 1)]
    once = members.groupBy("band", "size").agg(*contents).groupBy("size", "contents0", "contents1").agg(F.min("band").alias("band"))
    members = members.join(once.select("band"), "band")
    wanted = distinct.join(members.select("number").distinct(), "number", "left_semi").groupBy(F.col("at.doc").alias("of")).agg(
        F.collect_list(F.struct("number", "key", "at.start", "at.end")).alias("wanted")
    )

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(byte_column(batch, "text"), batch.column("wanted").to_pylist()):
                for place in places:
                    words = text[place["start"] : place["end"]].lower().split()
                    if words and paragraph_key(words) == place["key"]:
                        rows.append((place["number"], np.unique(shingle_hashes([words])[0]).tobytes()))
            numbers, sets = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(sets, pa.binary())], names=["number", "shingles"])

    texts = docs.join(wanted, same_document(F.col("doc"), F.col("of"))).select("text", "wanted")
    sets = scratch.written(texts.mapInArrow(shingles, "number long, shingles binary"), "paragraph_shingles").dropDuplicates(["number"])

    blocks = F.ceil(F.col("size") / cell).cast("int")
    own = F.pmod(F.xxhash64("number"), blocks).cast("int")
    cells = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = cells.select("number", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    cells = cells.join(sets, "number").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("band", "i", "j", "number", "shingles"))))
        links = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            *_, numbers, found = zip(*group)
            if len(numbers) > 1:
                pairs = linked_in_cell([np.frombuffer(s, np.uint64) for s in found], similarity)
                links += [(numbers[a], numbers[b]) for a, b in pairs]
            if len(links) > 50_000:
                yield _links(links)
                links = []
        yield _links(links)

    return cells.mapInArrow(compare, "a long, b long")


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def slide(join: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``join`` over every window of ``size`` values, which may count values twice where it overlaps."""
    if len(values) < size:
        return values[:0]
    width = 1
    while width < size:
        step = min(width, size - width)
        values = join(values[:-step], values[step:])
        width += step
    return values


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` words; none where there are fewer."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return slide(lambda a, b: mix(mix(a) + b), own, size)


def anchors(words: list[bytes], size: int = ANCHOR, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that are the lowest of some ``run - size + 1`` neighbours."""
    hashes, near = run_hashes(words, size), run - size + 1
    lowest = slide(np.minimum, hashes, near)
    if not len(lowest):
        return np.zeros(0, np.int64), lowest
    at = np.flatnonzero(slide(np.maximum, np.pad(lowest, near - 1), near) == hashes)
    return at, hashes[at]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.pad(((codes != 32) & ((codes < 9) | (codes > 13))).astype(np.int8), 1)
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def windows_near(text: bytes, near: list[int], gone: list[dict]) -> tuple[np.ndarray, ...]:
    """The ``RUN``-word windows around the anchors ``near`` that touch no span of ``gone``.

    Their first words, starts, ends and hashes, whether they overlap an equal window, and
    for the first of equal windows how many there are (one if they overlap), else 0.
    """
    hashes = run_hashes(text.lower().split(), RUN)
    starts, ends = word_places(text)
    wanted = np.zeros(len(hashes), bool)
    for at in near:
        wanted[max(at - RUN + ANCHOR, 0) : at + 1] = True
    for span in gone:
        first, end = np.searchsorted(starts, [span["start"], span["end"]])
        wanted[max(first - RUN + 1, 0) : end] = False
    at = np.flatnonzero(wanted)
    at = at[np.argsort(hashes[at], kind="stable")]
    found = hashes[at]
    close = np.flatnonzero((found[1:] == found[:-1]) & (np.diff(at) < RUN))
    loops = np.isin(found, found[close])
    heads = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
    copies = np.zeros(len(at), np.int64)
    copies[heads] = np.where(loops[heads], 1, np.diff(heads, append=len(at)))
    return at, starts[at], ends[at + RUN - 1], found.view(np.int64), loops, copies


def repeated_runs(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Every occurrence of equal runs of at least ``RUN`` words outside the spans ``removed``, as ``repeated_passages`` has them."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.lower().split()) for text in byte_column(batch, "text")]
            if found:
                ends = pa.array(np.cumsum([0, *(len(at) for at, _ in found)]), pa.int32())
                at, hashes = map(np.concatenate, zip(*found))
                lists = [pa.ListArray.from_arrays(ends, pa.array(a)) for a in (at.astype(np.int32), hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays([batch.column("doc"), *lists], names=["doc", "at", "hash"])

    scratch = Scratch(docs.sparkSession, "anchors")
    marks = scratch.written(docs.mapInArrow(find_anchors, _schema(docs, "at array<int>, hash array<long>")).where("size(at) > 0"), "run_anchors")
    gone = removed.groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("start", "end", "before", "n_words")).alias("gone"))
    marks = marks.join(gone, same_document(F.col("doc"), F.col("of")), "left").select("doc", "gone", F.explode(F.arrays_zip("at", "hash")).alias("mark"))
    touches = F.exists("gone", lambda span: (span["before"] < F.col("mark.at") + ANCHOR) & (F.col("mark.at") < span["before"] + span["n_words"]))
    marks = marks.where(~F.coalesce(touches, F.lit(False))).select("doc", "mark.*")
    twice = scratch.written(marks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated_anchors")
    near = marks.join(twice, "hash").groupBy(F.col("doc").alias("near_doc")).agg(F.collect_set("at").alias("near"))
    near = near.join(gone, same_document(F.col("near_doc"), F.col("of")), "left").drop("of")

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(byte_column(batch, "text"), batch.column("near").to_pylist(), batch.column("gone").to_pylist())
            for i, (text, near, gone) in enumerate(places):
                columns = windows_near(text, near, gone or [])
                of = batch.column("doc").take(pa.array(np.full(len(columns[0]), i)))
                yield pa.RecordBatch.from_arrays([of, *map(pa.array, columns)], names=["doc", "at", "start", "end", "hash", "loops", "copies"])

    around = docs.join(near, same_document(F.col("doc"), F.col("near_doc"))).select("doc", "text", "near", "gone")
    windows = around.mapInArrow(find_windows, _schema(docs, "at long, start long, end long, hash long, loops boolean, copies long"))
    windows = written(windows, "run_windows")
    scratch.remove()
    firsts = windows.groupBy("hash").agg(F.min(F.struct("doc", "at", "start")).alias("first"), F.sum("copies").alias("all_copies")).where("all_copies > 1")
    elsewhere = ~same_document(F.col("doc"), F.col("first.doc"))
    hits = windows.join(firsts, "hash").withColumn("removed", elsewhere | (~F.col("loops") & (F.col("at") != F.col("first.at"))))
    hits = hits.withColumn("shift", F.when(F.col("removed") & ~F.col("loops"), F.col("first.at") - F.col("at")).otherwise(0))
    of_run = ["doc", "removed", "first_doc", "shift"]
    hits = hits.withColumn("first_doc", F.col("first.doc"))
    hits = hits.withColumn("run", F.col("at") - F.dense_rank().over(Window.partitionBy(*of_run).orderBy("at")))
    return hits.groupBy(*of_run, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("at") - F.min("at") + RUN).alias("n_words"),
        F.max("all_copies").alias("copies"), F.min_by(F.when(F.col("removed"), F.col("first.start")).otherwise(F.col("start")), "at").alias("first_start"),
    ).select("doc", "start", "end", "n_words", "copies", "first_doc", "first_start", "removed")


def find_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY, recall: float = RECALL, cell: int = CELL) -> DataFrame:
    """As ``repeated_passages``, by ``doc`` and ``first_doc`` in place of ids; ``docs`` has ``doc`` and ``text``."""
    scratch = Scratch(docs.sparkSession, "paragraphs")
    found = scratch.written(find_paragraphs(docs, bands_for(similarity, recall), min_words), "paragraphs")
    place = F.struct("doc", "start", "end")
    distinct = found.groupBy("key").agg(F.min(place).alias("at"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
    distinct = scratch.written(distinct.withColumn("number", F.monotonically_increasing_id()), "distinct_paragraphs")
    links = link_paragraphs(docs, distinct, scratch, similarity, cell)
    roots = component_roots(links, "a", "b", f"{scratch.folder}/groups")
    grouped = distinct.join(roots.withColumnRenamed("node", "number"), "number", "left").select(
        "key", "at", "copies", F.coalesce("root", "number").alias("root")
    )
    passages = grouped.groupBy("root").agg(F.min("at").alias("first"), F.sum("copies").alias("copies")).where("copies > 1")
    of_key = grouped.select("key", "root").join(passages, "root").select("key", "first", "copies")
    is_first = same_document(F.col("doc"), F.col("first.doc")) & (F.col("start") == F.col("first.start"))
    similar = written(found.drop("bands").join(of_key, "key").select(
        "doc", "start", "end", "before", "n_words", "copies", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"),
        (~is_first).alias("removed"),
    ), "similar_paragraphs")
    scratch.remove()
    return similar.drop("before").unionByName(repeated_runs(docs, similar.where("removed")))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY, recall: float = RECALL, cell: int = CELL) -> DataFrame:
    """Every occurrence of every passage that occurs more than once.

    Columns: ``doc_id, start, end`` (bytes), ``n_words``, ``copies`` of the
    passage, the document and place of the first (``first_doc_id, first_start``),
    and ``removed``, false for the first alone. A paragraph that stays may hold a run
    that is removed, which has a row of its own.
    """
    found = find_passages(documents_by_content(docs), min_words, similarity, recall, cell)
    ids = {"doc": F.col("doc.id").alias("doc_id"), "first_doc": F.col("first_doc.id").alias("first_doc_id")}
    return found.select(*[ids.get(c, F.col(c)) for c in found.columns])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without later occurrences of passages, with all their columns.

    A document of which no word is left is dropped. ``n_chars`` follows the text where present.
    """
    texts = documents_by_content(docs)
    gone = find_passages(texts, min_words, similarity).where("removed").groupBy(F.col("doc").alias("of")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    whole = docs.select(F.struct(*docs.columns).alias("document"), F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")).alias("doc"))
    joined = whole.join(gone, same_document(F.col("doc"), F.col("of")), "left").select("document", "spans")

    def cut(text: bytes, spans: list[dict]) -> bytes | None:
        kept, at = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            kept.append(text[at:start])
            at = max(at, end + 1)
        text = b"".join([*kept, text[at:]])
        return text if text.split() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            document = pa.RecordBatch.from_struct_array(batch.column("document"))
            yield with_new_texts(document, lambda i, text: cut(text, spans[i]) if spans[i] else text)

    return joined.mapInArrow(run, docs.schema)


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs of at least twenty words and runs of at least fifty that occur more than once in the documents."""
    return repeated_passages(read_documents(spark, base_dir))
