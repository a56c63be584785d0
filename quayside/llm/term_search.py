"""Ranked lexical search: the best documents for every query item, over a tree of documents.

A document scores ``weight * (10**9 * tf div (1000 * tf + 8 * m))`` for every term
of an item that it holds: ``weight`` falls with the number of documents that hold
the term, ``tf`` is how often this one does, and ``m`` grows with its length.

1. All texts are read once. Of each document only the terms that some item has are
   kept, with the document's length; document frequencies and totals are counted
   from these vectors.
2. Tasks put their vectors into document FP-trees. Terms are numbered from the most
   to the least frequent, so documents with the same frequent terms share a path
   from the root. Branches end where ``LEAF`` documents or fewer share one.
3. Every node knows the highest ``tf`` of each term below it and the lowest ``m``,
   which bound what any document there can score. For each item the tree is walked
   depth first, best bound first, and a branch that can't reach the item's tenth
   score so far is left out. Documents at the leaves are scored exactly.
4. The best of every task are ranked together.

Items are taken in blocks of ``BLOCK_TERMS`` different terms, so any number works.
A tree holds ``TREE_ROWS`` documents at most; a task builds one after another and
keeps each item's best scores between them.

Null texts have no terms and are never found. Of equal scores the smaller id comes
first, a missing id last; repeated rows are found once each. Items without terms
find nothing, and repeated items give their rows again.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.llm.texts import alnum_words, byte_column, read_documents, written

TOP = 10
#: Different terms of the items that are searched at a time.
BLOCK_TERMS = 50_000
TREE_ROWS = 20_000
LEAF = 128
#: Stands for a missing id, which comes after all others.
NO_ID = np.iinfo(np.int64).max


def item_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[list[tuple[object, Counter]]]:
    """The items' ids and term counts, a bounded number of different terms at a time."""
    block, terms = [], set()
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        counts = Counter(alnum_words(bytes(text or b"")))
        if block and len(terms.union(counts)) > block_terms:
            yield block
            block, terms = [], set()
        if counts:
            block.append((item_id, counts))
            terms.update(counts)
    if block:
        yield block


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, codes, tfs)``: each document's number of terms, and how often it has those of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, codes, tfs = [], [], []
            for text in byte_column(batch, "text"):
                words = alnum_words(text)
                found = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                codes.append([known[w] for w in found])
                tfs.append(list(found.values()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(codes, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "codes", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, codes array<int>, tfs array<int>")


def length_factor(n: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """``m`` of documents with ``n`` terms, in whole numbers."""
    if int(n.max(initial=0)) * 75 * documents < 2**63:
        return 25 + 75 * n * documents // all_terms
    return np.array([25 + 75 * x * documents // all_terms for x in n.tolist()], np.int64)


def saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term counts in a document, between 0 and a million."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class DocumentTree:
    """An FP-tree of documents: a node is a range of rows that share a path, with bounds on their scores."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, codes: np.ndarray, tfs: np.ndarray, n_terms: int, leaf: int = LEAF):
        """Row i has the terms ``codes[starts[i]:starts[i + 1]]``, in ascending order, ``tfs`` times each."""
        paths = [codes[a:b].astype(">u4").tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.paths, sizes = [paths[i] for i in order], np.diff(starts)[order]
        self.ids, self.m = ids[order], m[order]
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        moved = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.codes, self.tfs = codes[moved], tfs[moved].astype(np.int64)
        self.rows, self.children, self.n_terms, self.leaf = [], [], n_terms, leaf
        self.most_tf, self.least_m, self.first_id = [], [], []
        self.root = self._node(0, len(order), 0)
        self.most_tf, self.least_m, self.first_id = np.stack(self.most_tf), np.array(self.least_m), np.array(self.first_id)
        del self.paths

    def _node(self, first: int, end: int, depth: int) -> int:
        """Add the node of these rows, which share their first ``depth`` terms, and all below it."""
        while end - first > self.leaf and len(self.paths[first]) > 4 * depth and self.paths[first][: 4 * depth + 4] == self.paths[end - 1][: 4 * depth + 4]:
            depth += 1
        below, at = [], first
        if end - first > self.leaf and self.paths[first] != self.paths[end - 1]:
            for cut in self._branches(first, end, depth):
                below.append(self._node(at, cut, depth))
                at = cut
        if below:
            most = np.maximum.reduce([self.most_tf[c] for c in below])
        else:
            most, entries = np.zeros(self.n_terms, np.int32), slice(self.starts[first], self.starts[end])
            np.maximum.at(most, self.codes[entries], self.tfs[entries].astype(np.int32))
        self.rows.append((first, end))
        self.children.append(np.array(below, np.int64))
        self.most_tf.append(most)
        self.least_m.append(self.m[first:end].min())
        self.first_id.append(self.ids[first:end].min())
        return len(self.rows) - 1

    def _branches(self, first: int, end: int, depth: int) -> list[int]:
        """Where the branches below a node end; small neighbours are one branch."""
        steps = np.array([int.from_bytes(p[4 * depth : 4 * depth + 4]) if len(p) > 4 * depth else -1 for p in self.paths[first:end]])
        ends = [*(np.flatnonzero(np.diff(steps)) + first + 1).tolist(), end]
        cuts, at = [], first
        for this, following in zip(ends, [*ends[1:], None]):
            if following is None or following - at > self.leaf:
                cuts.append(this)
                at = this
        return cuts

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int = TOP) -> list[tuple[int, int]]:
        """``best`` with the documents here that belong to the ``top`` highest: pairs of score and negative id, highest first.

        ``weights`` has the whole weight in the item of each of its ``terms``.
        """
        of_term = np.zeros(self.n_terms, np.int64)
        of_term[terms] = weights
        waiting = [(self._bounds(np.array([self.root]), terms, weights)[0], self.root)]
        while waiting:
            bound, node = waiting.pop()
            if bound <= 0 or len(best) == top and (bound, -int(self.first_id[node])) <= best[-1]:
                continue
            if len(self.children[node]):
                below = self.children[node]
                bounds = self._bounds(below, terms, weights)
                waiting += [(int(bounds[i]), int(below[i])) for i in np.argsort(bounds)]
            else:
                best = self._scored(*self.rows[node], of_term, best, top)
        return best

    def _bounds(self, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return saturation(self.most_tf[np.ix_(nodes, terms)].astype(np.int64), self.least_m[nodes, None]) @ weights

    def _scored(self, first: int, end: int, of_term: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        starts = self.starts[first : end + 1]
        entries = np.arange(starts[0], starts[-1])[of_term[self.codes[starts[0] : starts[-1]]] > 0]
        if not len(entries):
            return best
        rows = np.searchsorted(starts, entries, "right") - 1
        parts = of_term[self.codes[entries]] * saturation(self.tfs[entries], self.m[first + rows])
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        scores, rows = np.add.reduceat(parts, heads), rows[heads]
        high = scores >= (best[-1][0] if len(best) == top else 1)
        scores, rows = scores[high], rows[high]
        keep = np.lexsort((self.ids[first + rows], -scores))[:top]
        found = zip(scores[keep].tolist(), (-self.ids[first + rows[keep]]).tolist())
        return sorted([*best, *found], reverse=True)[:top]


def search_block(vectors: DataFrame, block: list[tuple[object, Counter]], terms: dict[bytes, int], top: int, tree_rows: int) -> DataFrame:
    """``(item, doc_id, score)`` of every task's best documents for each item, by the item's place in ``block``."""
    documents, all_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for code, n in vectors.select(F.explode("codes").alias("code")).groupBy("code").count().toLocalIterator():
        held[code] = n
    number = np.empty(len(terms), np.int64)
    number[np.argsort(-held, kind="stable")] = np.arange(len(terms))  # the most frequent first
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()]
    queries = []
    for _, counts in block:
        codes = [terms[t] for t in counts]
        queries.append((number[codes], np.array([weight[c] * n for c, n in zip(codes, counts.values())], np.int64)))
    shared = vectors.sparkSession.sparkContext.broadcast((number, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for table in _chunks(batches, tree_rows):
            starts = np.concatenate(([0], np.cumsum(table.column("codes").combine_chunks().value_lengths().to_numpy())))
            codes = number[table.column("codes").combine_chunks().flatten().to_numpy()]
            order = np.lexsort((codes, np.repeat(np.arange(table.num_rows), np.diff(starts))))
            tfs = table.column("tfs").combine_chunks().flatten().to_numpy()[order]
            ids = table.column("doc_id").combine_chunks().fill_null(NO_ID).to_numpy()
            m = length_factor(table.column("n").to_numpy(), documents, all_terms)
            tree = DocumentTree(ids, m, starts, codes[order], tfs, len(number))
            best = [tree.search(*query, found, top) for query, found in zip(queries, best)]
        rows = [(i, -negative, score) for i, found in enumerate(best) for score, negative in found]
        items, ids, scores = zip(*rows) if rows else ((), (), ())
        ids = pa.array([None if x == NO_ID else x for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), ids, pa.array(scores, pa.int64())], names=["item", "doc_id", "score"])

    return vectors.where("size(codes) > 0").mapInArrow(run, "item long, doc_id long, score long")


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches' rows, about ``rows`` at a time."""
    waiting, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            if waiting and size + part.num_rows > rows:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
            waiting.append(part)
            size += part.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for every item, from rank 1.

    ``docs`` has whole numbers as ``doc_id`` and a ``text``; ``items`` has an ``item_id`` and a ``text``.
    """
    spark, found = docs.sparkSession, None
    names_schema = StructType([StructField("item", LongType()), StructField("item_id", items.schema["item_id"].dataType)])
    by_score = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for number, block in enumerate(item_blocks(items, block_terms)):
        terms = {t: i for i, t in enumerate(sorted(set().union(*(counts for _, counts in block))))}
        vectors = written(term_vectors(docs, terms), "term_vectors")
        best = search_block(vectors, block, terms, top, tree_rows).withColumn("block", F.lit(number))
        best = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], names_schema)
        ranked = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        zero = F.lit(0).cast("long")
        return spark.createDataFrame([], names_schema).select("item_id", F.lit(1).alias("rank"), zero.alias("doc_id"), zero.alias("score"))
    return found


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
