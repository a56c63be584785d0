"""Hard negatives for contrastive training: near rows of another label, but not too near.

Each anchor's positives are the rows of its own label with the highest inner
product. A hard negative of an anchor and a positive is a row of another label
whose score lies in a window below the positive's.

1. Components become whole numbers, so scores are exact. Rows are sorted by label and
   along a Hilbert curve over the components that vary most, and cut into Parquet
   blocks of ``BLOCK`` rows. Next to its rows a block has a zone map: its lowest and
   highest label and value of every component.
2. An anchor and a zone map give an interval, by interval arithmetic, that holds the
   scores of all rows of the block. Only blocks whose interval meets one of the
   anchor's windows are joined with it and scored, as one matrix product.
3. Positives are looked for in the anchor's own block first. What is found there is
   the least that any other block must be able to reach. Their scores then give the
   windows of the negatives, which are looked for in the same way.

Anchors meet zone maps in groups of ``GROUP``, so neither side is ever whole in one
task. How many blocks are left out depends on the vectors: near-copies and topics do
help, evenly spread directions in many dimensions don't, and then all are read.

Rows take no part if their id, label or vector is missing or a component is missing
or not finite. Of several rows with one id, the lowest by label and components
counts. Shorter vectors count as if filled up with zeros. Scores must fit in 64 bits.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.hilbert_shards import with_hilbert_index, with_running_total
from quayside.llm.texts import written

#: What a component is multiplied with before it is rounded down.
SCALE = 256
BLOCK, GROUP = 4096, 1024
#: Components that the curve runs over, and the bits it has for each.
AXES, BITS = 4, 4
MOST = np.iinfo(np.int64).max

ROWS = "array<struct<vec_id:long,label:long,v:array<long>>>"
ANCHORS = "array<struct<vec_id:long,label:long,v:array<long>,windows:array<struct<window:long,low:long,high:long>>>>"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, v)`` of the rows that take part, one for each id; ``rows`` has ``vec_id, label, embedding``."""
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    found = found.where("vec_id is not null and label is not null and embedding is not null").where(~unfit)
    row = F.struct("label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    return found.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def along_curve(vectors: DataFrame, axes: int = AXES, bits: int = BITS) -> tuple[DataFrame, int]:
    """The vectors with ``curve``, their place on a Hilbert curve, and all of one length; and that length."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    spread = vectors.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(
        F.stddev_pop("x").alias("spread"), F.percentile_approx("x", shares, 1000).alias("cuts")
    )
    components = spread.orderBy(F.desc("spread"), "at").collect()  # one row for each component
    size = 1 + max((c["at"] for c in components), default=0)
    vectors = vectors.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), size - F.size("v"))))
    names = [f"axis{i}" for i in range(min(axes, len(components)))]
    if not names:
        return vectors.withColumn("curve", F.lit(0).cast("long")), size
    cells = {n: reduce(add, [(F.get("v", F.lit(c["at"])) > cut).cast("int") for cut in c["cuts"]]) for n, c in zip(names, components)}
    return with_hilbert_index(vectors.withColumns(cells), names, "curve", bits).drop(*names), size


def write_blocks(vectors: DataFrame, size: int, rows: int = BLOCK) -> DataFrame:
    """``(block, rows, lowest, highest)``: the vectors in blocks along the curve, with their zone maps.

    A zone map's first value is for the label, the others are for the components.
    """
    placed = with_running_total(vectors, ["label", "curve", "vec_id"]).withColumn("block", F.expr(f"before div {rows}"))
    blocks = placed.groupBy("block").agg(F.collect_list(F.struct("vec_id", "label", "v")).alias("rows"))

    def add_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.column_stack(_columns(rows, size)[1:3]) for rows in _lists(batch.column("rows"))]
            zones = [pa.array([f(v, axis=0).tolist() for v in values], pa.list_(pa.int64())) for f in (np.min, np.max)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *zones], names=["block", "rows", "lowest", "highest"])

    return written(blocks.mapInArrow(add_zones, f"block long, rows {ROWS}, lowest array<long>, highest array<long>"), "vector_blocks")


def _lists(column: pa.Array) -> Iterator[pa.StructArray]:
    """The structs of each list of a column."""
    for i in range(len(column)):
        yield column.slice(i, 1).flatten()


def _columns(rows: pa.StructArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and components of packed rows."""
    parts = {f.name: a for f, a in zip(rows.type, rows.flatten())}
    return parts["vec_id"].to_numpy(), parts["label"].to_numpy(), parts["v"].flatten().to_numpy().reshape(len(rows), size)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows, exact in whole numbers; floating point is faster where it is exact too."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def score_intervals(anchors: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most that each anchor can score with any vector between ``lowest`` and ``highest``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, lowest[None])[:, 0] + products(down, highest[None])[:, 0], products(up, highest[None])[:, 0] + products(down, lowest[None])[:, 0]


def in_reach(anchors: pa.StructArray, lowest: np.ndarray, highest: np.ndarray, same_label: bool) -> np.ndarray:
    """Which anchors have a window that the rows of a block may lie in, going by its zone map."""
    _, labels, v = _columns(anchors, len(lowest) - 1)
    least, most = score_intervals(v, lowest[1:], highest[1:])
    if same_label:
        fits = (lowest[0] <= labels) & (labels <= highest[0])
    else:
        fits = (lowest[0] != labels) | (labels != highest[0])
    of, _, low, high = _windows(anchors)
    return np.intersect1d(of[(low <= most[of]) & (least[of] <= high)], np.flatnonzero(fits))


def _windows(anchors: pa.StructArray) -> tuple[np.ndarray, ...]:
    """For all windows: the place of their anchor, name, lowest and highest score."""
    lists = anchors.flatten()[anchors.type.get_field_index("windows")]
    of = np.repeat(np.arange(len(anchors)), lists.value_lengths().to_numpy())
    return of, *(c.to_numpy() for c in lists.flatten().flatten())


def best_in_windows(anchors: pa.StructArray, rows: pa.StructArray, same_label: bool, top: int) -> list[tuple[int, int, int, int]]:
    """Anchor, window, row and score of the ``top`` highest rows in each window of each anchor."""
    ids, labels, v = _columns(rows, len(rows.flatten()[rows.type.get_field_index("v")][0]))
    own_ids, own_labels, own = _columns(anchors, v.shape[1])
    found = []
    of, names, lows, highs = _windows(anchors)
    scores, at = products(own, v), -1
    for i, name, low, high in zip(of.tolist(), names.tolist(), lows.tolist(), highs.tolist()):
        if i != at:
            partners = np.flatnonzero(((labels == own_labels[i]) == same_label) & (ids != own_ids[i]))
            of_anchor, at = scores[i, partners], i
        inside = np.flatnonzero((of_anchor >= low) & (of_anchor <= high))
        if len(inside) > top:
            inside = inside[of_anchor[inside] >= np.partition(of_anchor[inside], -top)[-top]]
        order = np.lexsort((ids[partners[inside]], -of_anchor[inside]))[:top]
        found += [(int(own_ids[i]), name, int(ids[partners[j]]), int(of_anchor[j])) for j in inside[order].tolist()]
    return found


def _score(pairs: DataFrame, same_label: bool, top: int) -> DataFrame:
    """``(vec_id, window, partner, score)`` of the best rows, from pairs of ``anchors`` and the ``rows`` of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(_lists(batch.column("anchors")), _lists(batch.column("rows"))):
                found = best_in_windows(anchors, rows, same_label, top)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["vec_id", "window", "partner", "score"])

    best = pairs.select("anchors", "rows").mapInArrow(run, "vec_id long, window long, partner long, score long")
    order = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "partner")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_windows(anchors: DataFrame, blocks: DataFrame, groups: int, same_label: bool, top: int) -> DataFrame:
    """The best rows in each window of each anchor, from all blocks whose zone maps let them hold any.

    ``anchors`` has ``group`` (from 0 to ``groups``), ``vec_id``, ``label``, ``v`` and ``windows``.
    """
    zones = blocks.select("block", "lowest", "highest", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zone = zip(*(map(np.array, batch.column(c).to_pylist()) for c in ("lowest", "highest")))
            for i, (members, (lowest, highest)) in enumerate(zip(_lists(batch.column("anchors")), zone)):
                chosen = members.take(pa.array(in_reach(members, lowest, highest, same_label)))
                if len(chosen):
                    lists = pa.ListArray.from_arrays(pa.array([0, len(chosen)], pa.int32()), chosen)
                    yield pa.RecordBatch.from_arrays([batch.column("block").slice(i, 1), lists], names=["block", "anchors"])

    met = zones.join(_packed(anchors, "group"), "group").select("block", "lowest", "highest", "anchors")
    return _score(met.mapInArrow(choose, f"block long, anchors {ANCHORS}").join(blocks.select("block", "rows"), "block"), same_label, top)


def _packed(anchors: DataFrame, key: str) -> DataFrame:
    return anchors.groupBy(key).agg(F.collect_list(F.struct("vec_id", "label", "v", "windows")).alias("anchors"))


def _window(name: Column, low: Column, high: Column) -> Column:
    return F.struct(name.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    block: int = BLOCK,
    group: int = GROUP,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``vec_id, label, embedding``; ``is_anchor`` says by id which rows are anchors.
    For each of an anchor's ``positives`` best rows of its label, the ``negatives`` best rows of
    other labels that score between ``low`` and ``high`` percent of it. Equal scores go by id.
    """
    vectors, size = along_curve(written(whole_vectors(rows), "whole_vectors"))
    blocks = write_blocks(vectors, size, block)
    members = blocks.select("block", F.explode("rows").alias("row")).select("block", "row.*").where(is_anchor(F.col("vec_id")))
    placed = written(with_running_total(members, ["block", "vec_id"]).withColumn("group", F.expr(f"cast(before div {group} as int)")), "anchors")
    groups = 1 + (placed.agg(F.max("group")).first()[0] or 0)

    anything = F.array(_window(F.lit(0), F.lit(-MOST), F.lit(MOST)))
    at_home = _packed(placed.withColumn("windows", anything), "block").join(blocks.select("block", "rows"), "block")
    least = _score(at_home, True, positives).where(F.col("rank") == positives).select("vec_id", F.col("score").alias("least"))
    reach = F.array(_window(F.lit(0), F.coalesce("least", F.lit(-MOST)), F.lit(MOST)))
    found = search_windows(placed.join(least, "vec_id", "left").withColumn("windows", reach), blocks, groups, True, positives)
    found = written(found.select("vec_id", F.col("partner").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # In whole numbers, rounded inwards; below zero no score is in the window.
    of_positive = _window(F.col("positive_id"), F.expr(f"(positive_score * {low} + 99) div 100"), F.expr(f"positive_score * {high} div 100"))
    windows = found.where("positive_score >= 0").groupBy("vec_id").agg(F.collect_list(of_positive).alias("windows"))
    best = search_windows(placed.join(windows, "vec_id"), blocks, groups, False, negatives)
    best = best.join(found.withColumnRenamed("positive_id", "window"), ["vec_id", "window"])
    return best.select(
        F.col("vec_id").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("partner").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row counts with the next label."""
    rows = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.select("vec_id", label.alias("label"), "embedding"), lambda vec_id: vec_id % 50 == 0)
