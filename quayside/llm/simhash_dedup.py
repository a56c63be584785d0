"""Near-duplicate documents by SimHash, with pigeonring filtering.

A document's fingerprint has 64 bits: bit i is set where over half of the
hashes of its three-word shingles have it set. Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and a group is everything that
links reach.

**Candidates.** The fingerprint is cut into ``max_bits + 2`` segments in a
ring. Fingerprints within the limit agree on two whole segments at least, so
pairs are looked up by two segments at once. Most pairs found so differ widely
in the rest. Only those are compared in full that have a chain of consecutive
segments, one short of the whole ring, whose first l segments never differ in more
than ``l * max_bits / segments`` bits: every pair within the limit has such a chain.

**Skew.** Equal fingerprints count once, however many documents share them. A
pair of segments shared by over ``BUCKET_LIMIT`` fingerprints is split by the
same rule applied to the remaining bits, which loses no pair either.

Null and empty texts have the fingerprint 0 and are linked like any other.
Repeated rows stay and get equal group ids; a row without id gets its group's
id too, or null where no member has one.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import byte_column, map_batches, read_documents, written
from quayside.operators.components import component_roots
from quayside.plans.workspace import Workspace

BITS = 64
BUCKET_LIMIT = 2_000


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    cuts = map(slice, starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    total, seen = np.zeros(BITS, np.int64), 0
    while len(part := np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, _take(cuts)), repeat(42)), np.uint64)):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        seen += len(part)
    return int(np.packbits(2 * total > seen).view(np.int64)[0])


def _take(cuts, most: int = 100_000):
    """The next cuts, so that a very long text needs little memory at a time."""
    return (cut for _, cut in zip(range(most), cuts))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every document."""

    def run(batch: pa.RecordBatch) -> dict:
        found = [simhash(text, shingle) for text in byte_column(batch, text_col)]
        return {id_col: batch.column(id_col), "fingerprint": pa.array(found, pa.int64())}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"`{id_col}` {kind}, fingerprint long")


def _segments(value: Column, bits: int, count: int) -> list[tuple[Column, int]]:
    """``value`` cut into ``count`` segments: each one's bits and width."""
    edges = [bits * i // count for i in range(count + 1)]
    return [
        (F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), high - low)
        for low, high in zip(edges, edges[1:])
    ]


def _keys(value: Column, bits: int, count: int) -> Column:
    """For any two segments: their number and bits, and the remaining bits."""
    parts, keys = _segments(value, bits, count), []
    for n, (i, j) in enumerate(combinations(range(count), 2)):
        rest = F.lit(0).cast("long")
        for k, (segment, width) in enumerate(parts):
            if k not in (i, j):
                rest = F.shiftleft(rest, width).bitwiseOR(segment)
        pair = F.shiftleft(parts[i][0], parts[j][1]).bitwiseOR(parts[j][0])
        keys.append(F.struct(F.lit(n).alias("pair"), pair.alias("bits"), rest.alias("rest")))
    return F.array(*keys)


def has_chain(difference: Column, max_bits: int, count: int) -> Column:
    """Whether some chain, one segment short of the ring, stays within the budget at each of its lengths."""
    differ = [F.bit_count(segment) for segment, _ in _segments(difference, BITS, count)]
    chains = F.lit(False)
    for start in range(count):
        total, within = F.lit(0), F.lit(True)
        for length in range(1, count):
            total = total + differ[(start + length - 1) % count]
            within = within & (total <= length * max_bits // count)
        chains = chains | within
    return chains


def linked_fingerprints(prints: DataFrame, max_bits: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has a column ``fingerprint`` without repeats.
    """
    count = max_bits + 2
    rest_bits = BITS - 2 * (BITS // count)
    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"), BITS, count)).alias("k")).select(
        "fingerprint", "k.*"
    )
    hot = keyed.groupBy("pair", "bits").count().where(F.col("count") > bucket_limit).select("pair", "bits", F.lit(True).alias("hot"))
    whole = F.array(F.struct(F.lit(-1).alias("pair"), F.lit(0).cast("long").alias("bits"), F.lit(0).cast("long").alias("rest")))
    split = keyed.join(hot, ["pair", "bits"], "left").select(
        "pair", "bits", "fingerprint", F.explode(F.when(F.col("hot"), _keys(F.col("rest"), rest_bits, count)).otherwise(whole)).alias("s")
    )
    buckets = split.select("pair", "bits", F.col("s.pair").alias("sub_pair"), F.col("s.bits").alias("sub_bits"), "fingerprint")
    key = ["pair", "bits", "sub_pair", "sub_bits"]
    a, b = buckets.alias("a"), buckets.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    match = F.col("a.fingerprint") < F.col("b.fingerprint")
    for name in key:
        match = match & (F.col(f"a.{name}") == F.col(f"b.{name}"))
    match = match & has_chain(difference, max_bits, count) & (F.bit_count(difference) <= max_bits)
    return a.join(b, match).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document; ids are whole numbers.

    ``component_id`` is the smallest id that links reach from the document.
    """
    return _grouped(written(fingerprints(docs, id_col, text_col, shingle), "simhash"), id_col, max_bits)


def _grouped(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """``prints``, which are written, with the smallest id of each one's group; ids may be structs."""
    distinct = written(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash_distinct")
    links = linked_fingerprints(distinct.select("fingerprint"), max_bits)
    roots = component_roots(links, "a", "b", Workspace(prints.sparkSession, "simhash_groups").path("groups"))
    grouped = distinct.join(roots.withColumnsRenamed({"node": "fingerprint"}), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of every group, with all its columns: the first by ``doc_id``, rows without one last.

    Rows with a missing or repeated id are told apart by a hash of their text, and of rows
    that are equal in both any one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("version"))
    prints = written(fingerprints(docs.select(place.alias("place"), "text"), "place", "text", shingle), "simhash")
    gone = _grouped(prints, "place", max_bits).where("place <> component_id").select("place")
    rows = docs.select(F.struct(*docs.columns).alias("document"), place.alias("place"))
    return rows.join(gone, "place", "left_anti").dropDuplicates(["place"]).select("document.*")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_documents(spark, base_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
