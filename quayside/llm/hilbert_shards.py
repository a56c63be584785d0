"""Shards of documents that lie close together in several metadata dimensions at once.

Each dimension is cut into equally full ranges of its own order, so a document
becomes a cell of a grid. Cells are visited along a Hilbert curve, on which
neighbours are close in every dimension, and the sequence is cut into shards of
equally many rows. A file of a shard then spans a narrow range of each column,
and readers that filter by any of them skip most files.

Row numbers come from a range-partitioned sort and the partitions' sizes, so no
task sees more than its part, and a value shared by most rows is spread over
many. Everything is native SQL. Nulls are the lowest value of a dimension;
repeated rows get places of their own; an empty table gives no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quayside.llm.texts import read_documents, written

SHARDS = 40
#: Bits per dimension: the grid has 32 ranges a side.
BITS = 5


def with_running_total(rows: DataFrame, order: list[str], amount: Column | None = None) -> DataFrame:
    """The rows with ``before``, the sum of ``amount`` (default 1) over all earlier rows, and ``total``."""
    placed = rows.withColumn("_amount", F.lit(1) if amount is None else amount).orderBy(*order)
    placed = written(placed.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy("_part").agg(F.sum("_amount").alias("_sum"))  # one row per task of the sort
    upto = W.orderBy("_part").rowsBetween(W.unboundedPreceding, W.currentRow)
    parts = parts.select("_part", (F.sum("_sum").over(upto) - F.col("_sum")).alias("_base"), F.sum("_sum").over(W.partitionBy(F.lit(1))).alias("total"))
    if amount is None:
        inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    else:
        inside = F.sum("_amount").over(W.partitionBy("_part").orderBy("_at").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("_amount")
    return placed.withColumn("_inside", inside).join(parts, "_part").select(
        *rows.columns, (F.col("_base") + F.col("_inside")).alias("before"), "total"
    )


def with_range_number(rows: DataFrame, column: str, name: str, bits: int = BITS) -> DataFrame:
    """The rows with ``name``, the number of the equally full range that ``column`` lies in."""
    values = with_running_total(rows.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_rows")), ["_value"], F.col("_rows"))
    middle = (2 * F.col("before") + F.col("_rows")) / (2 * F.col("total"))
    ranges = values.select("_value", F.least(F.floor(middle * (1 << bits)), F.lit((1 << bits) - 1)).cast("int").alias(name))
    return rows.join(ranges, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def with_hilbert_index(rows: DataFrame, axes: list[str], name: str, bits: int = BITS) -> DataFrame:
    """The rows with ``name``, the place of their grid cell on the Hilbert curve.

    Level by level, from the coarsest, the cell's coordinates are turned into
    those of the curve's own orientation there; their bits, taken in turn from
    each axis and Gray-decoded, number the cell.
    """
    turned = [f"_axis{i}" for i in range(len(axes))]
    rows = rows.withColumns({t: F.col(a).cast("int") for t, a in zip(turned, axes)})
    first = turned[0]
    for level in range(bits - 1, 0, -1):
        low = F.lit((1 << level) - 1)
        for axis in turned:
            upper = F.getbit(axis, F.lit(level)) == 1
            swap = F.col(first).bitwiseXOR(F.col(axis)).bitwiseAND(low)
            changes = {first: F.when(upper, F.col(first).bitwiseXOR(low)).otherwise(F.col(first).bitwiseXOR(swap))}
            if axis != first:
                changes[axis] = F.when(upper, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(swap))
            rows = rows.withColumns(changes)
    code = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for axis in turned:
            code = F.shiftleft(code, 1).bitwiseOR(F.getbit(axis, F.lit(level)).cast("long"))
    rows = rows.withColumn(name, code)
    shift = 1
    while shift < bits * len(axes):
        rows = rows.withColumn(name, F.col(name).bitwiseXOR(F.shiftright(name, shift)))
        shift *= 2
    return rows.drop(*turned)


def assign_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot``, the place in the shard; shards differ by one row at most.

    ``rows`` is read several times, so pass a written table; ``ties`` orders the rows of one cell.
    """
    columns, axes = rows.columns, [f"_range{i}" for i in range(len(dimensions))]
    for dimension, axis in zip(dimensions, axes):
        rows = with_range_number(rows, dimension, axis, bits)
    placed = with_running_total(with_hilbert_index(rows, axes, "_curve", bits), ["_curve", *ties])
    placed = placed.withColumn("shard", F.expr(f"cast(before * {shards} div total as int)"))
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return placed.withColumn("slot", F.col("before") - first).select(*columns, "shard", "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write every shard to a folder of its own, its files following the curve."""
    placed.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place all documents in forty shards by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, base_dir).select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(written(docs, "shard_input"), ["lang", "source", "n_chars"], ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
