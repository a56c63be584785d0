"""Connected components of a graph of numeric links."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame, a: str, b: str, work_dir: str, *, jumps: int = 2) -> DataFrame:
    """Smallest reachable id for every node of a graph of numeric links.

    ``links`` holds two columns of whole numbers; links in either direction,
    repeated links and links to oneself are allowed, and nulls are ignored.
    Returns ``(node, root)`` for every node that is not itself the smallest of
    its component; a node that is missing is its own root.

    Each round points every node at its smallest smaller neighbour, follows
    these pointers ``2 ** jumps`` steps, and keeps only the links between the
    nodes reached, so that a round works on what the last one left. A star
    needs one round and a chain a number that grows with its length's logarithm.
    All rounds are written below ``work_dir``: none recomputes an earlier one.
    """
    spark = links.sparkSession
    root = f"{work_dir.rstrip('/')}/roots-{uuid.uuid4().hex[:12]}"
    edges = links.select(F.greatest(a, b).cast("long").alias("hi"), F.least(a, b).cast("long").alias("lo"))
    edges.where("hi <> lo").distinct().write.parquet(f"{root}/links=0")
    found, rnd = None, 0
    while True:
        edges = spark.read.parquet(f"{root}/links={rnd}")
        if edges.isEmpty():
            break
        to = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("to"))
        for _ in range(jumps):
            nxt = to.select(F.col("node").alias("to"), F.col("to").alias("further"))
            to = to.join(nxt, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
        to.write.parquet(f"{root}/pointers={rnd}")
        to = spark.read.parquet(f"{root}/pointers={rnd}")
        for end in ("hi", "lo"):
            edges = edges.join(to.withColumnsRenamed({"node": end, "to": "new"}), end, "left").withColumn(
                end, F.coalesce("new", end)
            ).drop("new")
        rnd += 1
        edges.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).where(
            "hi <> lo"
        ).distinct().write.parquet(f"{root}/links={rnd}")
        later = to.select(F.col("node").alias("root"), F.col("to").alias("further"))
        found = to.select("node", F.col("to").alias("root")) if found is None else (
            found.join(later, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
        ).unionByName(to.join(found.select("node"), "node", "left_anti").select("node", F.col("to").alias("root")))
    if found is None:
        return spark.createDataFrame([], "node long, root long")
    found.write.parquet(f"{root}/found")
    return spark.read.parquet(f"{root}/found")
