"""Staging many small landed files as few bundles.

To write and open a file takes far longer than to read a few hundred lines, so where
many small files land, nearly all time would go there. A bundle is a CSV file with the
lines of many landed files that share a header. Its header has one more name in front,
and each of its records starts with the id of the file that it is from;
``read_manifest_csv`` reads bundles and single files alike.

Only small files in which every line is a whole record are bundled: a quote left open
must not reach into another file. All others are staged as files of their own.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.landing import BUNDLED_FILE_ID, stage_manifest_files

#: About how many lines a bundle has, and the most that a file in it may have.
BUNDLE_LINES = 50_000
SMALL_FILE_LINES = 10_000
#: Files are bundled by the headers that most of them share, up to so many.
MOST_HEADERS = 100
#: Bundles are staged under ids from here on, far below those of landed files.
FIRST_BUNDLE = -(2**62)

_FIELD = r'(?:(?:"[^"]*+")++|[^",\r\n\x{FEFF}]*+)'


def whole_record(line: Column | str) -> Column:
    """Whether every field of a comma-separated line is closed: plain text without quotes, or quoted to its end."""
    return (F.col(line) if isinstance(line, str) else line).rlike(rf"^(?:{_FIELD},)*+{_FIELD}\z")


def _small_files(lines: DataFrame) -> DataFrame:
    """(file_id, n, header) of the files that can be bundled."""
    sizes = lines.groupBy("file_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("line_no") == 1).alias("headers"), F.bool_and(whole_record("line")).alias("whole")
    )
    headers = lines.where("line_no = 1 AND line <> ''").select("file_id", F.col("line").alias("header"))
    return sizes.where(f"whole AND headers = 1 AND n <= {SMALL_FILE_LINES}").join(headers, "file_id").select("file_id", "n", "header")


def stage_manifest_bundles(lines: DataFrame, folder: str, *, mode: str = "overwrite") -> None:
    """Stage manifest lines like ``stage_manifest_files``, with small files gathered in bundles."""
    spark = lines.sparkSession
    small = _small_files(lines).persist()
    try:
        shared = small.groupBy("header").agg(F.count("*").alias("files"), F.sum("n").alias("n")).where("files > 1")
        shared = shared.orderBy(F.desc("files"), "header").limit(MOST_HEADERS).collect()
        bundles = [-(-r["n"] // BUNDLE_LINES) for r in shared]
        firsts = accumulate(bundles, initial=FIRST_BUNDLE)
        headers = spark.createDataFrame([(r["header"], first, n) for r, first, n in zip(shared, firsts, bundles)], "header string, first bigint, bundles bigint")
        bundled = small.join(F.broadcast(headers), "header").select("file_id", (F.col("first") + F.pmod(F.xxhash64("file_id"), "bundles")).alias("bundle"))

        single = F.col("bundle").isNull()
        # An empty line is no record, with or without an id in front.
        record = F.when(F.col("line") != "", F.concat(F.col("file_id").cast("string"), F.lit(","), "line"))
        rows = lines.join(bundled, "file_id", "left").where(single | (F.col("line_no") > 1)).select(
            F.coalesce("bundle", "file_id").alias("file_id"),
            F.when(single, F.col("line_no")).otherwise(2).alias("line_no"),
            F.when(single, F.col("line")).otherwise(record).alias("line"),
        )
        heads = headers.select(
            F.explode(F.sequence("first", F.col("first") + F.col("bundles") - 1)).alias("file_id"),
            F.lit(1).alias("line_no"),
            F.concat(F.lit(f"{BUNDLED_FILE_ID},"), "header").alias("line"),
        )
        stage_manifest_files(rows.unionByName(heads), folder, mode=mode)
    finally:
        small.unpersist()
