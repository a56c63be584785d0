"""The landing folder: staging landed lines as files and reading them back.

Staged layout: ``<folder>/file_id=<id>/chunk=<n>/part-*.txt``. One landed file
becomes one ``file_id=<id>`` folder of part files in line order. A file longer
than ``chunk_lines`` is cut into several parts written by different tasks, so
one huge file never lands on a single task; for headed files every part starts
with a copy of the header, exactly as Spark's own CSV writer repeats the header
in each part file.

Reading uses Spark's CSV source with RFC 4180 quoting (``escape='"'``),
multi-line records, no trimming, and ``nullValue`` set to a character that
never occurs, so an unquoted empty field is NULL while ``""`` stays ``''``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside import MANIFEST_COLUMNS
from quayside.functions.csvtext import field_at, given_names, most_fields, positional_names, with_csv_fields

DEFAULT_CHUNK_LINES = 1_000_000
# A null value that never occurs in text, so "" is read as an empty string.
NEVER_NULL = "\u0001"
CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NEVER_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

#: The first name in a bundle's header: each record starts with the id of its landed file.
BUNDLED_FILE_ID = "bundled_file_id"

#: Tasks that list the landing folder, at most, and the session's setting for it.
LISTING_TASKS = 64
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in ``LISTING_TASKS`` tasks at most while reads are set up, and then as before.

    Spark otherwise lists each landed file's folder in a task of its own, up to
    10,000: far more time and data for the driver than the file names themselves.
    """
    before = spark.conf.get(LISTING_SETTING)
    spark.conf.set(LISTING_SETTING, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_SETTING, before)


def stage_text_files(
    lines: DataFrame,
    folder: str,
    *,
    key: str = "file_id",
    order: str = "line_no",
    header: bool = False,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    mode: str = "overwrite",
) -> None:
    """Write each ``key`` group of ``lines`` as a folder of text files in ``order``.

    With ``header`` the line with ``order == 1`` is the file's header and is
    repeated at the top of every part. By default the folder is replaced on a
    rerun; ``mode="append"`` adds newly landed files next to earlier ones.
    """
    if header:
        data = lines.where(F.col(order) > 1).withColumn(
            "chunk", F.floor((F.col(order) - 2) / chunk_lines).cast("int")
        )
        last = data.groupBy(key).agg(F.max("chunk").alias("last_chunk"))
        heads = (
            lines.where(F.col(order) == 1)
            .join(last, key, "left")
            .withColumn(
                "chunk",
                F.explode(F.sequence(F.lit(0), F.coalesce(F.col("last_chunk"), F.lit(0)))),
            )
            .drop("last_chunk")
        )
        rows = data.select(key, "chunk", order, "line").unionByName(
            heads.select(key, "chunk", order, "line")
        )
    else:
        rows = lines.select(
            key, F.floor((F.col(order) - 1) / chunk_lines).cast("int").alias("chunk"), order, "line"
        )
    (
        rows.repartition(key, "chunk")
        .sortWithinPartitions(key, "chunk", order)
        .select(key, "chunk", "line")
        .write.mode(mode)
        .partitionBy(key, "chunk")
        .text(folder)
    )


def stage_manifest_files(lines: DataFrame, folder: str, **kw) -> None:
    """Stage manifest lines as CSV files with their header line."""
    stage_text_files(lines, folder, header=True, **kw)


def _reader(spark: SparkSession, schema: StructType, header: bool):
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option(
        "header", "true" if header else "false"
    )


def read_staged_manifests(
    spark: SparkSession,
    folder: str,
    headers: DataFrame,
    files: DataFrame | None = None,
    *,
    width: int = len(MANIFEST_COLUMNS),
    check_shape: bool = False,
) -> DataFrame:
    """Read staged manifest CSV files into file_id plus the twelve raw string columns.

    With ``check_shape`` a boolean ``bad_shape`` column marks records whose
    field count is not twelve (Spark's CSV source flags them as corrupt).

    Spark's CSV source drops the header at the top of each part. ``headers``
    holds (file_id, positions) for files whose header is not the standard
    order (see :func:`quayside.sources.manifests.nonstandard_headers`); their
    values are moved under the right names. ``files`` (with a ``file_id``)
    limits the read to files listed there: the scan is joined with the list on
    its partition column, which lets Spark leave out all other folders. A listed
    file without lines gives no rows. ``width`` is the most fields a file has.

    Both lists are broadcast: they have a few bytes for each file, and a join that
    shuffles the records instead leaves many of them to single tasks.
    """
    names = positional_names(len(MANIFEST_COLUMNS) if check_shape else width)
    fields_schema = [StructField(c, StringType()) for c in names] + [StructField("file_id", LongType())]
    if check_shape:
        fields_schema.insert(-1, StructField("_corrupt_record", StringType()))
    schema = StructType(fields_schema)
    reader = _reader(spark, schema, header=True).option("basePath", folder)
    if check_shape:
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    with few_listing_tasks(spark):
        raw = reader.csv(folder)
    if files is not None:
        raw = raw.join(F.broadcast(files.select("file_id").distinct()), "file_id", "left_semi")
    raw = raw.join(F.broadcast(headers), "file_id", "left")
    fields = F.array(*[F.col(c) for c in names])
    default = F.array(*[F.lit(i + 1) for i in range(len(MANIFEST_COLUMNS))])
    pos = F.coalesce(F.col("positions"), default)
    shape = [F.col("_corrupt_record").isNotNull().alias("bad_shape")] if check_shape else []
    return raw.select(
        "file_id",
        *[field_at(fields, pos[i]).alias(n) for i, n in enumerate(MANIFEST_COLUMNS)],
        *shape,
    )


def read_headed_csv(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    sep: str = ",",
    base_path: str | None = None,
    partition_columns: str = "",
) -> DataFrame:
    """Records of CSV files as ``names`` (their file's header) and ``fields``, after any partition columns.

    Nothing is known beforehand about the headers: every file's first line gives the
    names and number of its columns. ``partition_columns`` is a DDL list of those that
    the folders below ``base_path`` hold.
    """
    with few_listing_tasks(spark):
        text = spark.read.text(list(paths))
    text = text.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    heads = text.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("line"))
    width = heads.agg(most_fields("line", sep)).first()[0] or 1
    names = with_csv_fields(heads, "line", width, sep=sep).select("file_path", given_names("fields").alias("names"))
    columns, folders = positional_names(width), StructType.fromDDL(partition_columns) if partition_columns else StructType()
    reader = _reader(spark, StructType([StructField(c, StringType()) for c in columns] + folders.fields), header=True).option("sep", sep)
    if base_path:
        reader = reader.option("basePath", base_path)
    with few_listing_tasks(spark):
        raw = reader.csv(list(paths))
    raw = raw.select(*folders.names, F.array(*columns).alias("fields"), "_metadata.file_path")
    return raw.join(names, "file_path").select(*folders.names, "names", "fields")


def read_manifest_csv(
    spark: SparkSession, paths: Sequence[str], *, base_path: str | None = None, partition_columns: str = "file_id bigint, chunk int", sep: str = ","
) -> DataFrame:
    """Manifest CSV files by their own headers: partition columns, ``header``, then the twelve manifest columns.

    A column that a header lacks is null, and further columns do no harm. Records of
    bundles (see :mod:`quayside.sources.bundles`) get the ``file_id`` and header of their landed file.
    """
    records = read_headed_csv(spark, paths, sep=sep, base_path=base_path, partition_columns=partition_columns)
    values = [field_at(F.col("fields"), F.array_position("names", c).cast("int")).alias(c) for c in MANIFEST_COLUMNS]
    bundled = F.get("names", F.lit(0)).eqNullSafe(BUNDLED_FILE_ID)
    folders = {c: F.col(c) for c in records.columns if c not in ("names", "fields")}
    if "file_id" in folders:
        folders["file_id"] = F.when(bundled, F.get("fields", F.lit(0)).cast("bigint")).otherwise(F.col("file_id")).alias("file_id")
    header = F.when(bundled, F.slice("names", F.lit(2), F.size("names"))).otherwise(F.col("names"))
    return records.select(*folders.values(), header.alias("header"), *values)


def header_names_all_columns(header: F.Column) -> F.Column:
    """True when a header array holds exactly the twelve manifest names, in any order."""
    return (F.size(header) == len(MANIFEST_COLUMNS)) & (
        F.array_sort(header) == F.array_sort(F.array(*[F.lit(c) for c in MANIFEST_COLUMNS]))
    )


def stage_csv(df: DataFrame, folder: str, *, header: bool = True) -> None:
    """Write a DataFrame as CSV with a header and standard quoting, replacing the folder.

    No trimming, quoted line breaks allowed; NULL is written as an empty field
    and '' as ``""``.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true" if header else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(folder)
    )


def read_csv(
    spark: SparkSession,
    folder: str | Sequence[str],
    schema: StructType | str,
    *,
    header: bool = True,
    multiline: bool = True,
    check_header: bool = True,
) -> DataFrame:
    """Read CSV with a fixed schema and the standard quoting; types are never inferred.

    With ``check_header`` each file's header must name the schema's columns in
    order, so files with swapped columns fail instead of merging wrongly.
    """
    opts = dict(CSV_READ_OPTIONS)
    opts["multiLine"] = "true" if multiline else "false"
    reader = spark.read.schema(schema).options(**opts).option("header", "true" if header else "false")
    if header and check_header:
        reader = reader.option("enforceSchema", "false")
    with few_listing_tasks(spark):
        return reader.csv(folder if isinstance(folder, str) else list(folder))


