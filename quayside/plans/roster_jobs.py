"""Roster ingestion into a tab-delimited ``people`` text table, and roster reports.

The ingest stages each roster file in the landing folder as a text file,
creates the namespace and the ``people`` table (raw lines stored as text,
commented) only when missing, appends every staged line without validation,
and reads the table through a typed view. The staged files stay in place, and
loading the same files again appends the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import latest_per_key
from quayside.plans.warehouse import create_table, table_comment
from quayside.plans.workspace import Workspace
from quayside.sources.landing import stage_text_files
from quayside.sources.roster import PEOPLE_ROWS_SQL, is_bad_line, parse_people, people_rows
from quayside.sources.tables import read_table

PEOPLE_TABLE = "people"
PEOPLE_COMMENT = "people_table"


def stage_roster_files(lines: DataFrame, folder: str) -> None:
    """Stage roster lines as text files, one folder per roster file, in line order."""
    stage_text_files(lines.select("file_id", "line_no", "line"), folder, header=False)


def ensure_people_table(spark: SparkSession, ws: Workspace, *, comment: str = PEOPLE_COMMENT) -> str:
    """Create the namespace and the raw-line ``people`` text table if they are missing."""
    ws.ensure_namespace()
    name = ws.table(PEOPLE_TABLE)
    create_table(spark, name, "line string", using="text", comment=comment, if_not_exists=True)
    return name


def load_files(spark: SparkSession, table: str, folder: str) -> None:
    """Append every line of the staged files to a text table, unvalidated; the files stay."""
    spark.read.text(folder).select(F.col("value").alias("line")).write.insertInto(table)


def read_people(spark: SparkSession, table: str) -> DataFrame:
    """The text table read typed: id int, name string, age int."""
    return spark.table(table).select(*parse_people("line"))


def ingest_roster(spark: SparkSession, lines: DataFrame, ws: Workspace, *, loads: int = 1) -> str:
    """Stage the roster files, ensure the table and append them ``loads`` times."""
    landing = ws.path("landing", "roster")
    stage_roster_files(lines, landing)
    name = ensure_people_table(spark, ws)
    for _ in range(loads):
        load_files(spark, name, landing)
    return name


# --- jobs of (spark, base_dir) ---------------------------------------------------


def roster_ingest_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage, ensure and load the roster files once; read the people table typed."""
    ws = Workspace(spark, "roster_ingest")
    return read_people(spark, ingest_roster(spark, read_table(spark, base_dir, "roster_lines"), ws))


def roster_load_append_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the same roster files twice: every line appears twice."""
    ws = Workspace(spark, "roster_twice")
    return read_people(spark, ingest_roster(spark, read_table(spark, base_dir, "roster_lines"), ws, loads=2))


def create_table_if_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the commented people table, load once, create again (a no-op), read."""
    ws = Workspace(spark, "roster_create")
    name = ingest_roster(spark, read_table(spark, base_dir, "roster_lines"), ws)
    ensure_people_table(spark, ws)
    if table_comment(spark, name) != PEOPLE_COMMENT:
        raise RuntimeError(f"{name} lost its comment")
    return read_people(spark, name)


def roster_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every roster line parsed as the lenient text table, keyed by file and line."""
    return people_rows(read_table(spark, base_dir, "roster_lines"))


def roster_bad_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster file: lines and lines that do not give a full people row."""
    lines = read_table(spark, base_dir, "roster_lines")
    return lines.groupBy("file_id", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(is_bad_line("line"), 1)).alias("bad_lines")
    )


def dedup_people(lines: DataFrame) -> DataFrame:
    """One row per roster id: name and age from its line with the greatest (file_id, line_no)."""
    rows = people_rows(lines).where(F.col("id").isNotNull())
    return latest_per_key(rows, ["id"], ["file_id", "line_no"]).select("id", "name", "age")


def roster_dedup_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of every roster person id."""
    return dedup_people(read_table(spark, base_dir, "roster_lines"))


def roster_age_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, people with an age, and min / max / mean age over the de-duplicated roster."""
    return dedup_people(read_table(spark, base_dir, "roster_lines")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count("age").alias("with_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("avg_age"),
    )


# --- the same results stated in DuckDB SQL, used by the tests ----------------------

ROSTER_TEXT_TABLE_SQL = PEOPLE_ROWS_SQL
ROSTER_INGEST_DELIMITED_SQL = f"SELECT id, name, age FROM ({PEOPLE_ROWS_SQL})"
ROSTER_LOAD_APPEND_TWICE_SQL = f"{ROSTER_INGEST_DELIMITED_SQL} UNION ALL {ROSTER_INGEST_DELIMITED_SQL}"
CREATE_TABLE_IF_MISSING_SQL = ROSTER_INGEST_DELIMITED_SQL
ROSTER_BAD_LINES_REPORT_SQL = (
    "SELECT l.file_id, l.file_name, count(*) AS lines, count(*) FILTER (WHERE trim(l.line, ' ') = '' "
    "OR len(string_split(l.line, chr(9))) <> 3 OR p.id IS NULL OR p.age IS NULL) AS bad_lines "
    f"FROM roster_lines l JOIN ({PEOPLE_ROWS_SQL}) p ON p.file_id = l.file_id AND p.line_no = l.line_no "
    "GROUP BY l.file_id, l.file_name"
)
ROSTER_DEDUP_PEOPLE_SQL = (
    "SELECT id, arg_max_null(name, (file_id, line_no)) AS name, arg_max_null(age, (file_id, line_no)) AS age "
    f"FROM ({PEOPLE_ROWS_SQL}) WHERE id IS NOT NULL GROUP BY id"
)
ROSTER_AGE_SUMMARY_SQL = (
    "SELECT count(*) AS people, count(age) AS with_age, min(age) AS min_age, max(age) AS max_age, "
    f"avg(age) AS avg_age FROM ({ROSTER_DEDUP_PEOPLE_SQL})"
)
