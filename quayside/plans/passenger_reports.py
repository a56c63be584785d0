"""Reports over the clean passenger rows.

Every report starts from the same clean rows the passenger ETL writes (all
listed files, duplicates and re-sent files kept), parsed straight from the
landed lines so no report has to stage files first. Grouping keys are raw
text: NULL is a group of its own and no case is folded unless a report says
so. All aggregates are partial/final hash aggregates, so a hot key (one class
holding a third of the rows) is pre-aggregated on every executor before the
shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.casts import strict_int
from quayside.operators.classifier import fit_and_score
from quayside.operators.cleaning import duckdb_clean_sql, duckdb_strict_int
from quayside.functions.labels import cabin_deck, title
from quayside.operators.grouping import lower_median, survival_aggs
from quayside.operators.sampling import bernoulli_sample
from quayside.plans.passenger_etl import clean_rows
from quayside.sources.manifests import LISTED_RECORDS_SQL
from quayside.sources.tables import read_table


def _known_fare() -> F.Column:
    return F.col("Fare").isNotNull() & ~F.isnan("Fare")


# --- operators over a clean DataFrame ---------------------------------------------


def survival_by(clean: DataFrame, *keys: str | F.Column) -> DataFrame:
    """passengers, survivors and rate per key."""
    return clean.groupBy(*keys).agg(*survival_aggs())


def fare_stats(clean: DataFrame) -> DataFrame:
    """Fare min/max/mean/sum per raw class over numeric, non-NaN fares."""
    return (
        clean.where(_known_fare())
        .groupBy("Pclass")
        .agg(
            F.count(F.lit(1)).alias("passengers"),
            F.min("Fare").alias("min_fare"),
            F.max("Fare").alias("max_fare"),
            F.avg("Fare").alias("avg_fare"),
            F.sum("Fare").alias("total_fare"),
        )
    )


def age_bins(clean: DataFrame, width: int = 5) -> DataFrame:
    """Rows per ``width``-year bin of non-NaN ages; bin_start = width * floor(age / width),

    null for ages so large that their bin is no int.
    """
    start = F.try_multiply(F.floor(F.col("Age") / width), F.lit(width).cast("long")).try_cast("int")
    return (
        clean.where(~F.isnan("Age"))
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def age_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of non-NaN ages per raw class.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a class of any size costs fixed memory and merges partially.
    """
    q = F.percentile_approx("Age", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.where(~F.isnan("Age"))
        .groupBy("Pclass")
        .agg(q.alias("q"))
        .select("Pclass", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def class_sex_rollup_counts(clean: DataFrame) -> DataFrame:
    """Counts per (Pclass, Sex), per Pclass and overall, told apart by ``level``."""
    return (
        clean.rollup("Pclass", "Sex")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid"))
        .select(
            F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int").alias("level"),
            "Pclass",
            "Sex",
            "count",
        )
    )


def top_fares(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k highest fares per raw class, ties by PassengerId then Name ascending.

    ``row_number() <= k`` lets Spark insert a partial window group limit before
    the shuffle, so each task sends at most k rows per class.
    """
    w = Window.partitionBy("Pclass").orderBy(
        F.col("Fare").desc(), F.col("PassengerId").asc_nulls_last(), F.col("Name").asc_nulls_last()
    )
    return (
        clean.where(_known_fare())
        .select("Pclass", "PassengerId", "Name", "Fare", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("Pclass", F.col("rank").cast("int").alias("rank"), "PassengerId", "Name", "Fare")
    )


def deck_summary(clean: DataFrame) -> DataFrame:
    """Passengers and survivors per (cabin deck, raw class); rows without a cabin left out."""
    deck = cabin_deck("Cabin")
    return (
        clean.where(deck.isNotNull())
        .groupBy(deck.alias("deck"), "Pclass")
        .agg(
            F.count(F.lit(1)).alias("passengers"),
            F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
        )
    )


def port_summary(clean: DataFrame, ports: DataFrame) -> DataFrame:
    """Passengers and survivors per embarkation port; unknown codes form one NULL row.

    Rows are first counted per normalised code (a partial aggregate), and only
    those few counts meet the port list.
    """
    per_code = clean.groupBy(F.upper(F.trim("Embarked")).alias("code")).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
    )
    named = per_code.join(
        ports.select("port_code", "port_name", "country"),
        per_code["code"] == F.col("port_code"),
        "left",
    )
    return named.groupBy("port_code", "port_name", "country").agg(
        F.sum("passengers").alias("passengers"), F.sum("survivors").alias("survivors")
    )


def family_size(sibsp: str = "SibSp", parch: str = "Parch") -> F.Column:
    """SibSp + Parch + 1 from trimmed integer text; NULL if either does not parse or the sum is no int."""
    return F.try_add(F.try_add(strict_int(sibsp), strict_int(parch)), F.lit(1))


def with_family_columns(clean: DataFrame) -> DataFrame:
    """Append family_size and fare_known to the clean columns."""
    return clean.withColumns(
        {"family_size": family_size().cast("int"), "fare_known": F.coalesce(_known_fare(), F.lit(False))}
    )


def voyage_summary(clean_with_voyage: DataFrame, voyages: DataFrame) -> DataFrame:
    """Per voyage: passengers, survivors, mean numeric fare and the lower-middle age."""
    per_voyage = clean_with_voyage.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"),
        F.avg(F.when(_known_fare(), F.col("Fare"))).alias("avg_fare"),
        lower_median("Age", "NOT isnan(Age)").alias("median_age"),
    )
    return per_voyage.join(voyages.select("voyage_id", "voyage_code"), "voyage_id", "left").select(
        "voyage_id", "voyage_code", "passengers", "survivors", "avg_fare", "median_age"
    )


# --- jobs of (spark, base_dir) ----------------------------------------------------


def survival_rate_by_class_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival counts and rate per raw (Pclass, Sex)."""
    return survival_by(clean_rows(spark, base_dir), "Pclass", "Sex")


def survival_rate_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival counts and rate per age group."""
    return survival_by(clean_rows(spark, base_dir), "AgeGroup")


def family_size_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival per family size (SibSp + Parch + 1); unparsable sizes left out."""
    clean = clean_rows(spark, base_dir).withColumn("family_size", family_size().cast("int"))
    return survival_by(clean.where(F.col("family_size").isNotNull()), "family_size")


def title_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival per honorific title taken from the name (NULL when there is none)."""
    return survival_by(clean_rows(spark, base_dir), title("Name").alias("title"))


def fare_stats_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare statistics per raw class over numeric, non-NaN fares."""
    return fare_stats(clean_rows(spark, base_dir))


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean passengers per five-year age bin."""
    return age_bins(clean_rows(spark, base_dir))


def approx_age_quantiles_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles and median per raw class."""
    return age_quantiles(clean_rows(spark, base_dir))


def class_sex_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger counts by class and sex with class subtotals and a grand total."""
    return class_sex_rollup_counts(clean_rows(spark, base_dir))


def top_fares_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-fare passengers in each raw class."""
    return top_fares(clean_rows(spark, base_dir), 10)


def cabin_deck_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers and survivors per cabin deck and class."""
    return deck_summary(clean_rows(spark, base_dir))


def embarked_port_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers and survivors per embarkation port named from the port list."""
    return port_summary(clean_rows(spark, base_dir), read_table(spark, base_dir, "ports"))


def passenger_with_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows with family_size and fare_known appended."""
    return with_family_columns(clean_rows(spark, base_dir))


def voyage_manifest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per voyage: passengers, survivors, mean fare and median age."""
    clean = clean_rows(spark, base_dir, keep=("voyage_id",))
    return voyage_summary(clean, read_table(spark, base_dir, "voyages"))


def stratified_sample_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """About one percent of the clean rows of every class, the same rows on every run."""
    clean = clean_rows(spark, base_dir, keep=("file_id", "line_no"))
    sample = bernoulli_sample(clean, 0.01, seed=17, key=["file_id", "line_no"])
    return sample.drop("file_id", "line_no")


def age_group_bucketize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean passenger's parsed age and its age group, keyed by (file_id, line_no)."""
    clean = clean_rows(spark, base_dir, keep=("file_id", "line_no"))
    return clean.select("file_id", "line_no", F.col("Age").alias("age"), F.col("AgeGroup").alias("age_group"))


def survival_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a survival classifier on clean rows; score the held-out fifth."""
    return fit_and_score(clean_rows(spark, base_dir, keep=("file_id", "line_no")))


# --- the same reports stated in DuckDB SQL, used by the tests ---------------------

_CLEAN = f"({duckdb_clean_sql(LISTED_RECORDS_SQL)})"
_SURVIVAL = (
    "count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors, "
    "CAST(count(*) FILTER (WHERE Survived = 1) AS DOUBLE) / count(*) AS rate"
)
_KNOWN_FARE = "Fare IS NOT NULL AND NOT isnan(Fare)"

SURVIVAL_RATE_BY_CLASS_SEX_SQL = f"SELECT Pclass, Sex, {_SURVIVAL} FROM {_CLEAN} GROUP BY Pclass, Sex"
SURVIVAL_RATE_BY_AGE_GROUP_SQL = f"SELECT AgeGroup, {_SURVIVAL} FROM {_CLEAN} GROUP BY AgeGroup"
FAMILY_SIZE_SURVIVAL_SQL = (
    f"SELECT family_size, {_SURVIVAL} FROM (SELECT *, CAST({duckdb_strict_int('SibSp')} + "
    f"{duckdb_strict_int('Parch')} + 1 AS INTEGER) AS family_size FROM {_CLEAN}) "
    "WHERE family_size IS NOT NULL GROUP BY family_size"
)
TITLE_SURVIVAL_SQL = (
    f"SELECT title, {_SURVIVAL} FROM (SELECT *, CASE WHEN strpos(trim(Name, ' '), ', ') > 0 "
    "AND strpos(substr(trim(Name, ' '), strpos(trim(Name, ' '), ', ') + 2), '.') > 0 "
    "THEN split_part(substr(trim(Name, ' '), strpos(trim(Name, ' '), ', ') + 2), '.', 1) END AS title "
    f"FROM {_CLEAN}) GROUP BY title"
)
FARE_STATS_BY_CLASS_SQL = (
    "SELECT Pclass, count(*) AS passengers, min(Fare) AS min_fare, max(Fare) AS max_fare, "
    f"avg(Fare) AS avg_fare, sum(Fare) AS total_fare FROM {_CLEAN} WHERE {_KNOWN_FARE} GROUP BY Pclass"
)
AGE_HISTOGRAM_SQL = (
    "SELECT CAST(5 * floor(Age / 5) AS INTEGER) AS bin_start, count(*) AS count "
    f"FROM {_CLEAN} WHERE NOT isnan(Age) GROUP BY 1"
)
CLASS_SEX_ROLLUP_SQL = (
    "SELECT CAST(CASE grouping(Pclass, Sex) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level, "
    f"Pclass, Sex, count(*) AS count FROM {_CLEAN} GROUP BY ROLLUP (Pclass, Sex)"
)
TOP_FARES_PER_CLASS_SQL = (
    "SELECT Pclass, CAST(rank AS INTEGER) AS rank, PassengerId, Name, Fare FROM ("
    "SELECT Pclass, PassengerId, Name, Fare, row_number() OVER (PARTITION BY Pclass "
    "ORDER BY Fare DESC, PassengerId ASC NULLS LAST, Name ASC NULLS LAST) AS rank "
    f"FROM {_CLEAN} WHERE {_KNOWN_FARE}) WHERE rank <= 10"
)
CABIN_DECK_SUMMARY_SQL = (
    "SELECT deck, Pclass, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors FROM ("
    "SELECT *, CASE WHEN length(trim(Cabin, ' ')) > 0 THEN upper(substr(trim(Cabin, ' '), 1, 1)) END AS deck "
    f"FROM {_CLEAN}) WHERE deck IS NOT NULL GROUP BY deck, Pclass"
)
EMBARKED_PORT_SUMMARY_SQL = (
    "SELECT p.port_code, p.port_name, p.country, count(*) AS passengers, "
    f"count(*) FILTER (WHERE c.Survived = 1) AS survivors FROM {_CLEAN} c "
    "LEFT JOIN ports p ON p.port_code = upper(trim(c.Embarked, ' ')) GROUP BY 1, 2, 3"
)
PASSENGER_WITH_COLUMNS_SQL = (
    "SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, "
    f"AgeGroup, CAST({duckdb_strict_int('SibSp')} + {duckdb_strict_int('Parch')} + 1 AS INTEGER) AS family_size, "
    f"coalesce({_KNOWN_FARE}, false) AS fare_known FROM {_CLEAN}"
)
VOYAGE_MANIFEST_SUMMARY_SQL = (
    "SELECT c.voyage_id, v.voyage_code, count(*) AS passengers, "
    "count(*) FILTER (WHERE c.Survived = 1) AS survivors, "
    "avg(c.Fare) FILTER (WHERE c.Fare IS NOT NULL AND NOT isnan(c.Fare)) AS avg_fare, "
    "quantile_disc(c.Age, 0.5) FILTER (WHERE NOT isnan(c.Age)) AS median_age "
    f"FROM {_CLEAN} c LEFT JOIN voyages v ON v.voyage_id = c.voyage_id GROUP BY c.voyage_id, v.voyage_code"
)
AGE_GROUP_BUCKETIZE_SQL = f"SELECT file_id, line_no, Age AS age, AgeGroup AS age_group FROM {_CLEAN}"
