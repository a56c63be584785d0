"""Survival classifier over clean passenger rows.

Features are built with Spark SQL expressions (sex, class, age, family,
fare and title, with missing values flagged rather than dropped), assembled
into a vector and fitted with Spark ML's distributed logistic regression.
Rows are split into training and held-out parts by a hash of their
(file_id, line_no), so the split is the same on every run and independent
of partitioning.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.workspace import Workspace
from quayside.functions.casts import legacy_int, strict_int
from quayside.functions.labels import title

HELD_OUT_PERCENT = 20
# Titles that get their own indicator feature; others share one.
COMMON_TITLES = ["Mr", "Mrs", "Miss", "Master"]
INTERACTING = ["f_class1", "f_class2", "f_class3", "f_age", "f_child", "f_fare"]


def held_out(row_key: list[str], percent: int = HELD_OUT_PERCENT) -> F.Column:
    """True for the rows whose key hashes into the held-out ``percent``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in row_key]), F.lit(100)) < percent


def survival_features(clean: DataFrame) -> DataFrame:
    """Numeric feature columns (``f_*``) from a clean passenger DataFrame."""
    sex = F.lower(F.trim("Sex"))
    pclass = legacy_int("Pclass")
    age_known = F.col("Age").isNotNull() & ~F.isnan("Age")
    fare_known = F.col("Fare").isNotNull() & ~F.isnan("Fare")
    sibsp = F.coalesce(strict_int("SibSp"), F.lit(0))
    parch = F.coalesce(strict_int("Parch"), F.lit(0))
    t = title("Name")
    cols = {
        "f_female": (sex == "female").cast("double"),
        "f_male": (sex == "male").cast("double"),
        "f_class1": (pclass == 1).cast("double"),
        "f_class2": (pclass == 2).cast("double"),
        "f_class3": (pclass == 3).cast("double"),
        "f_age": F.when(age_known, F.least(F.greatest("Age", F.lit(0.0)), F.lit(100.0))).otherwise(0.0),
        "f_age_known": age_known.cast("double"),
        "f_child": F.when(age_known, (F.col("Age") < 16).cast("double")).otherwise(0.0),
        "f_sibsp": sibsp.cast("double"),
        "f_parch": parch.cast("double"),
        "f_alone": ((sibsp + parch) == 0).cast("double"),
        "f_fare": F.when(fare_known & (F.col("Fare") >= 0), F.log1p("Fare")).otherwise(0.0),
        "f_fare_known": fare_known.cast("double"),
    }
    for name in COMMON_TITLES:
        cols[f"f_title_{name.lower()}"] = F.coalesce((t == name).cast("double"), F.lit(0.0))
    cols["f_title_other"] = F.coalesce((~t.isin(*COMMON_TITLES)).cast("double"), F.lit(0.0))
    base = clean.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in cols.items()})
    # Survival differs by sex within each class, age and fare level: let the
    # linear model see those interactions (built on the columns, not by
    # repeating their expressions).
    inter = {f"{c}_x_female": F.col(c) * F.col("f_female") for c in INTERACTING}
    inter["f_age_sq"] = F.col("f_age") * F.col("f_age") / 100.0
    return base.withColumns(inter)


def fit_and_score(
    clean: DataFrame, row_key: list[str] = ("file_id", "line_no"), percent: int = HELD_OUT_PERCENT
) -> DataFrame:
    """Train on the non-held-out labelled rows; return held-out rows with label and probability."""
    row_key = list(row_key)
    labelled = survival_features(clean.where(F.col("Survived").isin(0, 1))).withColumn(
        "label", F.col("Survived").cast("double")
    )
    feature_cols = [c for c in labelled.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    test = held_out(row_key, percent)
    # Features are computed once and written for the optimizer's passes over the training rows.
    path = Workspace(clean.sparkSession, "classifier").path("features")
    labelled.select(*row_key, "label", *feature_cols).write.parquet(path)
    labelled = clean.sparkSession.read.parquet(path)
    model = pipeline.fit(labelled.where(~test))
    scored = model.transform(labelled.where(test))
    return scored.select(
        *row_key,
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )


def accuracy(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Held-out accuracy and the majority-class rate, as one row."""
    hit = ((F.col("probability") >= threshold).cast("int") == F.col("label")).cast("double")
    return scored.agg(
        F.avg(hit).alias("accuracy"),
        F.greatest(F.avg(F.col("label").cast("double")), 1 - F.avg(F.col("label").cast("double"))).alias("majority_rate"),
        F.count(F.lit(1)).alias("rows"),
    )
