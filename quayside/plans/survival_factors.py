"""What sex, class, age and relatives aboard meant for a passenger's odds of survival."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.casts import strict_int
from quayside.plans.passenger_etl import clean_rows
from quayside.plans.workspace import Workspace

FACTORS = ["female", "second_class", "third_class", "age_decades", "relatives"]


def survival_factors(clean: DataFrame) -> DataFrame:
    """``survived`` and the factors of every passenger for whom all are known."""
    sex, pclass = F.lower(F.trim("Sex")), F.trim("Pclass")
    known = clean.where(
        F.col("Survived").isin(0, 1) & F.col("Age").between(0, 120) & pclass.isin("1", "2", "3") & sex.isin("male", "female")
        & strict_int("SibSp").isNotNull() & strict_int("Parch").isNotNull()
    )
    return known.select(
        F.col("Survived").cast("double").alias("survived"),
        (sex == "female").cast("double").alias("female"),
        (pclass == "2").cast("double").alias("second_class"),
        (pclass == "3").cast("double").alias("third_class"),
        (F.col("Age") / 10).alias("age_decades"),
        (strict_int("SibSp").cast("double") + strict_int("Parch").cast("double")).alias("relatives"),
    )


def odds_ratios(factors: DataFrame, work_dir: str) -> DataFrame:
    """Odds ratio of each factor with its 95 % bounds, by logistic regression without penalty.

    Passengers alike in everything are fitted as one row, weighted by their number as
    a share of the largest group: the fit starts from near certainty for rows of large
    weight, and does not find back from there. There are no rows where the passengers
    all survived, all died, or are none.
    """
    spark = factors.sparkSession
    factors.groupBy("survived", *FACTORS).agg(F.count(F.lit(1)).cast("double").alias("passengers")).write.parquet(work_dir)
    alike = spark.read.parquet(work_dir)
    found = []
    if alike.select("survived").distinct().count() == 2:
        largest = alike.agg(F.max("passengers")).first()[0]
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol="survived", weightCol="weight", maxIter=100, tol=1e-12
        ).fit(VectorAssembler(inputCols=FACTORS, outputCol="features").transform(alike.withColumn("weight", F.col("passengers") / largest)))
        # Errors shrink with the root of the weights; that of the intercept is last.
        errors = [error / largest**0.5 for error in model.summary.coefficientStandardErrors]
        found = list(zip(FACTORS, model.coefficients.toArray().tolist(), errors))
    fitted = spark.createDataFrame(found, "factor string, b double, error double")
    return fitted.select(
        "factor", F.exp("b").alias("odds_ratio"), F.exp(F.expr("b - 1.96 * error")).alias("low"), F.exp(F.expr("b + 1.96 * error")).alias("high")
    )


def survival_odds_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds ratios of survival over the clean passenger rows."""
    return odds_ratios(survival_factors(clean_rows(spark, base_dir)), Workspace(spark, "survival_odds").path("passengers"))
