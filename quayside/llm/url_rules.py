"""Filtering pages by URL: fixed rules, and association rules mined from what these decide.

A fixed rule names a host with a path prefix, holds for all subdomains, and the
longest that fits decides. For all other pages, FP-growth mines the URLs that
the fixed rules do decide for combinations of tokens (host labels, words of the
path, query keys) that go with one verdict. Combinations pruned by support and
confidence become rules of their own.

They are matched by inverted index: each rule hangs on its rarest token, so a
URL meets only rules whose rarest token it has, and checks these in full. The
most confident rule that fits decides, of equals the better supported one and
then the blocking one. Where none fits, the page is allowed.

URLs with the same tokens are matched once. Null URLs, and those without
``://``, have an empty host and path and are allowed. Repeated rows each get
their verdict; with nothing to mine from, only the fixed rules decide.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import written

#: (verdict, host, path prefix)
FIXED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Lowest share of the decided URLs that a combination must occur in.
MIN_SUPPORT = 0.005
#: Lowest share of a combination's URLs that must have its verdict.
MIN_CONFIDENCE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_tokens(url: str) -> Column:
    """Distinct host labels, path words (numbers as one token) and query keys."""
    labels = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(
        F.split(url_path(url), r"[/._-]+"), lambda x: F.concat(F.lit("path:"), F.when(x.rlike(r"\A[0-9]+\z"), "0").otherwise(x))
    )
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda x: F.concat(F.lit("query:"), x))
    tokens = F.array_distinct(F.concat(labels, words, keys))
    return F.array_sort(F.filter(tokens, lambda x: ~x.isin("host:", "path:", "query:")))


def fixed_rule(host: str, path: str, rules=FIXED_RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None)
    for verdict, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))) & F.startswith(F.col(path), F.lit(prefix))
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(decided: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` from ``(tokens, verdict)`` rows."""
    items = decided.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    verdict = F.col("consequent")[0]
    return model.associationRules.where(F.startswith(verdict, F.lit("verdict:"))).select(
        F.col("antecedent").alias("tokens"), F.substring(verdict, 9, 99).alias("verdict"), "confidence", "support"
    )


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, mined)`` for each distinct token set that a rule fits: the best rule's verdict."""
    counts = token_sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    held = rules.select(F.struct("confidence", "support", "verdict", "tokens").alias("rule"), F.explode("tokens").alias("token"))
    index = held.join(counts, "token").groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    met = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    fits = met.where(F.size(F.array_except("rule.tokens", "tokens")) == 0)
    return fits.groupBy("tokens").agg(F.max("rule").alias("rule")).select("tokens", F.col("rule.verdict").alias("mined"))


def judge_urls(pages: DataFrame, rules=FIXED_RULES, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per page; ``rule`` only where a fixed one decides."""
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), url_tokens("url").alias("tokens"))
    parts = written(parts.withColumn("fixed", fixed_rule("host", "path", rules)).select("*", "fixed.*").drop("fixed"), "url_parts")
    decided = parts.where("rule is not null")
    mined = written(mine_rules(decided.select("tokens", "verdict"), min_support, min_confidence), "url_rules")
    # Written, so that its size is known: while it is small, pages with a common token set stay where they are.
    matched = written(match_rules(parts.where("rule is null").select("tokens").distinct(), mined), "url_matches")
    return parts.join(matched, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("rule").isNull(), F.col("mined")), F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the fixed rule that says so."""
    return judge_urls(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet").select("page_id", "url"))
