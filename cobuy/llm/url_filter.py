"""Allow or block web addresses by rules for hosts and paths, else by a learned score.

A rule names a host, which stands for its subdomains too, and a path prefix.
The rule with the longest host, then the longest path, decides. Addresses that
no rule fits are scored by logistic regression on hashed character n-grams of
host and path, trained on a small table of labelled addresses. The table that
comes with this module pairs clean and spam names with the same host endings and
language paths, so that neither an ending nor a language speaks for a verdict.

Everything here is DataFrame and MLlib code that runs inside the JVM. A null
address, or one without ``://``, has an empty host and path. Repeated rows are
judged alike, and further columns are kept out of the result. Without labelled
addresses, as when given an empty table, or with one label alone, the score
cannot tell and nothing that the rules leave open is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Names of invented hosts, by what a labeller would say of them.
CLEAN = (
    "museum library school garden weather recipes history science travel news music cinema gallery theatre football chess hiking "
    "bakery hospital university parliament council transport railway airport bookshop journal archive dictionary encyclopedia "
    "mathematics physics chemistry biology astronomy geology painting pottery knitting carpentry cycling sailing swimming "
    "family-doctor city-hall open-data farmers-market local-history daily-herald north-station green-energy winter-sports "
    "adulthood-studies track-and-field betsy-bakes pilsner-brewery address-book roadside-diner freedom-press cheapside-church "
    "berlin dolphin violin mountain cabin penguin captain thin-ice bethlehem"
).split()
SPAM = (
    "casino casino-royal online-casino win-casino poker poker-win free-poker slots free-slots jackpot-win lottery-win bets best-bets "
    "sports-bets free-betting pills diet-pills cheap-viagra cheap-meds pills-online pharma-cheap adult adult-cams adult-video xxx "
    "xxx-cams porn porn-x sex-cams escort-x ads ads-click click-track ad-track track-ads banner-ads popup-ads spam spam-mail spam-links "
    "link-farm content-farm farm-links free-money win-money free-iphone win-prize cheap-loans payday-loans cheap-replica fake-watches "
    "crypto-double free-crypto warez free-warez keygen-crack"
).split()
ENDINGS = ("com", "net", "org", "example.com", "example.net", "example.org")
LANGUAGES = ("en", "de", "fr", "es")

BUCKETS = 1 << 14
GRAMS = (3, 4)
#: Labelled addresses that the model is trained on, at most.
TRAINED_ON = 4000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z alone) and the path with its leading slash."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def by_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, own, prefix in sorted(rules, key=lambda r: (-len(r[1]), -len(r[2]))):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(prefix)
        found.insert(-1, F.when(fits, F.struct(F.lit(own + prefix).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(part: Column, n: int, mark: str) -> Column:
    last = F.char_length(part) - n + 1
    found = F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(F.lit(mark), F.substr(part, i, F.lit(n))))
    return F.when(last >= 1, found).otherwise(F.array().cast("array<string>"))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of ``^host`` and ``path$``, kept apart by a mark."""
    return F.concat(*[_grams(F.concat(F.lit("^"), host), n, "h:") for n in GRAMS], *[_grams(F.concat(path, F.lit("$")), n, "p:") for n in GRAMS])


def _features(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True).transform(rows.withColumn("grams", grams(F.col("host"), F.col("path"))))


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """``host``, ``path`` and ``blocked`` of every name with every host ending and language path."""
    every = lambda values: F.explode(F.array(*[F.lit(v) for v in values]))
    names = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(b).alias("blocked")) for b, of in enumerate((CLEAN, SPAM)) for n in of])).alias("own"))
    rows = names.select("own.*", every(ENDINGS).alias("ending")).select("*", every(LANGUAGES).alias("language"))
    return rows.select(F.concat_ws(".", "name", "ending").alias("host"), F.concat(F.lit("/"), "language", F.lit("/")).alias("path"), "blocked")


def train(labelled: DataFrame, most: int = TRAINED_ON) -> LogisticRegressionModel | None:
    """A model from rows of ``host``, ``path`` and ``blocked`` (0 or 1), or none if one label is missing.

    At most ``most`` distinct rows are used, those whose hash comes first.
    """
    distinct = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).distinct()
    some = distinct.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(most)
    rows = _features(some).select("label", "features").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(maxIter=40, regParam=0.01, standardization=False).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page's ``url``.

    The score is learned from ``labelled``, by default ``labelled_addresses``.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("ruled", by_rule(F.col("host"), F.col("path"), rules))
    model = train(labelled_addresses(pages.sparkSession) if labelled is None else labelled)
    if model:
        scored = model.transform(_features(rows)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("score", F.lit(0.0))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", learned).alias("verdict"), "score")
