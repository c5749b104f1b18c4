"""Shopping missions: baskets sorted into a few kinds of trips by their mix of categories.

Baskets with the same mix are counted once, and k-means runs over those counts. It
starts from the plain grouping by main category, so it never ends with a worse one.
Each round is one aggregation, and only the centres reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.operators.insights import UNKNOWN_CATEGORY
from cobuy.sources.tables import cut_lineage

#: A basket counts as misplaced if another centre is nearer by more than this.
NEARER = 1e-9


def category_profiles(baskets: DataFrame, catalog: DataFrame) -> tuple[DataFrame, list[str]]:
    """``transaction_id`` and ``profile``, the share of each category in the basket; and the categories in order.

    An item counts once for each category that the catalog gives its trimmed name,
    and as ``Unknown`` if there is none.
    """
    known = catalog.select(F.col("product_name").alias("name"), F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category")).distinct()
    categories = sorted({UNKNOWN_CATEGORY, *(r["category"] for r in known.select("category").distinct().collect())})
    items = baskets.select("transaction_id", F.explode("items").alias("name")).withColumn("name", F.trim("name"))
    met = items.join(known, "name", "left").withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))
    shares = [F.count_if(F.col("category") == F.lit(c)) / F.count("*") for c in categories]
    return met.groupBy("transaction_id").agg(F.array(*shares).alias("profile")), categories


def _distances(centres: list[list[float] | None], width: int) -> Column:
    """Squared distances of ``profile`` to the centres; infinite where there is none.

    The centres are one array value, so that every round runs the same compiled code.
    """
    values = F.lit([centre or [float("inf")] * width for centre in centres])

    def distance(centre: Column) -> Column:
        return F.aggregate(F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)

    return F.transform(values, distance)


def _by_main_category(mixes: DataFrame, width: int, count: int) -> Column:
    """The mission of each profile by its category of largest share; small categories are pooled."""
    main = F.array_position("profile", F.array_max("profile")).cast("int")
    sizes = mixes.groupBy(main.alias("main")).agg(F.sum("baskets").alias("baskets")).collect()
    largest = [r["main"] for r in sorted(sizes, key=lambda r: (-r["baskets"], r["main"]))][: count - 1]
    place = [largest.index(i) if i in largest else len(largest) for i in range(1, width + 1)]
    return F.array(*[F.lit(p) for p in place])[main - 1]


def shopping_missions(profiles: DataFrame, categories: list[str], count: int = 8, misplaced: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """``transaction_id`` and ``mission`` from 1, the largest; and per mission ``num_baskets`` and its mean ``profile``.

    Ends when at most a share ``misplaced`` of the baskets lie nearer to another
    mission's centre. With fewer than ``count`` different profiles, each is a mission.
    """
    spark, width = profiles.sparkSession, len(categories)
    profiles = cut_lineage(profiles, "profiles")
    mixes = cut_lineage(profiles.groupBy("profile").agg(F.count("*").alias("baskets")), "mixes")
    count = min(count, mixes.count())
    summary = "mission int, num_baskets bigint, profile map<string,double>"
    if not count:
        return profiles.select("transaction_id", F.lit(1).alias("mission")), spark.createDataFrame([], summary)

    weighted = [F.sum(F.col("baskets") * F.col("profile")[i]) / F.sum("baskets") for i in range(width)]
    measures = [F.sum("baskets").alias("baskets"), F.array(*weighted).alias("centre")]

    own = _by_main_category(mixes, width, count)
    groups = {r["own"]: r for r in mixes.groupBy(own.alias("own")).agg(*measures).collect()}
    added = False
    while True:
        centres = [groups[i]["centre"] if i in groups else None for i in range(count)]
        if added:
            centres[centres.index(None)] = farthest
        distances = _distances(centres, width)
        nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
        step = mixes.select("*", own.alias("own"), distances.alias("distances")).select(
            "profile", "baskets", nearest.alias("to"), F.array_min("distances").alias("least"), F.col("distances")[F.col("own")].alias("distance"))
        found = step.groupBy("to").agg(
            *measures,
            F.sum(F.when(F.col("distance") > F.col("least") + NEARER, F.col("baskets")).otherwise(0)).alias("misplaced"),
            F.max(F.struct("least", "profile")).alias("farthest"),
        ).collect()
        total = sum(r["baskets"] for r in found)
        if len(groups) == count and sum(r["misplaced"] for r in found) <= misplaced * total:
            break
        own = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        groups = {r["to"]: r for r in found}
        # A mission without baskets starts anew from the profile that fits its own worst.
        added = len(groups) < count
        farthest = max(r["farthest"] for r in found)["profile"]

    order = sorted(groups, key=lambda i: (-groups[i]["baskets"], i))
    number = F.array(*[F.lit(order.index(i) + 1) for i in range(count)])
    rows = [(n, groups[i]["baskets"], dict(zip(categories, groups[i]["centre"]))) for n, i in enumerate(order, 1)]
    return profiles.select("transaction_id", number[own].alias("mission")), spark.createDataFrame(rows, summary)
