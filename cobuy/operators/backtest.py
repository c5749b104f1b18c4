"""How well rules from earlier baskets name what later baskets hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.exprs import itemset_order
from cobuy.operators.recommend import held_rules, item_basket_counts


def backtest(training: DataFrame, later: DataFrame, rules: DataFrame, top_n: int = 3) -> DataFrame:
    """Hide each item of each later basket in turn and see whether the rest recommends it.

    ``training`` and ``later`` are baskets, the latter with a ``timestamp``; ``rules``
    stem from ``training``. Baskets of one item give no trial. Per month of the later
    baskets: ``trials``; those ``covered`` by any recommendation; ``hits``, where one
    of the first ``top_n`` names the hidden item; ``hit_rate``; and ``baseline_hits``,
    where the ``top_n`` most common items of training beyond the rest name it.

    Rules meet each basket once, with all its items; which of them still apply with
    one item hidden is read off inside the basket's row.
    """
    trials = later.filter(F.size("items") >= 2).select("transaction_id", "items", F.date_format("timestamp", "yyyy-MM").alias("month"))
    held, _ = held_rules(trials, rules)
    listed = held.groupBy("transaction_id").agg(F.array_sort(F.collect_list(F.struct("rule_rank", "antecedent", "consequent"))).alias("rules"))

    # The rest can hold only so many of the most common items; a basket is one visit, so these are few.
    most = trials.agg(F.max(F.size("items"))).first()[0] or 0
    counts = item_basket_counts(training).select(F.array("item").alias("items"), "freq").orderBy(*itemset_order()).limit(most + top_n)
    common = F.array(*[F.lit(r["items"][0]) for r in counts.collect()]).cast("array<string>")

    def outcome(hidden):
        rest = F.array_remove("items", hidden)
        still = F.filter("rules", lambda r: ~F.array_contains(r["antecedent"], hidden) & ~F.array_contains(rest, r["consequent"]))
        named = F.slice(F.array_distinct(F.transform(still, lambda r: r["consequent"])), 1, top_n)
        usual = F.slice(F.array_except(common, rest), 1, top_n)
        return F.struct(
            (F.size(named) > 0).alias("covered"), F.array_contains(named, hidden).alias("hit"), F.array_contains(usual, hidden).alias("usual")
        )

    one = trials.join(listed, "transaction_id", "left").withColumn("rules", F.coalesce("rules", F.array()))
    one = one.select("month", F.explode(F.transform("items", outcome)).alias("trial"))
    count = lambda which: F.count_if(F.col(f"trial.{which}")).cast("long")
    return one.groupBy("month").agg(
        F.count("*").alias("trials"),
        count("covered").alias("covered"),
        count("hit").alias("hits"),
        (count("hit") / F.count("*")).alias("hit_rate"),
        count("usual").alias("baseline_hits"),
    )
