"""Which association rules are neither chance finds nor explained by a simpler rule."""

from __future__ import annotations

from math import exp, lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cobuy.functions.ranking import global_rank
from cobuy.operators.insights import RULE_COLUMNS
from cobuy.operators.mining import MinedItemsets, association_rules
from cobuy.sources.tables import cut_lineage

#: Smaller probabilities are given as 0.
SMALLEST = 1e-290


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def chance_of_at_least(hits: int, drawn: int, marked: int, total: int) -> float:
    """The probability that ``drawn`` of ``total`` baskets hold at least ``hits`` of the ``marked`` ones.

    The baskets are drawn without replacement. The sum starts at ``hits`` and runs
    away from the most likely number, so its terms shrink and it can stop early.
    """
    low, high = max(0, drawn + marked - total), min(drawn, marked)
    if hits <= low or hits > high:
        return float(hits <= low)
    above = hits > (drawn + 1) * (marked + 1) / (total + 2)
    at = hits if above else hits - 1
    log_first = _log_choose(marked, at) + _log_choose(total - marked, drawn - at) - _log_choose(total, drawn)
    share, term = 1.0, 1.0
    while term > 1e-12 * share and (at < high if above else at > low):
        steps = np.arange(at, min(at + 4096, high)) if above else np.arange(at, max(at - 4096, low), -1)
        steps = steps.astype(float)
        up = (marked - steps) * (drawn - steps) / ((steps + 1) * (total - marked - drawn + steps + 1))
        down = steps * (total - marked - drawn + steps) / ((marked - steps + 1) * (drawn - steps + 1))
        terms = term * np.cumprod(up if above else down)
        share, term, at = share + terms.sum(), terms[-1], int(steps[-1]) + (1 if above else -1)
    found = exp(log_first) * share
    return found if above else max(0.0, 1.0 - found)


@F.pandas_udf(DoubleType())
def _chance(hits: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_least(*counts) for counts in zip(hits, drawn, marked, total)])


def rule_p_values(mined: MinedItemsets, min_confidence: float = 0.2) -> DataFrame:
    """The rules with ``p_value``: how likely one item of the antecedent adds nothing.

    For each item, the baskets of the antecedent are compared with as many drawn
    from those that hold its other items. The item that adds least decides. All
    counts are those of mined itemsets, since every part of a frequent set is frequent.
    """
    rules = cut_lineage(association_rules(mined, min_confidence, keep_counts=True), "rules")
    sets = mined.itemsets.select(F.col("items").alias("other"), F.col("freq").alias("others"))
    parts = rules.select("antecedent", "consequent", "f_xy", "f_x", "f_y", "n", F.explode("antecedent").alias("item"))
    parts = parts.withColumn("other", F.array_remove("antecedent", F.col("item")))
    parts = parts.withColumn("other_y", F.array_sort(F.array_append("other", F.col("consequent"))))
    # Without other items the draw is from all baskets, of which f_y hold the consequent.
    met = parts.join(sets, "other", "left").join(sets.select(F.col("other").alias("other_y"), F.col("others").alias("with_y")), "other_y", "left")
    chance = _chance("f_xy", "f_x", F.coalesce("with_y", "f_y"), F.coalesce("others", "n"))
    worst = met.withColumn("p", chance).groupBy("antecedent", "consequent").agg(F.max("p").alias("p"))
    return rules.join(worst, ["antecedent", "consequent"]).select(*RULE_COLUMNS, F.when(F.col("p") < SMALLEST, 0.0).otherwise(F.col("p")).alias("p_value"))


def significant_rules(mined: MinedItemsets, min_confidence: float = 0.2, false_share: float = 0.05) -> DataFrame:
    """Rules of which at most ``false_share`` are expected to be chance finds (Benjamini-Hochberg)."""
    tested = cut_lineage(rule_p_values(mined, min_confidence), "tested")
    ranked = global_rank(tested.select("p_value"), [F.col("p_value")], kind="long")
    bound = ranked.filter(F.col("p_value") <= F.lit(false_share) * F.col("rank") / F.lit(max(tested.count(), 1))).agg(F.max("p_value")).first()[0]
    return tested.filter(F.col("p_value") <= F.lit(bound).cast("double"))
