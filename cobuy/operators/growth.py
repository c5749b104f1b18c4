"""Growing item sets one item at a time, where FP-growth's pruning does not hold.

Every basket keeps a remainder for each set it may still extend: the items that
follow the set's last one in a fixed order. A level appends each item of each
remainder, measures the new sets with one aggregation (combined before the
shuffle), and keeps the remainders of promising sets alone. No basket's subsets
are listed beyond those, and no group is ever collected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.sources.tables import cut_lineage

#: Promising sets of a level, up to which every task gets them all and no remainder has to move.
SENT_WHOLE = 100_000


def grow_sets(
    remainders: DataFrame,
    extend: Callable[[DataFrame], DataFrame],
    measures: list[Column],
    promising: Column,
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """``items`` and ``measures`` of every set that is ``promising`` and grows from promising sets.

    ``remainders`` has ``items``, the set so far, and ``tail``, what may follow.
    ``extend`` gives one row for each way to append an item, with the new
    ``items`` and ``tail``; ``merge`` may combine rows that go on alike.
    ``promising`` must hold for every set whose extensions matter.
    """
    levels = []
    while True:
        grown = extend(remainders)
        sets = cut_lineage(grown.groupBy("items").agg(*measures).filter(promising), "sets")
        levels.append(sets)
        found = sets.count()
        if not found:
            return reduce(DataFrame.unionByName, levels)
        kept = sets.select("items")
        going_on = grown.filter(F.size("tail") > 0).join(F.broadcast(kept) if found <= SENT_WHOLE else kept, "items", "left_semi")
        remainders = cut_lineage(merge(going_on), "remainders")
