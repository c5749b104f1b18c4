"""Ranking helpers that keep a total order without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.sources.tables import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


# Bytes of input per range partition when ranking.
_BYTES_PER_PARTITION = 64 * 1024 * 1024


def _partition_count(df: DataFrame) -> int:
    """Range partitions for a ranking: by the optimizer's size estimate, capped by the shuffle setting.

    Ranking a few hundred rules then uses one task instead of thousands of
    empty ones, while a large input still spreads over the whole cluster.
    """
    shuffle = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return shuffle
    return max(1, min(shuffle, -(-size // _BYTES_PER_PARTITION)))


def global_rank(
    df: DataFrame, order: Sequence[Column], name: str = "rank", num_partitions: int | None = None, kind: str = "int"
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, computed in parallel.

    Rows are range-partitioned on the order, sorted within each partition and
    given an id whose high bits are the partition and low bits the position
    inside it. A per-partition count gives each partition its offset. The rows
    with their ids are saved first: range bounds come from a sample, so rows
    and offsets must stem from one and the same evaluation. ``order`` must be
    total for ranks to be unique. ``num_partitions`` overrides the size-based
    partition count, and ``kind`` is the type of the rank; counting is in bigint.
    """
    ranged = cut_lineage(
        df.repartitionByRange(num_partitions or _partition_count(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("__row_id", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__row_id", _LOCAL_BITS)),
        "rank",
    )
    offsets = (
        ranged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    )
    cols = [c for c in df.columns if c != name]
    position = F.col("__offset") + F.col("__row_id").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1)
    return ranged.join(F.broadcast(offsets), "__part").select(position.cast(kind).alias(name), *cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with ``name`` = 1..k.

    The limit runs first as a distributed top-k; the window then numbers at
    most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    cols = [c for c in df.columns if c != name]
    return limited.select(F.row_number().over(Window.orderBy(*order)).alias(name), *cols)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    cols = [c for c in df.columns if c != name]
    return (
        df.withColumn(name, F.row_number().over(w))
        .filter(F.col(name) <= k)
        .select(*group, name, *[c for c in cols if c not in group])
    )


def rank_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n within each group; groups are spread over partitions."""
    w = Window.partitionBy(*group).orderBy(*order)
    cols = [c for c in df.columns if c not in group and c != name]
    return df.select(*group, F.row_number().over(w).alias(name), *cols)


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into a single row without a cross join.

    Each frame contributes its own columns; the frames are stacked with a union
    and folded with ``max``, which skips the nulls the union fills in.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])
