"""A manifest of a document table: one digest that stands for every row, with proofs.

Each row has a digest of its columns. The rows of one language form a tree in
order of ``doc_id``: every eight digests in a row are hashed into one, until one
is left. The languages' digests, in order of their names, form a tree in the
same way, whose last digest is the root. A proof lists what a row's digest is
hashed with on its way to the root, so anyone who knows the root can check one
row without the others.

Only every third level is saved. To extract proofs, each saved node's subtree
is built again from the saved level below it, in one small group that is dropped
once its proofs are out. So neither the saved levels nor any group grows with
the proofs.

A null field counts as ``-``. Rows without a ``lang`` form a tree of their own,
which comes first; rows without a ``doc_id`` come first in their tree, and rows
with equal ids follow each other by digest. An empty table has no root and no
proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cobuy.functions.ranking import global_rank
from cobuy.llm.frames import saved

#: Digests that are hashed into one.
RUN = 8
#: Levels from one saved level to the next; a group then has at most 512 nodes.
EVERY = 3
NODE = "tree string, size long, at long, digest string"
PATH = StructType().add("before", ArrayType(StringType())).add("after", ArrayType(StringType())).add("subroot", StringType())


def row_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; ``changed`` replaces columns."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, ["doc_id", "source", "lang", "n_chars", "text"])), 256)


def _height(size: int) -> int:
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def _subtree(nodes: pa.Table, level: int) -> list[list[str]]:
    """The levels above some neighbouring nodes of ``level``, themselves first, up to the next saved level."""
    levels = [nodes["digest"].to_pylist()]
    for _ in range(min(EVERY, _height(nodes["size"][0].as_py()) - level)):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return levels


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The saved levels of the trees in ``nodes``; the last has one node for each tree."""
    levels = [nodes]
    tallest = _height(nodes.agg(F.max("size")).first()[0] or 0)

    def climb(level: int) -> Callable[[pa.Table], pa.Table]:
        def run(group: pa.Table) -> pa.Table:
            group = group.sort_by("at")
            top = _subtree(group, level)[-1]
            first = group.slice(0, 1)
            return pa.table({"tree": first["tree"], "size": first["size"], "at": first["above"], "digest": top})

        return run

    for level in range(0, tallest, EVERY):
        levels.append(saved(_with_above(levels[-1]).groupBy("tree", "above").applyInArrow(climb(level), NODE), "manifest"))
    return levels


def _with_above(nodes: DataFrame) -> DataFrame:
    """``above``: the place of the saved node that a node's digest goes into."""
    return nodes.withColumn("above", F.floor(F.col("at") / RUN**EVERY))


@dataclass(frozen=True)
class Manifest:
    """Saved levels of the languages' trees, leaves first, and of the tree above them."""

    languages: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> DataFrame:
        """One row with the ``digest`` of the whole table; none if it is empty."""
        return self.top[-1].select("digest")


def build(docs: DataFrame, keep: Sequence[str] = ()) -> Manifest:
    """The manifest of ``docs``; its leaves keep ``doc_id`` and the columns in ``keep``."""
    # The mark lets rows without a language come first and keeps them apart from an empty name.
    leaves = docs.select("doc_id", *keep, F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), row_digest().alias("digest"))
    ranked = saved(global_rank(leaves, [F.col("tree"), F.col("doc_id").asc_nulls_first(), F.col("digest")], "place", kind="long"), "leaves")
    trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    placed = ranked.join(trees, "tree").withColumn("at", F.col("place") - F.col("first")).drop("place", "first")
    languages = _grow(saved(placed, "manifest"))
    tops = global_rank(languages[-1].select("tree", "digest"), [F.col("tree")], "place", kind="long")
    count = F.lit(trees.count()).cast("long").alias("size")
    top = _grow(saved(tops.select(F.lit("").alias("tree"), count, (F.col("place") - 1).alias("at"), "digest", F.col("tree").alias("language")), "manifest"))
    return Manifest(languages, top)


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The nodes of the lowest level with their paths; ``paths`` has those of the highest."""

    def extend(level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("at")
            subtree = _subtree(nodes, level)
            # The node that all of them go into is the saved one, and its own path is known.
            own, upper = subtree[:-1], above.select(PATH.names).to_pylist()[0]
            before, after = [], []
            for at in range(len(nodes)):
                left, right = [], []
                for digests in own:
                    start = at - at % RUN
                    left.append("".join(digests[start:at]))
                    right.append("".join(digests[at + 1 : start + RUN]))
                    at //= RUN
                before.append(left + upper["before"])
                after.append(right + upper["after"])
            path = {"before": pa.array(before, pa.list_(pa.string())), "after": pa.array(after, pa.list_(pa.string())), "subroot": pa.array([upper["subroot"]] * len(nodes), pa.string())}
            return pa.table({name: nodes[name] for name in nodes.column_names if name != "above"} | path)

        return run

    for level in range(len(levels) - 2, -1, -1):
        nodes = levels[level]
        over = paths.select("tree", F.col("at").alias("above"), *PATH.names).groupBy("tree", "above")
        paths = _with_above(nodes).groupBy("tree", "above").cogroup(over).applyInArrow(extend(level * EVERY), StructType(nodes.schema.fields + PATH.fields))
    return paths


def proofs(manifest: Manifest) -> DataFrame:
    """Every leaf with its proof.

    Returns the leaf's kept columns, ``leaf``, ``subroot`` (its language's
    digest), ``root``, and ``before`` and ``after``: for each level, the digests
    left and right of the leaf's own in its run, joined. See ``folded``.
    """
    nothing = F.array().cast("array<string>")
    start = manifest.top[-1].select("*", nothing.alias("before"), nothing.alias("after"), F.lit("").alias("subroot"))
    languages = saved(_descend(manifest.top, start).select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), "before", "after"), "subroots")
    tops = manifest.languages[-1].join(languages, "tree")
    root = manifest.root.first()
    return _descend(manifest.languages, tops).withColumnRenamed("digest", "leaf").withColumn("root", F.lit(root and root[0])).drop("tree", "size", "at")


def siblings() -> Column:
    """The digests of a proof, joined from the leaf's level to the root's."""
    return F.array_join(F.transform(F.arrays_zip("before", "after"), lambda x: F.concat(x["before"], x["after"])), "")


def folded(digest: Column) -> Column:
    """The root that follows from a row's ``digest`` and its proof; the manifest's if the row is unchanged."""
    return F.aggregate(F.arrays_zip("before", "after"), digest, lambda own, x: F.sha2(F.concat(x["before"], own, x["after"]), 256))
