"""Lines that repeat an earlier line, exactly or but for one edit.

A line goes if an earlier one is equal, or differs by one character put in,
taken out or replaced. Earlier means a smaller ``doc_id``, then a smaller line
number. Blank lines always stay, and lines of fewer than 16 characters go only
if they are equal to an earlier one. The earlier line may be one character shorter.

Two lines one edit apart become equal when the edited character is deleted, so
each line would have to emit all its deletion variants. They also agree
outside any stretch that holds the edit. Lines are therefore narrowed down
first: to those that share a half with another line, then to the stretches
of about the square root of the length outside which another line agrees.
Variants are emitted for those stretches alone, as hashed keys. Every step is
exact; lines that drop out have no partner.

Everything is DataFrame code that runs inside the JVM. Equal lines count once,
so frequent lines cost no more than rare ones. Null texts count as empty, and
an empty text has one blank line. Rows without a ``doc_id`` are left out. Rows
with equal ids are taken as one document whose lines share their numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.frames import id_and_text, saved

SHORTEST = 16
PLACE = ["doc_id", "line_no"]


def lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 1) and ``line``, without blank lines."""
    rows = id_and_text(docs).filter("doc_id IS NOT NULL")
    found = rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return found.select("doc_id", (F.col("at") + 1).alias("line_no"), "line").filter(F.col("line").rlike(r"\S"))


def stretches(line: Column, width: Callable[[Column], Column]) -> Column:
    """What lies outside each stretch of a line, as hashed keys.

    In the class of a size are the lines of that length and those one character
    longer. ``width`` gives the class's width of a stretch. All are cut at the same
    places, counted from the start before the stretch and from the end after it.
    """

    def of(longer: int) -> Column:
        size = F.char_length(line) - longer
        wide = width(size).cast("int")

        def key(i: Column) -> Column:
            start = (i * wide).cast("int")
            after = F.greatest(size - start - wide, F.lit(0))
            outside = F.xxhash64(size, i, F.substr(line, F.lit(1), start), F.right(line, after))
            return F.struct(outside.alias("key"), F.lit(bool(longer)).alias("longer"), start.alias("start"), after.alias("after"))

        return F.transform(F.sequence(F.lit(0), F.floor((size - 1) / wide).cast("int")), key)

    return F.concat(of(0), of(1))


def half_keys(line: Column) -> Column:
    """Hashed keys of each half of a line, for partners of the same length and of one less or more."""
    keys = []
    for longer in (0, 1):
        size = F.char_length(line) - longer
        half = F.shiftright(size + 1, 1)
        keys += [F.xxhash64(size, F.lit(0), F.substr(line, F.lit(1), half)), F.xxhash64(size, F.lit(1), F.substr(line, F.char_length(line) - size + half + 1))]
    return F.array(*keys)


def variants(key: Column, longer: Column, inner: Column) -> Column:
    """Hashed keys under which the stretch meets its partners.

    Role 0: one character deleted at a place, met by lines that differ there alone.
    Role 1: the stretch as it is, met by role 2, longer lines with one character deleted.
    """

    def without(i: Column) -> Column:
        return F.concat(F.substr(inner, F.lit(1), i - 1), F.substr(inner, i + 1))

    places = F.when(F.char_length(inner) > 0, F.sequence(F.lit(1), F.char_length(inner))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.struct(F.xxhash64(key, without(i)).alias("variant"), F.lit(2).alias("role")))
    replaced = F.transform(places, lambda i: F.struct(F.xxhash64(key, i, without(i)).alias("variant"), F.lit(0).alias("role")))
    whole = F.array(F.struct(F.xxhash64(key, inner).alias("variant"), F.lit(1).alias("role")))
    return F.when(longer, F.array_distinct(shorter)).otherwise(F.concat(replaced, whole))


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` more than one line has."""
    keys = saved(rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "keys")
    return rows.join(keys, "key", "left_semi")


def near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of lines with ``near``, the place of the earliest line that is one edit away and comes before."""
    candidates = _shared(distinct.select(*PLACE, F.explode("halves").alias("key"))).select(*PLACE).distinct()
    texts = saved(lines(docs).join(candidates, PLACE), "texts")
    root = stretches(F.col("line"), lambda size: F.ceil(F.sqrt(size)))
    cut = _shared(saved(texts.select(*PLACE, "line", F.explode(root).alias("cut")).select(*PLACE, "line", "cut.*"), "stretches"))
    inner = F.substr("line", F.col("start") + 1, F.char_length("line") - F.col("start") - F.col("after"))
    emitted = saved(
        cut.select(*PLACE, F.explode(variants(F.col("key"), F.col("longer"), inner)).alias("cut")).select(F.struct(*PLACE).alias("place"), "cut.*"), "variants")
    first = saved(emitted.groupBy("variant", "role").agg(F.min("place").alias("near")), "first")
    meets = F.element_at(F.array(F.lit(0), F.lit(2), F.lit(1)), F.col("role") + 1)
    links = emitted.withColumn("role", meets).join(first, ["variant", "role"]).filter("near < place").select("place", "near").distinct()
    # Equal keys of unequal texts are improbable, not impossible.
    own, other = (texts.select(F.struct(*PLACE).alias(name), F.col("line").alias(f"{name}_line")) for name in ("place", "near"))
    verified = links.join(own, "place").join(other, "near").filter((F.char_length("place_line") >= SHORTEST) & (F.levenshtein("place_line", "near_line", 1) >= 0))
    return verified.groupBy("place").agg(F.min("near").alias("near")).select("place.*", "near")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` of each line that goes, and ``near``, the place of the earlier line it repeats."""
    halves = F.when(F.char_length("line") >= SHORTEST - 1, half_keys(F.col("line"))).otherwise(F.array().cast("array<bigint>"))
    digest = [F.xxhash64("line").alias("a"), F.xxhash64(F.lit("line"), "line").alias("b")]
    rows = saved(lines(docs).select(*PLACE, *digest, halves.alias("halves")), "lines")
    distinct = saved(rows.groupBy("a", "b").agg(F.min(F.struct(*PLACE)).alias("first"), F.first("halves").alias("halves")).select("a", "b", "first.*", "halves"), "distinct")
    near = near_lines(docs, distinct)
    # Saved, so that adaptive execution can split the rows of a very frequent line.
    kept = saved(distinct.join(near, PLACE, "left").select("a", "b", F.coalesce("near", F.struct(*PLACE)).alias("near")), "kept")
    return rows.select(*PLACE, "a", "b").join(kept, ["a", "b"]).filter(F.col("near") < F.struct(*PLACE)).select(*PLACE, "near")


def dropped_by_document(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``, the line numbers that go, for every document."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id IS NOT NULL")
    return every.join(gone, "doc_id", "left").select("doc_id", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the repeated lines taken out."""
    rows = id_and_text(docs).join(dropped_by_document(docs).distinct(), "doc_id")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i + 1))
    return rows.select("doc_id", F.array_join(kept, "\n").alias("text"))
