"""Cleaning of raw till line items.

Four validity checks run in a fixed order: transaction id, product name,
quantity, price. A row is valid when it passes all four; validity is decided
before deduplication, so a valid row survives an invalid twin. Among valid
rows one survivor is kept per (transaction_id, product_id): the earliest
arrival, then the smallest name, quantity, price, category and customer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.functions.errors import DatasetError
from cobuy.functions.exprs import not_blank
from cobuy.functions.schemas import LINE_ITEM_COLUMNS, REQUIRED_LINE_COLUMNS

# Reasons given to quarantined rows, in the order the checks run.
QUARANTINE_REASONS = ["missing_transaction_id", "missing_product_name", "bad_quantity", "bad_price"]

# Columns compared, in order, to choose the surviving row of a duplicate group.
SURVIVOR_ORDER = ["received_at", "product_name", "quantity", "price", "category", "customer_id", "timestamp"]


def transaction_id_ok(tid: str = "transaction_id") -> Column:
    return not_blank(tid)


def product_name_ok(name: str = "product_name") -> Column:
    return not_blank(name)


def quantity_ok(qty: str = "quantity") -> Column:
    return F.col(qty).isNotNull() & (F.col(qty) > 0)


def price_ok(price: str = "price") -> Column:
    c = F.col(price)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def line_is_valid() -> Column:
    return transaction_id_ok() & product_name_ok() & quantity_ok() & price_ok()


def valid_transaction_id(lines: DataFrame) -> DataFrame:
    """Rows whose transaction id is present and not blank; ids are not trimmed."""
    return lines.filter(transaction_id_ok())


def valid_product_name(lines: DataFrame) -> DataFrame:
    """Rows whose product name is present and not blank; names stay as stored."""
    return lines.filter(product_name_ok())


def valid_quantity(lines: DataFrame) -> DataFrame:
    """Rows with a quantity above zero."""
    return lines.filter(quantity_ok())


def valid_price(lines: DataFrame) -> DataFrame:
    """Rows with a real price above zero (null and NaN fail)."""
    return lines.filter(price_ok())


def valid_lines(lines: DataFrame) -> DataFrame:
    """Rows passing all four checks, as one pushed-down conjunction."""
    return lines.filter(line_is_valid())


def check_columns(lines: DataFrame, required: list[str] = REQUIRED_LINE_COLUMNS) -> None:
    missing = [c for c in required if c not in lines.columns]
    if missing:
        raise DatasetError(f"line items lack required column(s): {', '.join(missing)}")


def _line_fields(lines: DataFrame) -> list[str]:
    present = [c for c in LINE_ITEM_COLUMNS if c in lines.columns]
    order = [c for c in SURVIVOR_ORDER if c in present]
    rest = [c for c in present if c not in ("transaction_id", "product_id") and c not in order]
    return ["product_id", *order, *rest]


def lines_by_transaction(lines: DataFrame) -> DataFrame:
    """(transaction_id, lines): each transaction's valid rows as one sorted array.

    Rows are hash-partitioned on ``transaction_id`` once and collected per
    transaction (a till transaction holds a few dozen lines at most, and
    blank ids were rejected, so no group is large). Sorting the array by
    product id, then the survivor order, puts each product's survivor first.
    """
    fields = _line_fields(lines)
    return (
        valid_lines(lines)
        .select("transaction_id", *fields)
        .repartition("transaction_id")
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in fields]))).alias("lines"))
    )


def survivors_of(lines_col: str = "lines") -> Column:
    """The first element of each product id's run in a sorted line array."""
    arr = F.col(lines_col)
    return F.filter(arr, lambda x, i: (i == 0) | (F.element_at(arr, i)["product_id"] != x["product_id"]))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Clean line items: valid rows only, one survivor per transaction and product id.

    One shuffle on ``transaction_id``; survivors are chosen inside each
    transaction's small sorted array, so no global sort of the lines runs.
    The same layout serves later per-transaction work (baskets).
    """
    present = [c for c in LINE_ITEM_COLUMNS if c in lines.columns]
    grouped = lines_by_transaction(lines)
    return grouped.select("transaction_id", F.explode(survivors_of()).alias("s")).select(
        *[F.col("transaction_id") if c == "transaction_id" else F.col(f"s.{c}").alias(c) for c in present]
    )


def cleaning_funnel(lines: DataFrame) -> DataFrame:
    """One row of cumulative survivor counts per check, plus duplicates removed.

    A first aggregate per (transaction_id, product_id) folds rows into five
    counts and a "has a valid row" flag with map-side partial aggregation; the
    second, global aggregate only sums those. No distinct count is needed.
    """
    c1 = transaction_id_ok()
    c2 = c1 & product_name_ok()
    c3 = c2 & quantity_ok()
    c4 = c3 & price_ok()
    per_key = lines.groupBy("transaction_id", "product_id").agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(c1).alias("n1"),
        F.count_if(c2).alias("n2"),
        F.count_if(c3).alias("n3"),
        F.count_if(c4).alias("n4"),
    )
    return per_key.agg(
        F.sum("n0").cast("long").alias("raw_row_count"),
        F.sum("n1").cast("long").alias("after_transaction_id_validation"),
        F.sum("n2").cast("long").alias("after_product_name_validation"),
        F.sum("n3").cast("long").alias("after_quantity_validation"),
        F.sum("n4").cast("long").alias("after_price_validation"),
        F.count_if(F.col("n4") > 0).cast("long").alias("clean_row_count"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in (
            "raw_row_count",
            "after_transaction_id_validation",
            "after_product_name_validation",
            "after_quantity_validation",
            "after_price_validation",
        )],
        (F.coalesce(F.col("after_price_validation"), F.lit(0)) - F.col("clean_row_count"))
        .cast("long")
        .alias("duplicates_removed"),
        F.col("clean_row_count"),
    )


def quarantine_reason() -> Column:
    """The first failed check of a row, or null when the row is valid."""
    return (
        F.when(~transaction_id_ok(), F.lit(QUARANTINE_REASONS[0]))
        .when(~product_name_ok(), F.lit(QUARANTINE_REASONS[1]))
        .when(~quantity_ok(), F.lit(QUARANTINE_REASONS[2]))
        .when(~price_ok(), F.lit(QUARANTINE_REASONS[3]))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every invalid row, unchanged, with the first check it fails."""
    return lines.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with reason) from one tagged projection."""
    tagged = lines.withColumn("reason", quarantine_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def check_line_items(lines: DataFrame) -> DataFrame:
    """Return ``lines`` unchanged, or raise ``DatasetError`` naming the cause.

    Raises when a required column is missing, when the input has no rows, or
    when no row survives the four checks. One aggregate answers both count
    questions.
    """
    check_columns(lines)
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(line_is_valid()).alias("valid")).first()
    if row is None or row["n"] == 0:
        raise DatasetError("line items are empty: no data rows")
    if row["valid"] == 0:
        raise DatasetError("no valid line item remains after cleaning")
    return lines
