"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns a line-item table must carry before it can be cleaned.
REQUIRED_LINE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "timestamp",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "price",
]

LINE_ITEM_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

LINE_ITEM_COLUMNS = [f.name for f in LINE_ITEM_SCHEMA.fields]

ORDER_BASKET_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("placed_at", TimestampNTZType()),
        StructField("items", ArrayType(StringType())),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("base_price", DoubleType()),
    ]
)

SEED_SCHEMA = StructType(
    [
        StructField("trigger_name", StringType()),
        StructField("companion_name", StringType()),
        StructField("probability", DoubleType()),
    ]
)

ITEMSET_SCHEMA = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("items", ArrayType(StringType())),
        StructField("num_items", IntegerType()),
        StructField("freq", LongType()),
        StructField("support", DoubleType()),
    ]
)

RULE_SCHEMA = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("antecedent", ArrayType(StringType())),
        StructField("consequent", StringType()),
        StructField("confidence", DoubleType()),
        StructField("lift", DoubleType()),
        StructField("support", DoubleType()),
    ]
)

INSIGHT_SCHEMA = StructType(
    [
        StructField("insight_type", StringType()),
        StructField("rank", IntegerType()),
        StructField("detail", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
    ]
)

SUMMARY_COLUMNS = [
    ("min_support", DoubleType()),
    ("min_confidence", DoubleType()),
    ("num_transactions", LongType()),
    ("num_unique_products", LongType()),
    ("raw_row_count", LongType()),
    ("clean_row_count", LongType()),
    ("duplicates_removed", LongType()),
    ("num_frequent_itemsets", LongType()),
    ("num_association_rules", LongType()),
    ("avg_support", DoubleType()),
    ("avg_confidence", DoubleType()),
    ("avg_lift", DoubleType()),
    ("max_lift", DoubleType()),
    ("rules_with_lift_above_1", LongType()),
]

SUMMARY_SCHEMA = StructType([StructField(n, t) for n, t in SUMMARY_COLUMNS])

# The nested document: group name and its fields, in the saved field names.
SUMMARY_DOCUMENT_GROUPS = {
    "parameters": [("minSupport", "min_support"), ("minConfidence", "min_confidence")],
    "dataset": [
        ("num_transactions", "num_transactions"),
        ("num_unique_products", "num_unique_products"),
        ("raw_row_count", "raw_row_count"),
        ("clean_row_count", "clean_row_count"),
        ("duplicates_removed", "duplicates_removed"),
    ],
    "results": [
        ("num_frequent_itemsets", "num_frequent_itemsets"),
        ("num_association_rules", "num_association_rules"),
    ],
    "rule_quality": [
        ("avg_support", "avg_support"),
        ("avg_confidence", "avg_confidence"),
        ("avg_lift", "avg_lift"),
        ("max_lift", "max_lift"),
        ("rules_with_lift_above_1", "rules_with_lift_above_1"),
    ],
}

SUMMARY_DOCUMENT_SCHEMA = StructType(
    [StructField("algorithm", StringType())]
    + [
        StructField(
            group,
            StructType([StructField(saved, dict(SUMMARY_COLUMNS)[flat]) for saved, flat in fields]),
        )
        for group, fields in SUMMARY_DOCUMENT_GROUPS.items()
    ]
    + [StructField("evaluation_notes", StringType())]
)

__all__ = [
    "BooleanType",
    "CATALOG_SCHEMA",
    "INSIGHT_SCHEMA",
    "ITEMSET_SCHEMA",
    "LINE_ITEM_COLUMNS",
    "LINE_ITEM_SCHEMA",
    "ORDER_BASKET_SCHEMA",
    "REQUIRED_LINE_COLUMNS",
    "RULE_SCHEMA",
    "SEED_SCHEMA",
    "SUMMARY_COLUMNS",
    "SUMMARY_DOCUMENT_GROUPS",
    "SUMMARY_DOCUMENT_SCHEMA",
    "SUMMARY_SCHEMA",
]
