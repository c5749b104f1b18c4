"""Reading raw line items from CSV exports or Parquet, by column name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.errors import DatasetError
from cobuy.functions.schemas import LINE_ITEM_SCHEMA, REQUIRED_LINE_COLUMNS

# CSV dialect used for reading and writing: header line, RFC 4180 quoting.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def typed_lines(df: DataFrame, required: list[str] = REQUIRED_LINE_COLUMNS) -> DataFrame:
    """Select the line-item columns by name and convert them to declared types.

    Text columns keep their exact value; numbers and timestamps that do not
    parse become null. Extra columns are ignored; a missing required column
    raises ``DatasetError``. ``received_at`` is optional.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise DatasetError(f"line items lack required column(s): {', '.join(missing)}")
    out = []
    for f in LINE_ITEM_SCHEMA.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            out.append((src if df.schema[f.name].dataType == f.dataType else src.try_cast(f.dataType)).alias(f.name))
    return df.select(*out)


def read_line_items(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export of line items into typed columns.

    Every field is read as text (no schema inference, so ids keep leading
    zeros and no extra pass runs over the file), then cast by name. Empty
    fields read as null.
    """
    try:
        raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    except AnalysisException as exc:
        raise DatasetError(f"cannot read line items at {path}: {exc.getMessage() if hasattr(exc, 'getMessage') else exc}") from exc
    if not raw.columns:
        raise DatasetError(f"line items at {path} are empty: no header")
    return typed_lines(raw)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read line items from Parquet, or from CSV when the path ends in .csv."""
    if path.endswith(".csv"):
        return read_line_items(spark, path)
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as exc:
        raise DatasetError(f"cannot read line items at {path}: {exc}") from exc
    return typed_lines(raw)


def write_line_items_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write line items as headed CSV, timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    cols = columns or [c for c in df.columns]
    out = df.select(
        *[
            F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c) if c in ("timestamp", "received_at") else F.col(c)
            for c in cols
        ]
    )
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
