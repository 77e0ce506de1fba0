"""The four marketplace tables and how to load them.

Every business column is text, exactly as exported; ``order_lines.line_id`` is a 64-bit
integer and ``order_lines.synced_at`` the landing timestamp. Columns are selected by
name, so extra columns in a table are ignored and a missing one fails the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEXT = T.StringType()

MANAGER_COLUMNS = ("am_id", "manager")
SHOP_COLUMNS = (
    "shop_id",
    "slug",
    "shop_type",
    "pro_type",
    "commission_rate",
    "display_name",
    "seller_id",
    "am_id",
)
PRODUCT_COLUMNS = (
    "product_id",
    "sku",
    "created_at",
    "status",
    "created_by",
    "shop_id",
    "shop_name",
    "price",
)
ORDER_LINE_COLUMNS = (
    "line_id",
    "order_number",
    "ordered_at",
    "order_status",
    "line_status",
    "sku",
    "seller_id",
    "gmv",
    "synced_at",
)

SCHEMAS = {
    "managers": T.StructType([T.StructField(c, _TEXT) for c in MANAGER_COLUMNS]),
    "shops": T.StructType([T.StructField(c, _TEXT) for c in SHOP_COLUMNS]),
    "products": T.StructType([T.StructField(c, _TEXT) for c in PRODUCT_COLUMNS]),
    "order_lines": T.StructType(
        [T.StructField("line_id", T.LongType())]
        + [T.StructField(c, _TEXT) for c in ORDER_LINE_COLUMNS[1:-1]]
        + [T.StructField("synced_at", T.TimestampType())]
    ),
}

TABLE_COLUMNS = {
    "managers": MANAGER_COLUMNS,
    "shops": SHOP_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "order_lines": ORDER_LINE_COLUMNS,
}


class MissingTableColumnsError(ValueError):
    """A stored table lacks columns the reports require."""


# Partition column of order lines stored by order month (see ``land_order_lines_by_month``).
ORDER_MONTH_COLUMN = "order_month"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``, canonical columns only.

    Order lines stored by order month keep their ``order_month`` partition column, which
    month-scoped reports filter on so that Spark reads only the months they need.
    """
    frame = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    missing = [c for c in TABLE_COLUMNS[name] if c not in frame.columns]
    if missing:
        raise MissingTableColumnsError(f"{name}: missing required columns {missing}")
    extra = [ORDER_MONTH_COLUMN] if name == "order_lines" and ORDER_MONTH_COLUMN in frame.columns else []
    return frame.select(*TABLE_COLUMNS[name], *extra)


@dataclass(frozen=True)
class Marketplace:
    """The report's inputs. DataFrames are lazy, so unused tables are never scanned."""

    managers: DataFrame
    shops: DataFrame
    products: DataFrame
    order_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Marketplace":
        return cls(**{name: read_table(spark, tables_dir, name) for name in TABLE_COLUMNS})
