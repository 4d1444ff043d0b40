"""Loading the star schema.

Each table is one Parquet dataset named after the table inside a folder.
Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DIMENSIONS = ("dim_date", "dim_product", "dim_store", "dim_supplier", "dim_channel", "dim_currency")
FACTS = ("fact_sales", "fact_returns", "fact_inventory_snapshot", "fact_purchase_orders",
         "fact_supplier_invoices", "fact_logistics_events")
STAR_TABLES = DIMENSIONS + FACTS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table of the star schema from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Name -> DataFrame view of a folder of tables, read on first use."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._overridden = set(overrides or {})
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def is_overridden(self, name: str) -> bool:
        return name in self._overridden

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def with_tables(self, **replacements: DataFrame) -> "Tables":
        """A copy where some tables are replaced (for stand-in inputs)."""
        merged = {n: self._cache[n] for n in self._overridden}
        merged.update(replacements)
        return Tables(self.spark, self.folder, merged)

    def load(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
