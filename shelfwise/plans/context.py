"""Prepared lookups shared by the jobs of one run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.lookups import month_calendar, store_roles, within_rows
from shelfwise.sources.tables import Tables


class Star:
    """A folder of star-schema tables plus lookups prepared once per run.

    The calendar and the store list are checked to be small before they are
    broadcast; the product and supplier dimensions grow with the business
    and are joined the way Spark's statistics and adaptive execution decide.
    """

    def __init__(self, tables: Tables):
        self.tables = tables
        self._small: dict[str, bool] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def spark(self):
        return self.tables.spark

    def _bounded(self, df: DataFrame, source: str) -> DataFrame:
        """Broadcast-hint ``df`` when it is within the row bound, counted once per run."""
        if source not in self._small:
            self._small[source] = within_rows(df)
        return F.broadcast(df) if self._small[source] else df

    @cached_property
    def calendar(self) -> DataFrame:
        return self._bounded(month_calendar(self.tables["dim_date"]), "dim_date")

    @cached_property
    def roles(self) -> DataFrame:
        return self._bounded(store_roles(self.tables["dim_store"]), "dim_store")

    @cached_property
    def store_attributes(self) -> DataFrame:
        attrs = self.tables["dim_store"].select("Store_ID", "Store_Type", "Country", "Region")
        return self._bounded(attrs, "dim_store")

    def with_tables(self, **replacements: DataFrame) -> "Star":
        return Star(self.tables.with_tables(**replacements))
