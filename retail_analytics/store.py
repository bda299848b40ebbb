"""The shop's stored tables as one value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "categories", "products", "product_categories", "users",
    "store_orders", "order_lines", "escrows",
)


class Store:
    """A consistent snapshot of the seven stored tables.

    Operators take a ``Store`` instead of seven arguments and return new
    DataFrames; ``with_tables`` builds the next snapshot after a load.  A
    store made by ``load_store`` opens a table only when an operator first
    uses it, so a query plans (and lists files for) just the tables it reads.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown store tables: {sorted(unknown)}")
        if loader is None and set(tables) != set(TABLE_NAMES):
            raise TypeError("a store without a loader needs every table")
        self._loader = loader
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Store":
        return Store(self._loader, **{**self._tables, **tables})


def load_store(spark: SparkSession, source: str) -> Store:
    """Open the stored tables of a folder of ``<table>.parquet`` files."""
    from retail_analytics.sources.tables import read_store_table

    return Store(lambda name: read_store_table(spark, source, name))
