"""Keyed lookup tables for enriching a batch of orders without scanning the source tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from orderloom.session import run_concurrently
from orderloom.sources.files import join_path
from orderloom.sources.keyed_table import stored_lookup
from orderloom.warehouse.facts import join_facts, build_order_rollups


class FactLookups:
    """Lookup tables for customers and per-order rollups.

    ``rollup_kwargs`` are forwarded to ``build_order_rollups``. Each table is written under
    ``base_dir`` once and rebuilt only when its source files change. If ``columns`` is given, only
    those fact columns and the join keys are stored. Each column selection needs its own directory.
    """

    def __init__(
        self,
        base_dir: str,
        customers: DataFrame,
        columns: Collection[str] | None = None,
        **rollup_kwargs
    ):
        def prune_columns(df: DataFrame, key: str) -> DataFrame:
            if columns is None:
                return df
            return df.select(
                [name for name in df.columns if name == key or name in columns]
            )

        self._spark = customers.sparkSession
        sources = [(customers, "customers", "customer_id")]
        sources += [
            (df, name, "order_id")
            for name, df in build_order_rollups(**rollup_kwargs).items()
        ]
        jobs = [
            partial(
                stored_lookup, prune_columns(df, key), join_path(base_dir, name), key
            )
            for df, name, key in sources
        ]
        self._tables = run_concurrently(self._spark, jobs)

    def all_facts(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        """Build fact rows using full scans, for inputs too large to benefit from key lookups."""
        customers, *rollups = (table.read() for table in self._tables)
        return join_facts(orders, customers, rollups, reviews)

    def facts(self, orders: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
        """Build fact rows for a batch. Materialize ``orders`` first, as it is read repeatedly."""
        jobs = [partial(table.lookup, orders) for table in self._tables]
        customers, *rollups = run_concurrently(self._spark, jobs)
        # Rebalance: AQE won't split a skewed customer if the join reuses the lookup's partitioning.
        return join_facts(orders, customers.hint("rebalance"), rollups, reviews)
