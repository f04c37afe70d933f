"""Incremental maintenance of the order and fact tables from batches of order updates and reviews.

Conflicts are resolved by row version, never by arrival order. Batches are therefore idempotent and
can be applied in any order, and a partially applied batch can safely be retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from orderloom.operators.picks import last_per_key
from orderloom.session import run_concurrently
from orderloom.sources.keyed_table import KeyedTable, create_table_like
from orderloom.sources.outputs import Outputs
from orderloom.sources.schemas import ORDER_COLUMNS
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.warehouse.cleaning import (
    COMMENT,
    clean_orders,
    clean_reviews,
    review_recency_keys,
)
from orderloom.warehouse.lookups import FactLookups

# Sort keys that order updates from oldest to latest. Rows from the initial snapshot have neither.
UPDATE_RECENCY_KEYS = ("updated_at", "update_id")


def split_into_batches(df: DataFrame, key: str, n_batches: int) -> list[DataFrame]:
    """Hash-partition all rows by ``key`` into ``n_batches`` batches of similar size."""
    batch_id_expr = pmod(xxhash64(key), lit(n_batches))
    return [df.filter(batch_id_expr == batch_id) for batch_id in range(n_batches)]


def _get_or_create_table(
    outputs: Outputs, name: str, initial_df: DataFrame
) -> KeyedTable:
    table = create_table_like(initial_df, outputs.path(name), "order_id")
    if not table.exists():
        table.replace(initial_df, bulk=True)
    return table


def _upsert_latest(
    table: KeyedTable, updates: DataFrame, recency_keys: Sequence[Column | str]
) -> None:
    candidates = table.lookup(updates).unionByName(updates)
    table.upsert(last_per_key(candidates, table.key, recency_keys))


class CurrentOrders:
    """The latest stored version of each raw order. ``snapshot`` initializes a new table."""

    def __init__(self, outputs: Outputs, snapshot: DataFrame):
        unversioned = snapshot.select(
            *ORDER_COLUMNS,
            lit(None).cast("timestamp_ntz").alias("updated_at"),
            lit(None).cast("long").alias("update_id"),
            lit(True).alias("was_exported"),
        )
        self.table = _get_or_create_table(outputs, "current/orders", unversioned)

    def merge(self, updates: DataFrame) -> None:
        """Upsert each order's latest update if the order is new or its stored version is older."""
        existing = self.table.lookup(
            updates, "was_exported", *UPDATE_RECENCY_KEYS
        ).select(
            "order_id",
            "was_exported",
            struct(*UPDATE_RECENCY_KEYS).alias("stored_version"),
        )
        is_newer = struct(*UPDATE_RECENCY_KEYS) > col("stored_version")
        self.table.upsert(
            last_per_key(updates, ["order_id"], UPDATE_RECENCY_KEYS)
            .join(existing, "order_id", "left")
            .filter(col("stored_version").isNull() | is_newer)
            .fillna({"was_exported": False})
        )

    def read(self) -> DataFrame:
        """Return orders with their latest update ID and change type (inserted, updated or kept)."""
        change_type = (
            when(~col("was_exported"), "inserted")
            .when(col("update_id").isNotNull(), "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *ORDER_COLUMNS,
            col("update_id").alias("last_update_id"),
            change_type.alias("change"),
        )


class CurrentFacts:
    """An incrementally maintained fact table. Each batch rebuilds only the affected orders.

    ``orders`` and ``reviews`` are the raw rows for the initial load. ``static_tables`` holds the
    cleaned customers, items, payments and products. The latest reviews are stored separately, so a
    review that arrives before its order can be joined once the order arrives.
    """

    def __init__(
        self,
        outputs: Outputs,
        orders: DataFrame,
        reviews: DataFrame,
        **static_tables: DataFrame
    ):
        latest_reviews = clean_reviews(reviews, without=[COMMENT])
        self._orders, self._reviews, self._lookups = run_concurrently(
            outputs.spark,
            [
                lambda: CurrentOrders(outputs, orders),
                lambda: _get_or_create_table(
                    outputs, "current/reviews", latest_reviews
                ),
                lambda: FactLookups(outputs.path("current/lookups"), **static_tables),
            ],
        )
        stored_orders = clean_orders(self._orders.table.read().select(*ORDER_COLUMNS))
        facts = self._lookups.all_facts(stored_orders, self._reviews.read())
        self.table = _get_or_create_table(outputs, "current/fact_orders", facts)

    def apply(self, updates: DataFrame, reviews: DataFrame) -> None:
        """Apply one batch of order updates and raw reviews; either may be empty."""
        latest_reviews = clean_reviews(reviews, without=[COMMENT])
        run_concurrently(
            self.table.spark,
            [
                lambda: self._orders.merge(updates),
                lambda: _upsert_latest(
                    self._reviews, latest_reviews, review_recency_keys()
                ),
            ],
        )
        affected_order_ids = updates.select("order_id").union(
            reviews.select("order_id")
        )
        self._rebuild(
            self._orders.table.lookup(affected_order_ids).select(*ORDER_COLUMNS)
        )

    def _rebuild(self, affected_orders: DataFrame) -> None:
        """Recompute and upsert the fact rows for the affected orders.

        The orders are materialized first so that Spark has an accurate size estimate.
        """
        with scratch_scope(self.table.spark):
            orders = materialize(clean_orders(affected_orders))
            self.table.upsert(self._lookups.facts(orders, self._reviews.lookup(orders)))

    def read(self) -> DataFrame:
        return self.table.read()
