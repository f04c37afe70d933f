"""Cleaned tables as lazy views of the raw exports, for jobs that need no materialized warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.raw import RawTables
from orderloom.warehouse import cleaning
from orderloom.warehouse.facts import build_facts, get_required_inputs
from orderloom.warehouse.rollups import DISTINCT_COUNTS

# Fact columns that no report or model uses, and whose computation Spark cannot prune automatically.
UNREPORTED_COLUMNS = {"has_comment", *DISTINCT_COUNTS}


@dataclass(frozen=True)
class CleanTables:
    """Loads raw tables on demand, so a job requires only the inputs it reads."""

    raw: RawTables

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "CleanTables":
        return cls(RawTables(spark, data_dir))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw.table("market_orders"))

    @property
    def customers(self) -> DataFrame:
        return self.raw.table("market_customers")

    @property
    def items(self) -> DataFrame:
        return self.raw.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.raw.table("order_payments")

    @property
    def sellers(self) -> DataFrame:
        return self.raw.table("sellers")

    @property
    def reviews(self) -> DataFrame:
        """The score of each order's latest review. The comments are not read."""
        return self._latest_reviews(cleaning.COMMENT, "has_comment")

    @property
    def products(self) -> DataFrame:
        """Products with their English category. Missing measures are not imputed."""
        return cleaning.translate_categories(
            self.raw.table("products"), self.raw.table("category_translation")
        )

    def inputs(self, *table_names: str) -> dict[str, DataFrame]:
        """Return the named tables as keyword arguments for building the fact table."""
        return {name: getattr(self, name) for name in table_names}

    def facts(self, *table_names: str) -> DataFrame:
        """Return the orders enriched from the named tables, for reports and models."""
        return build_facts(
            self.orders, **self.inputs(*table_names), count_distinct=False
        )

    def fact_table(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the full fact table, or its key and ``columns`` built from the required tables."""
        if columns is not None and UNREPORTED_COLUMNS.isdisjoint(columns):
            facts = self.facts(*get_required_inputs(columns))
        else:
            inputs = self.inputs("customers", "items", "payments", "products")
            reviews = self._latest_reviews(cleaning.COMMENT)
            facts = build_facts(self.orders, reviews=reviews, **inputs)
        return facts if columns is None else facts.select("order_id", *columns)

    def _latest_reviews(self, *excluded_columns: str) -> DataFrame:
        return cleaning.clean_reviews(self.raw.table("order_reviews"), excluded_columns)


def read_facts(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Return the orders enriched from any of customers, items, payments, reviews and products."""
    return CleanTables.at(spark, data_dir).facts(*table_names)
