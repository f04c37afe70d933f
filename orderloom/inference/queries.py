"""Statistical test queries that run directly on a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession
from orderloom.warehouse.tables import read_facts

_CATEGORY_FACT_INPUTS = ("items", "reviews", "products")
