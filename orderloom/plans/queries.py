"""Standalone jobs that each run one stage on a directory of raw exports and return its summary.

A job first writes only the upstream outputs that its stage depends on. Results go to
``output_dir``, or to a scratch directory if none is given. To run a stage on existing outputs,
use :func:`orderloom.plans.refresh.refresh`.
"""

from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from orderloom.session import run_concurrently
from orderloom.sources.outputs import Outputs
from orderloom.sources.raw import RawTables
from orderloom.sources.scratch import materialize_in_order, scratch_scope
from orderloom.warehouse.tables import CleanTables
from orderloom.warehouse.views import (
    SALES_BY_MONTH_AND_CATEGORY,
    register_views,
    run_sql,
)


def _run_stage(stage: ModuleType, outputs: Outputs, **options) -> DataFrame:
    with scratch_scope(outputs.spark):
        stage.run(outputs, **options)
    return stage.summary(outputs)
