"""Registry of named queries. Each takes a SparkSession and a directory of raw exports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.customers import queries as customers
from orderloom.inference import queries as inference
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.reports import queries as reports
from orderloom.streaming import queries as streaming
from orderloom.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, warehouse, reports, customers, inference, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def options(name: str) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    _session, _data_dir, *optional_params = inspect.signature(
        QUERIES[name]
    ).parameters.values()
    return {parameter.name: parameter.default for parameter in optional_params}
