"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirflow.plans import (
    addresses,
    audits,
    blocks,
    contracts,
    dashboards,
    decoding,
    exports,
    fees,
    live,
    loading,
    maintenance,
    models,
    payments,
    publishing,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
_MODULES = (
    exports,
    publishing,
    decoding,
    loading,
    dashboards,
    maintenance,
    audits,
    fees,
    blocks,
    addresses,
    contracts,
    payments,
    live,
    summaries,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
