"""Row-level expressions for validation, key encoding and struct flattening."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline_outer,
    lit,
    unhex,
    when,
)

from weirflow.schemas import Dataset


def is_valid(dataset: Dataset) -> Column:
    """Check whether all required columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in dataset.required))


def missing_columns(dataset: Dataset) -> Column:
    """Return the comma-separated names of required columns that are null, in schema order."""
    return concat_ws(
        ",", *(when(col(name).isNull(), name) for name in dataset.required)
    )


def pack_hash(hash_column: str) -> Column:
    """Losslessly encode a hex hash as 32 bytes, halving its size.

    Any other string is prefixed with 33 zero bytes so it cannot collide with a packed hash.
    """
    text = col(hash_column)
    fallback = concat(lit(bytes(33)), text.cast("binary"))
    return when(text.rlike(r"^0x[0-9a-f]{64}\z"), unhex(text.substr(3, 64))).otherwise(
        fallback
    )


def flatten(struct_col: Column) -> Column:
    """Expand a struct into top-level columns, evaluating it exactly once per row.

    With a plain ``struct_col.*``, Catalyst pushes downstream filters below the projection and
    re-parses the input for every column they reference. A generator blocks this pushdown.
    """
    return inline_outer(array(struct_col))
