"""Computing things once, and calling Python on batches of rows."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from podiumprep.session import stored

__all__ = ["batched", "rows_of", "stored", "using"]

# Python objects take several times the memory of Arrow values, so few exist at a time.
_ARROW_BATCH_ROWS = 128


def batched(function: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Turn a function of Python values into one of columns, which travel as Arrow batches."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*values) for values in _values(columns)], arrow_type)

    apply.__name__ = getattr(function, "__name__", type(function).__name__)
    return arrow_udf(apply, data_type)


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even if a lambda in the body refers to it."""
    return transform(array(value), body)[0]


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from _values(batch.columns)


def _values(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    columns = list(columns)
    for start in range(0, len(columns[0]), _ARROW_BATCH_ROWS):
        pieces = (column.slice(start, _ARROW_BATCH_ROWS) for column in columns)
        yield from zip(*(piece.to_pylist() for piece in pieces))
