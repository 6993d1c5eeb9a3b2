"""Missing value handling. NaN is converted to null because it would propagate into every mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import DoubleType, FloatType

from podiumprep.functions.columns import named


def nan_as_null(column_name: str) -> Column:
    """Return a numeric column as floating-point, with NaN replaced by null."""
    return nanvl(named(column_name), lit(None))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    replacements = {
        field.name: nan_as_null(field.name)
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(replacements) if replacements else df


def is_distinct_from(column: Column, other: object) -> Column:
    """Test null-safe inequality. Unlike ``!=``, it does not drop null rows when used in filters."""
    return ~column.eqNullSafe(other)
