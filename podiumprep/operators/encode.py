"""One-hot encoding into plain 0/1 columns."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from podiumprep.functions.columns import named


def discover_categories(
    df: DataFrame, column: str, max_categories: int | None = None
) -> list:
    """Collect a column's sorted distinct non-null values to the driver, to build a schema from.

    Set ``max_categories`` to guard against encoding the wrong column: exceeding it raises an error.
    """
    distinct_df = df.select(named(column)).dropna().distinct()
    rows = (
        distinct_df.collect()
        if max_categories is None
        else distinct_df.take(max_categories + 1)
    )
    if max_categories is not None and len(rows) > max_categories:
        raise ValueError(f"{column} has more than {max_categories} categories")
    return sorted(row[0] for row in rows)


def build_indicator_names(
    column: str, categories: Iterable, existing_names: Iterable[str] = ()
) -> dict:
    """Map each category to a column name such as ``sport_ice_hockey``.

    Spark column names are case-insensitive, so names that would collide get a numeric suffix.
    """
    used_names = {name.lower() for name in existing_names}
    names = {}
    for category in categories:
        name = base_name = re.sub(r"\W+", "_", f"{column}_{category}".casefold())
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names[category] = name
    return names


def one_hot_encode(
    df: DataFrame, column: str, categories: Iterable | None = None
) -> DataFrame:
    """Replace a column with one indicator column per category, appended in category order.

    Nulls and unlisted values encode as all zeros. By default, ``categories`` come from the data.
    """
    if categories is None:
        categories = discover_categories(df, column)
    source_col = named(column)
    indicators = [
        source_col.eqNullSafe(category).cast("int").alias(name)
        for category, name in build_indicator_names(
            column, categories, df.columns
        ).items()
    ]
    return df.select("*", *indicators).drop(column)
