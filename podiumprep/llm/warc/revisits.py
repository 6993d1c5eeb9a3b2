"""Resolving revisit records, which a crawler writes when a server answers "304 Not Modified"."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from podiumprep.llm.execution import stored
from podiumprep.llm.warc.headers import merged, validators_match
from podiumprep.llm.warc.urls import canonicalize_url
from podiumprep.session import checkpoint

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_HEADERS_SCHEMA = "array<struct<name:string,value:string>>"

# Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
_SORT_COLUMNS = ("url", "warc_date", "is_response", "record_id", "row")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit to the latest earlier full response for its canonical URL.

    ``records`` must have the ``parse_records`` schema; extra columns are ignored. A full response
    has status 200 and a payload. A revisit is a revisit record with the not-modified profile, or a
    response or revisit record with status 304.

    Returns one row per revisit with ``record_id``, ``url``, ``warc_date``, the matched response's
    ``original_id`` and ``original_date``, and an ``outcome``:

    - ``resolved``: the validators match. ``payload`` comes from the response, and ``headers`` are
      its headers merged with the revisit's. Both are null for all other outcomes.
    - ``validator_mismatch``: the revisit refers to a different version. There is no fallback to
      older responses.
    - ``no_validator``: the response has a validator but the revisit does not.
    - ``no_earlier_response``: no earlier response exists, or the revisit has no valid URL or date.

    Ties between responses with the same timestamp go to the highest ``record_id``. Revisits are not
    deduplicated. Null headers are treated as empty.
    """
    captures = stored(_select_captures(records), "warc-captures")
    matches = _as_of_join_originals(
        captures.dropna(subset=["url", "warc_date"]).select(*_SORT_COLUMNS)
    )
    originals = captures.filter("is_response").select(
        col("row").alias("original_row"),
        col("record_id").alias("original_id"),
        col("warc_date").alias("original_date"),
        col("headers").alias("stored_headers"),
        "payload",
    )
    is_validator_match = validators_match(col("stored_headers"), col("headers"))
    outcome = (
        when(col("original_date").isNull(), "no_earlier_response")
        .when(col("agree"), "resolved")
        .when(~col("agree"), "validator_mismatch")
        .otherwise("no_validator")
    )
    is_resolved = outcome == "resolved"
    return (
        captures.filter(~col("is_response"))
        .drop("payload")
        .join(matches, "row", "left")
        # Unmatched revisits use their own row ID as the join key, to avoid skew from null keys.
        .withColumn("original_row", coalesce("original_row", "row"))
        .join(originals, "original_row", "left")
        .withColumn("agree", is_validator_match)
        .select(
            "record_id",
            "url",
            "warc_date",
            "original_id",
            "original_date",
            outcome.alias("outcome"),
            when(is_resolved, merged(col("stored_headers"), col("headers"))).alias(
                "headers"
            ),
            when(is_resolved, col("payload")).alias("payload"),
        )
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and revisits, adding a ``row`` ID that is stable once materialized."""
    warc_type = col("warc_type")
    status = col("status")
    is_response = (
        (warc_type == "response") & (status == 200) & col("payload").isNotNull()
    )
    is_profile_revisit = (warc_type == "revisit") & col("profile").contains(
        _NOT_MODIFIED_PROFILE
    )
    is_revisit = is_profile_revisit | (
        warc_type.isin("response", "revisit") & (status == 304)
    )
    # Assign IDs before filtering to block predicate pushdown, which would parse each record twice.
    records_with_id = records.withColumn("row", monotonically_increasing_id())
    return records_with_id.filter(is_response | is_revisit).select(
        "row",
        "record_id",
        canonicalize_url(col("target_uri")).alias("url"),
        "warc_date",
        coalesce(is_response, lit(False)).alias("is_response"),
        coalesce("headers", array().cast(_HEADERS_SCHEMA)).alias("headers"),
        "payload",
    )


def _as_of_join_originals(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``row`` to its response's ``original_row``, if any, with an as-of join.

    Captures are range-partitioned, so a heavily skewed URL can span multiple partitions. A revisit
    matches the last preceding response in its partition, falling back to the last response of all
    earlier partitions if the URL is the same. The fallback table has one row per partition, so it is
    small enough to broadcast.
    """
    partitioned = captures.repartitionByRange(*_SORT_COLUMNS).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    response = when(col("is_response"), struct(*_SORT_COLUMNS))
    preceding_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallback_responses = (
        partitioned.groupBy("slice")
        .agg(F.max(response).alias("last"))
        .select("slice", F.max("last").over(preceding_partitions).alias("carried"))
    )
    return (
        partitioned.withColumn("in_slice", _forward_fill(response.row))
        .filter(~col("is_response"))
        .join(broadcast(fallback_responses), "slice")
        .withColumn(
            "before", when(col("carried.url") == col("url"), col("carried.row"))
        )
        .select("row", coalesce("in_slice", "before").alias("original_row"))
    )


def _forward_fill(value: Column) -> Column:
    window = Window.partitionBy("slice", "url").orderBy(*_SORT_COLUMNS[1:])
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
