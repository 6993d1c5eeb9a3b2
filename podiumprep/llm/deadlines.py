"""Parallel earliest-deadline-first (EDF) scheduling of blocks that take one slot each.

The result matches a sequential, slot-by-slot scheduler. Blocks are numbered in release order and
partitioned into *periods*. Each period independently determines which earlier blocks are still
pending when it starts.

The *backlog*, the number of pending blocks at a given time, depends only on the release times. Of
the blocks up to a given position, the number still pending is bounded by the minimum backlog since
that position. The pending blocks are the lowest-priority ones that satisfy these bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    overlay,
    repeat,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from podiumprep.llm.execution import stored, using
from podiumprep.operators.ordering import number_rows
from podiumprep.session import checkpoint

_BLOCK_COLUMNS = ("deadline", "stream", "block", "release", "idle")


def schedule_earliest_deadline_first(
    blocks_df: DataFrame, n_streams: int, min_period: int = 256
) -> DataFrame:
    """Assign a ``slot`` to each (``stream``, ``block``, ``release``, ``deadline``) row.

    Each slot goes to the released block with the earliest deadline, with ties broken by lowest
    stream, and stays idle if no block is ready. Releases and deadlines must come from Pfair weights
    that sum to at most one. A period contains ``max(min_period, n_streams)`` blocks; its size does
    not affect the result.
    """
    arrivals_df = _compute_arrivals(blocks_df, max(min_period, n_streams))
    periods_df = _summarize_periods(arrivals_df)
    ready_df = arrivals_df.select("period", *_BLOCK_COLUMNS).unionByName(
        _expand_backlog(arrivals_df, periods_df)
    )
    start_slot = col("opens") + col("idle")
    scheduled_df = _assign_free_slots(
        ready_df.join(periods_df, "period"),
        col("release") - start_slot,
        col("slots"),
        urgent_first=True,
    )
    slot = (start_slot + col("place")).alias("slot")
    return scheduled_df.select("stream", "block", "release", "deadline", slot)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, avoiding floating-point rounding error."""
    return call_function("div", dividend, lit(divisor))


def _compute_arrivals(blocks_df: DataFrame, period_size: int) -> DataFrame:
    """Add each block's ``position``, ``period``, and ``idle`` and ``backlog`` counts at release."""
    numbered_df = number_rows(blocks_df, [col("release"), col("stream")])
    position = col("position")
    numbered_df = numbered_df.withColumns(
        {"position": position - 1, "period": integer_divide(position - 1, period_size)}
    )
    gap = col("release") - position
    prior_periods_window = Window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_gaps_df = numbered_df.groupBy("period").agg(F.max(gap).alias("gap"))
    max_gaps_df = max_gaps_df.select(
        "period", F.max("gap").over(prior_periods_window).alias("gap")
    )
    idle = greatest(
        "gap", F.max(gap).over(Window.partitionBy("period").orderBy("position"))
    )
    arrivals_df = numbered_df.join(max_gaps_df, "period").withColumns(
        {"idle": idle, "backlog": idle - gap}
    )
    return stored(arrivals_df.drop("gap"), "block-arrivals")


def _summarize_periods(arrivals_df: DataFrame) -> DataFrame:
    """Compute each period's start in busy slots (``opens``), length (``slots``) and backlogs."""
    periods_df = arrivals_df.groupBy("period").agg(
        F.min(col("release") - col("idle")).alias("opens"),
        min_by("backlog", "position").alias("first_backlog"),
        F.min("backlog").alias("least_backlog"),
        (F.max("position") + 1).alias("released"),
    )
    period_end = coalesce(lead("opens").over(Window.orderBy("period")), "released")
    return checkpoint(
        periods_df.withColumn("slots", period_end - col("opens")).drop("released")
    )


def _expand_backlog(arrivals_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Return one row per block and later ``period`` that starts with the block still pending."""
    last_period = lit(periods_df.count() - 1)
    # A block is scheduled no later than its successor's release slot, whose releases span at most
    # two periods.
    successors_df = arrivals_df.select(
        "stream", (col("block") - 1).alias("block"), (col("period") + 1).alias("until")
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    later_blocks_window = (
        Window.partitionBy("period")
        .orderBy(desc("position"))
        .rowsBetween(*preceding_rows)
    )
    prior_periods_window = (
        Window.partitionBy("stream", "block")
        .orderBy("period")
        .rowsBetween(*preceding_rows)
    )
    candidates_df = (
        arrivals_df.withColumn("room", F.min("backlog").over(later_blocks_window))
        .filter(col("period") < last_period)
        .join(successors_df, ["stream", "block"], "left")
        .withColumn("until", least("until", last_period))
        .withColumn("period", explode(sequence(col("period") + 1, "until")))
        .join(periods_df, "period")
        .filter(col("deadline") - col("idle") > col("opens"))
        .withColumn(
            "room",
            least(
                "room",
                F.min("least_backlog").over(prior_periods_window),
                "first_backlog",
            ),
        )
    )
    n_slots = col("first_backlog")
    pending_df = _assign_free_slots(
        candidates_df, n_slots - col("room"), n_slots, urgent_first=False
    )
    return pending_df.select("period", *_BLOCK_COLUMNS)


def _assign_free_slots(
    blocks_df: DataFrame, min_slot: Column, n_slots: Column, urgent_first: bool
) -> DataFrame:
    """Greedily assign each block its period's first free slot (``place``) from ``min_slot`` onward.

    Blocks with no free slot are dropped. The accumulator uses strings, which are much faster than
    arrays to copy at each step.
    """

    def assign_slot(acc: Column, block: Column) -> Column:
        def mark_taken(position: Column) -> Column:
            free_mask = when(
                position > 0, overlay(acc.free, lit("0"), position)
            ).otherwise(acc.free)
            taken_positions = concat_ws(",", acc.taken, position.cast("string"))
            return struct(free_mask.alias("free"), taken_positions.alias("taken"))

        return using(F.position(lit("1"), acc.free, block.first + 1), mark_taken)

    block = struct(
        *_BLOCK_COLUMNS, greatest(min_slot, lit(0)).cast("int").alias("first")
    )
    queues_df = blocks_df.groupBy(
        "period", "opens", n_slots.cast("int").alias("places")
    ).agg(sort_array(collect_list(block), asc=urgent_first).alias("queue"))
    free_mask = repeat(lit("1"), col("places"))
    initial_state = struct(
        free_mask.alias("free"), lit(None).cast("string").alias("taken")
    )
    positions = split(aggregate("queue", initial_state, assign_slot).taken, ",").cast(
        "array<int>"
    )
    return (
        queues_df.select(
            "period", "opens", inline(arrays_zip("queue", positions.alias("found")))
        )
        .filter(col("found") > 0)
        .select("period", "opens", "queue.*", (col("found") - 1).alias("place"))
    )
