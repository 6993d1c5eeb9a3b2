"""Interleave sources at target weights with Pfair scheduling, using only built-in functions.

The shuffled texts of a source form a *stream*, which is split into fixed-size blocks. For weight
``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After
any number of slots ``t``, each stream's block count differs from ``w * t`` by less than one
(Baruah, Cohen, Plaxton and Varvel, 1996).

Each source has its own stream, and each block is a row with its own release and deadline, so the
guarantee holds for any number of sources and any mixture length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from podiumprep.llm.deadlines import integer_divide, schedule_earliest_deadline_first
from podiumprep.llm.documents import (
    DOC_KEY,
    select_with_key,
    dedupe_documents,
    text_bytes,
    temp_column_name,
    join_by_doc_key,
)
from podiumprep.llm.execution import stored
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ordering import running_total
from podiumprep.operators.sizing import Sized, materialize

_PIECE_COLUMNS = (
    "slot",
    "offset",
    "epoch",
    "start",
    "length",
    "weight",
    "release",
    "deadline",
)
_QUOTA_BITS = 62
_BLOCKS_PER_CHUNK = 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for splitting streams into blocks and repeating them.

    A block holds ``block_chars`` characters, including one separator after each document. The
    mixture ends once every stream has completed one epoch. Streams that finish earlier repeat, up
    to ``max_epochs`` epochs in total; after that their share of the slots is left empty.
    """

    block_chars: int = 8192
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.block_chars, self.max_epochs) < 1:
            raise ValueError(f"Sizes must be positive: {self}")


def compute_smoothed_weights(
    docs: DataFrame, exponent: float = 0.7, max_lift: float = 3.0
) -> DataFrame:
    """Compute target weights (``source``, ``weight``) as a power of each source's size.

    The weight per character is capped at ``max_lift`` times that of the largest source. Keeping
    ``max_lift`` below the mixture's ``max_epochs`` prevents tiny sources from being exhausted.
    """
    source_sizes = materialize(
        docs.groupBy("source").agg(F.sum(_char_count_with_separator()).alias("chars"))
    ).frame
    max_chars = source_sizes.agg(F.max("chars")).first()[0] or 1
    weight_cap = col("chars") * (max_lift * max_chars ** (exponent - 1))
    return source_sizes.select(
        "source", least(F.pow("chars", exponent), weight_cap).alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Schedule documents so that each source's share of the characters follows its ``weight``.

    Documents are split into pieces at block boundaries. Returns one row per piece: the document's
    columns with ``text`` sliced to the piece, the block's ``slot``, the piece's ``offset`` in the
    block, the ``epoch``, the piece's ``start`` in the document and its ``length`` including any
    separator, and the block's exact ``weight``, ``release`` and ``deadline``. Slot and offset
    define the training order.

    Weights need not sum to one, and multiple weights for a source are summed. Sources without a
    positive weight are excluded; every document of the other sources appears. A null source is
    treated as its own source, null and empty texts contribute only a separator, and duplicate rows
    are scheduled once. Deadline ties are broken by source name. Raises ``ValueError`` if a weight
    is so small that its slot numbers would overflow 64 bits.
    """
    doc_sizes = select_with_key(
        docs, "source", _char_count_with_separator().alias("chars")
    ).groupBy(*DOC_KEY, "chars")
    doc_sizes = stored(doc_sizes.agg(F.min("source").alias("source")), "mixture-sizes")
    streams = materialize(_build_streams(weights, doc_sizes, config))
    stream_docs = join_lookup(doc_sizes, streams, ["source"], "inner", match_nulls=True)
    shuffle_order = [xxhash64(lit(config.seed), *DOC_KEY), *map(col, DOC_KEY)]
    stream_docs = Sized(
        stream_docs.select("stream", "stream_chars", "blocks", *DOC_KEY, "chars"),
        small=False,
    )
    doc_offsets = running_total(
        stream_docs, ["stream"], shuffle_order, col("chars"), "end"
    )

    pieces = _split_at_block_boundaries(
        doc_offsets, _build_schedule(streams, config), config
    )
    pieces_by_doc = pieces.groupBy(*DOC_KEY).agg(
        collect_list(struct(*_PIECE_COLUMNS)).alias("pieces")
    )
    temp_column = temp_column_name()
    joined = join_by_doc_key(
        docs, pieces_by_doc, lambda matched: {temp_column: matched.pieces}, "inner"
    )
    joined = dedupe_documents(joined).withColumn(temp_column, explode(temp_column))
    piece = col(temp_column)
    text = substring(col("text"), piece.start + 1, piece["length"])
    return joined.withColumns(
        {"text": text, **{field: piece[field] for field in _PIECE_COLUMNS}}
    ).drop(temp_column)


def _char_count_with_separator() -> Column:
    return length(text_bytes().cast("string")).cast("long") + 1


def _build_streams(
    weights: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each weighted source with its ``stream``, its size and an upper bound on ``blocks``.

    The normalized weight is ``quota / total``. Both are integers, scaled by a power of two to more
    bits of precision than a double has, so that the weights sum to exactly one.
    """
    weight = col("weight").cast("double")
    stream_chars = col("stream_chars")
    block_chars = config.block_chars
    sizes_and_weights = doc_sizes.select("source", "chars").unionByName(
        weights.filter((weight > 0) & (weight < float("inf"))).select("source", weight),
        allowMissingColumns=True,
    )
    sources = materialize(
        sizes_and_weights.groupBy("source")
        .agg(F.sum("weight").alias("weight"), F.sum("chars").alias("stream_chars"))
        .dropna(subset=["weight", "stream_chars"])
    ).frame
    _, exponent = math.frexp(sources.agg(F.sum("weight")).first()[0] or 1.0)
    quota = ceil(weight / 2.0**exponent * 2.0**_QUOTA_BITS)
    first_epoch_blocks = integer_divide(stream_chars - 1, block_chars) + 1
    total_quota, blocks_per_quota = sources.agg(
        F.sum(quota), F.max(first_epoch_blocks / quota)
    ).first()
    total_quota = total_quota or 1
    blocks_per_quota = blocks_per_quota or 0.0
    if total_quota * blocks_per_quota >= 2 ** (_QUOTA_BITS - 1):
        raise ValueError(
            "A weight is too small for the slots of its source to be numbered."
        )
    max_blocks = (
        least(
            integer_divide(stream_chars * config.max_epochs - 1, block_chars),
            ceil(quota * blocks_per_quota),
        )
        + 1
    )
    return sources.select(
        "source",
        concat_ws(" ", lit("source"), "source").alias("stream"),
        "stream_chars",
        max_blocks.alias("blocks"),
        quota.alias("quota"),
        lit(total_quota).alias("total"),
    )


def _build_schedule(streams: Sized, config: MixtureConfig) -> DataFrame:
    """Assign blocks to slots, stopping once every stream has completed its first epoch."""
    slots = schedule_earliest_deadline_first(
        _blocks(streams.frame), streams.frame.count()
    )
    slots = join_lookup(stored(slots, "mixture-slots"), streams, ["stream"], "inner")
    is_first_epoch = col("block") * config.block_chars < col("stream_chars")
    last_slot = slots.filter(is_first_epoch).agg(F.max("slot")).first()[0] or 0
    weight = (col("quota") / col("total")).alias("weight")
    schedule = slots.filter(col("slot") <= last_slot).select(
        "stream", "block", "slot", weight, "release", "deadline"
    )
    # Materialize so the filter does not trigger a runtime Bloom filter that every stream passes.
    return stored(schedule, "mixture-schedule")


def _blocks(streams: DataFrame) -> DataFrame:
    """Generate each block with its release and deadline, spreading long streams across tasks."""
    chunk_start = col("first")
    last_block = col("blocks") - 1
    block = col("block")
    quota = col("quota")
    total_quota = col("total").cast("decimal(19,0)")
    chunk_size = lit(_BLOCKS_PER_CHUNK)
    return (
        streams.withColumn("first", explode(sequence(lit(0), last_block, chunk_size)))
        .repartition("stream", "first")
        .withColumn(
            "block",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, last_block))
            ),
        )
        .select(
            "stream",
            "block",
            integer_divide(block * total_quota, quota).alias("release"),
            integer_divide((block + 1) * total_quota + quota - 1, quota).alias(
                "deadline"
            ),
        )
    )


def _split_at_block_boundaries(
    doc_offsets: DataFrame, schedule: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Split documents at block boundaries in every epoch, using their ``end`` stream offsets."""
    block_chars = config.block_chars
    begin = col("begin")
    end = col("begin") + col("chars")
    block = col("block")
    piece_begin = greatest(begin, block * block_chars)
    piece_end = least(end, (block + 1) * block_chars)
    return (
        doc_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .withColumn(
            "begin", col("epoch") * col("stream_chars") + col("end") - col("chars")
        )
        .withColumn(
            "block",
            explode(
                sequence(
                    integer_divide(begin, block_chars),
                    integer_divide(end - 1, block_chars),
                )
            ),
        )
        .filter(block < col("blocks"))
        .join(schedule, ["stream", "block"])
        .select(
            *DOC_KEY,
            "slot",
            (piece_begin - block * block_chars).alias("offset"),
            "epoch",
            (piece_begin - begin).alias("start"),
            (piece_end - piece_begin).alias("length"),
            "weight",
            "release",
            "deadline",
        )
    )
