"""Corpus-level reports, each taking a SparkSession and a directory of Parquet tables.

Texts and lists are reported as SHA-256 digests, so two runs or two copies of a corpus can be
compared without transferring the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    octet_length,
    sha2,
    size,
    transform,
)

from podiumprep.llm.decontamination import find_contamination
from podiumprep.llm.documents import text_bytes
from podiumprep.llm.line_dedup import dedupe_lines
from podiumprep.llm.mixing import mix_sources, compute_smoothed_weights
from podiumprep.llm.near_dedup import MinHash, near_duplicate_groups
from podiumprep.llm.quality import assess_quality
from podiumprep.llm.repeats import remove_repeats
from podiumprep.llm.secrets import (
    BASE_KINDS,
    GuessModel,
    SecretScanner,
    find_secrets,
    frequent_words,
)
from podiumprep.llm.toxicity import fit_toxicity, score_toxicity
from podiumprep.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read one table of the corpus."""
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by deduplicating 100-byte substrings."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return remove_repeats(read(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _digest("kept_bytes").alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, linking at 80% word-bigram similarity."""
    groups_df = near_duplicate_groups(read(spark, data_dir), MinHash(shingle_words=2))
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, treating frequent corpus words as easy to guess."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    docs = read(spark, data_dir)
    return find_secrets(docs, SecretScanner(GuessModel(frequent_words(docs)))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        _digest(format_spans(filter_by_kind(*BASE_KINDS))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training order of all text chunks, with small sources upweighted."""
    docs = read(spark, data_dir).select("doc_id", "source", "text")
    chunks_df = mix_sources(docs, compute_smoothed_weights(docs))
    return chunks_df.withColumn("text_sha256", _digest(text_bytes())).drop("text")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by line deduplication.

    Long lines that occur in five or more documents are kept only in the last one.
    """
    return dedupe_lines(read(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _digest(text_bytes()).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out a quarter of the labels from training."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        array_join("terms", ",").alias("terms"),
        get("neighbours", 0).doc_id.alias("nearest_example"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether they are typical of its language and source."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = assess_quality(read(spark, data_dir))
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)
