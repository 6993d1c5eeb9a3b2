"""Pipeline that turns raw documents into a training mixture.

Each stage takes a session, the previous stage's output, and the table directory. All stages except
the last preserve the input columns. See ``podiumprep.llm`` and each stage's operator for how nulls,
duplicate rows and empty tables are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from podiumprep.llm.decontamination import drop_contaminated
from podiumprep.llm.execution import stored
from podiumprep.llm.line_dedup import dedupe_lines
from podiumprep.llm.mixing import mix_sources, compute_smoothed_weights
from podiumprep.llm.near_dedup import drop_near_duplicates
from podiumprep.llm.quality import drop_low_quality
from podiumprep.llm.queries import read
from podiumprep.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently repeated lines. Documents that lose every line are kept with empty text."""
    deduped_df = dedupe_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    updated_df = deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    )
    return _refresh_char_count(updated_df.select("row.*"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the texts into blocks and interleave them, upsampling small sources."""
    return _refresh_char_count(mix_sources(docs, compute_smoothed_weights(docs)))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
