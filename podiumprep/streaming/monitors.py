"""Running aggregates of the update feed, deduplicated by ``update_id`` with no lateness limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from podiumprep.functions.numeric import to_utc_date
from podiumprep.operators.joins import join_lookup
from podiumprep.plans.cleaning import has_known_sex
from podiumprep.schemas import BODY_MEASURES, MEASURES
from podiumprep.streaming.job import AggregationJob

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


class GroupMeans(AggregationJob):
    """Maintains the mean height and weight per sex and sport, excluding withdrawals."""

    def summarize(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                ~col("withdrawn") & has_known_sex() & col("sport").isNotNull()
            )
            .select("update_id", "sex", "sport", *BODY_MEASURES)
            .dropDuplicates(["update_id"])
            .groupBy("sex", "sport")
            .agg(
                count("*").alias("update_count"),
                *(count(name).alias(f"{name}_count") for name in BODY_MEASURES),
                *(avg(name).alias(f"mean_{name}") for name in BODY_MEASURES),
            )
        )


class DailyQuality(AggregationJob):
    """Counts missing measures, unknown country codes and late messages per UTC recording date."""

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame):
        super().__init__(spark, folder)
        self.regions = regions

    def summarize(self, stream: DataFrame) -> DataFrame:
        known_codes_df = self.regions.select("noc", lit(True).alias("listed"))
        quality_checks = {
            **{f"missing_{name}": col(name).isNull() for name in MEASURES},
            "unknown_codes": col("listed").isNull(),
            "late_count": col("received_at")
            > col("recorded_at") + expr(LATENESS_THRESHOLD),
        }
        return (
            join_lookup(stream, known_codes_df, ["noc"])
            .select(
                "update_id",
                to_utc_date(col("recorded_at")).alias("recorded_day"),
                *(condition.alias(name) for name, condition in quality_checks.items()),
            )
            .dropDuplicates(["update_id"])
            .groupBy("recorded_day")
            .agg(
                count("*").alias("update_count"),
                *(count_if(name).alias(name) for name in quality_checks),
            )
        )
