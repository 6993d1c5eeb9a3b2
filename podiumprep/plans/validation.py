"""Validation and quarantine of entries with invalid categories, keys or measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from podiumprep.functions.missing import nan_to_null
from podiumprep.operators.quality import check_rules
from podiumprep.operators.sizing import Sized
from podiumprep.plans.cleaning import has_known_sex
from podiumprep.plans.integration import attach_regions
from podiumprep.schemas import MEASURES, MEDALS, NO_MEDAL, SEASONS
from podiumprep.sources.commits import CommitLog

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def add_failed_rules(entries: DataFrame, labels: Sized) -> DataFrame:
    """Add ``failed_rules`` to raw entries. Missing measures and outliers are not failures."""
    min_measure = least(*MEASURES)
    rules = {
        "sex": has_known_sex(),
        "season": col("season").isin(*SEASONS),
        "medal": col("medal").isNull() | col("medal").isin(*MEDALS, NO_MEDAL),
        "noc": col("region_name").isNotNull(),
        "keys": col("games_year").isNotNull() & col("sport").isNotNull(),
        "measures": min_measure.isNull() | (min_measure > 0),
    }
    return check_rules(attach_regions(nan_to_null(entries), labels), rules).drop(
        "region_name"
    )


def quarantine_invalid_entries(
    entries: DataFrame, labels: Sized, folder: str
) -> CommitLog:
    """Write the ``accepted`` and ``quarantine`` tables in one commit and return the commit log."""
    validated = add_failed_rules(entries, labels)
    is_valid = col("failed_rules") == ""
    log = CommitLog(entries.sparkSession, folder)
    log.commit(
        {
            ACCEPTED: validated.filter(is_valid).drop("failed_rules"),
            QUARANTINE: validated.filter(~is_valid),
        }
    )
    return log
