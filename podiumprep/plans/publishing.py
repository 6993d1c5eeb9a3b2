"""Publish the feature table and refresh it incrementally as updates arrive."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from podiumprep.functions.missing import is_distinct_from
from podiumprep.operators.impute import MeanFills, compute_group_sums
from podiumprep.operators.quality import checksum
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.plans.cleaning import (
    IMPUTATION_GROUP_COLUMNS,
    clean_entries,
    impute_measures,
    load_fill_values,
)
from podiumprep.plans.integration import enrich_entries, filter_entries_with_tally
from podiumprep.plans.preparation import Preparation
from podiumprep.plans.updates import EntryStore
from podiumprep.schemas import MEASURES
from podiumprep.sources.bucketed_table import BucketedTable

# A table that was bucketed with a different hash function is fully rebuilt.
_BUCKET_HASH = "murmur3"


class PublishedFeatures:
    """The feature table for an entry store, built with the lookups and options of ``preparation``.

    An athlete's rows depend only on their own entries, the fill values and the lookups. The table
    therefore uses the store's athlete bucketing, and keeps partial sums for the fill values per
    bucket. A refresh reads the changed buckets, plus any with a missing value whose fill value has
    changed. Changing the lookups or options triggers a full rebuild. Readers see the previous
    version until the refresh completes.
    """

    def __init__(self, folder: str, store: EntryStore, preparation: Preparation):
        self.table = BucketedTable(store.spark, folder, store.table.column)
        self.store = store
        self.preparation = preparation

    def refresh(self, updates: DataFrame) -> None:
        """Merge updates into the entry store and publish the result. Idempotent."""
        self.store.merge(updates)
        self.publish()

    def publish(self) -> None:
        """Rebuild the stale buckets to sync the published table with the store."""
        log = self.table.log
        versions = self.store.table.bucket_versions()
        labels, medal_table = self._lookups()
        lookup_checksums = [checksum(labels.frame), checksum(medal_table.frame)]
        build_signature = [
            _BUCKET_HASH,
            len(versions),
            asdict(self.preparation.options),
            *lookup_checksums,
        ]
        stale_buckets = self._changed_buckets(versions, build_signature)
        if stale_buckets == set():
            return

        partial_sums = materialize(
            self._sums_after_change(stale_buckets, len(versions))
        ).frame
        fills = MeanFills.from_partial_sums(
            partial_sums, MEASURES, *IMPUTATION_GROUP_COLUMNS
        )
        if stale_buckets is not None and len(stale_buckets) < len(versions):
            stale_buckets |= _find_stale_buckets(
                partial_sums, load_fill_values(log.read("fills")), fills
            )
        entries = self._entries(
            range(len(versions)) if stale_buckets is None else stale_buckets
        )
        cleaned = clean_entries(
            filter_entries_with_tally(impute_measures(entries, fills), medal_table),
            labels,
        )
        features = enrich_entries(cleaned, labels, medal_table)
        in_place = self.store.table.is_even()
        self.table.write(
            self.store.table.in_buckets(features) if in_place else features,
            len(versions),
            stale_buckets,
            beside={"sums": partial_sums, "fills": fills.table.frame},
            in_place=in_place,
            basis=build_signature,
            sources=versions,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _lookups(self) -> list[Sized]:
        """Return the labels and tallies. Entries are read only if ``prefer_used_codes`` is set."""
        entries = self.store.entries(
            None if self.preparation.options.prefer_used_codes else ()
        )
        return self.preparation.with_entries(entries).stages("labels", "medal_table")

    def _changed_buckets(
        self, versions: list[str | None], build_signature: list
    ) -> set[int] | None:
        """Return the store buckets changed since the last publish, or ``None`` for a full rebuild."""
        latest = self.table.log.latest()
        if latest is None or latest.notes["basis"] != build_signature:
            return None
        return {
            bucket
            for bucket, version in enumerate(latest.notes["sources"])
            if version != versions[bucket]
        }

    def _sums_after_change(
        self, changed_buckets: set[int] | None, num_buckets: int
    ) -> DataFrame:
        entries = self._entries(changed_buckets).withColumn(
            "bucket", self.table.bucket(num_buckets)
        )
        partial_sums = compute_group_sums(
            entries, MEASURES, ["bucket", *IMPUTATION_GROUP_COLUMNS]
        )
        if changed_buckets is None:
            return partial_sums
        unchanged_filter = f"bucket NOT IN ({', '.join(map(str, changed_buckets))})"
        return partial_sums.unionByName(
            self.table.log.read("sums").filter(unchanged_filter)
        )

    def _entries(self, buckets: Collection[int] | None) -> DataFrame:
        return self.preparation.with_entries(self.store.entries(buckets)).entries


def _find_stale_buckets(
    partial_sums: DataFrame, old_fills: MeanFills, new_fills: MeanFills
) -> set[int]:
    """Return the buckets with a missing value that the old and new fill values impute differently.

    Each row of partial sums is a proxy for its entries, with a null for each measure that is
    missing in any of them.
    """
    complete_flags = (col(f"{name}_count") == col("row_count") for name in MEASURES)
    null_pattern = struct(
        *(
            when(is_complete, 0.0).alias(name)
            for name, is_complete in zip(MEASURES, complete_flags)
        )
    )
    keys = ["bucket", *IMPUTATION_GROUP_COLUMNS]
    measures = struct(*MEASURES)
    old_imputed = impute_measures(
        partial_sums.select(*keys, null_pattern.alias("gaps")).select("*", "gaps.*"),
        old_fills,
    )
    new_imputed = impute_measures(
        old_imputed.select(*keys, measures.alias("before"), "gaps.*"), new_fills
    )
    stale_buckets = (
        new_imputed.filter(is_distinct_from(measures, col("before")))
        .select("bucket")
        .distinct()
    )
    return {bucket for (bucket,) in stale_buckets.collect()}
