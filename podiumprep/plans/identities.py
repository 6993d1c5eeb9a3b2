"""Entity resolution: determine which athlete ids belong to the same person.

Each id is assumed to be one person regardless of name spelling, and equal names alone are not
enough for a match. Two ids are linked if their attributes and career timing agree more than chance
would explain, given how many ids share the name. Scoring follows Fellegi and Sunter, "A Theory for
Record Linkage" (1969). Across ids, names may differ in case, accents, punctuation and spacing. They
may also differ by one letter if all other attributes are equal.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import compress, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    mode,
    overlay,
    sequence,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from podiumprep.functions.columns import explode_records
from podiumprep.functions.hashing import hash_columns
from podiumprep.functions.missing import nan_to_null
from podiumprep.functions.text import normalize_name
from podiumprep.operators.components import label_components
from podiumprep.operators.grouping import materialize_in_parts, estimate_task_count
from podiumprep.operators.joins import find_skewed_keys, join_lookup
from podiumprep.operators.quality import category_counts
from podiumprep.operators.ranking import first_per_key
from podiumprep.operators.sizing import Sized, materialize, measure
from podiumprep.plans.cleaning import repartition_by_athlete, won_medal
from podiumprep.schemas import SEXES
from podiumprep.session import run_concurrently, stored

# Prior odds that an id is a duplicate of another.
DUPLICATE_ID_PRIOR_ODDS = 0.005

# A duplicate id usually starts within some years of the original's last entry. The factors below
# scale down the odds in atypical cases.
MAX_TYPICAL_GAP_YEARS = 12
OVERLAP_FACTOR = 0.02
LONG_GAP_FACTOR = 0.02
MISSING_YEAR_FACTOR = 0.2
MISSPELLING_FACTOR = 0.01


class AttributeRates(NamedTuple):
    """An attribute's disagreement rate for true matches, and its prior chance agreement rate."""

    error_rate: float
    usual_chance: float


class LikelihoodRatios(NamedTuple):
    """Odds multipliers for agreement (``support``) and disagreement (``doubt``) on an attribute."""

    support: float
    doubt: float


MATCH_ATTRIBUTES = {
    "sex": AttributeRates(0.001, 0.55),
    "birth_year": AttributeRates(0.001, 0.02),
    "sport": AttributeRates(0.005, 0.06),
    "noc": AttributeRates(0.02, 0.03),
    "height": AttributeRates(0.005, 0.03),
    "weight": AttributeRates(0.02, 0.03),
}
# Pseudo-count of id pairs for the prior agreement rate, which matters only in very small tables.
_PRIOR_PAIRS = 1000

_BLOCKING_ATTRIBUTES = ("birth_year", "sport", "noc", "height", "weight")

# Columns used to compare two careers. The leading columns determine which one sorts as earlier.
_CAREER_COLUMNS = (
    "first_year",
    "athlete_id",
    "last_year",
    "name_key",
    "bearers",
    *MATCH_ATTRIBUTES,
)

# The block rows of one career use about as much memory as this many entries.
_ENTRIES_PER_CAREER = 3


def resolve_identities(entries: DataFrame) -> DataFrame:
    """Return one row per ``athlete_id`` with its ``person_id``, the minimum id of that person.

    For review, ``earlier_id`` holds the matched earlier id, if any, and ``confidence`` the match
    probability. ``athlete_name``, ``entry_count`` and ``medal_rows`` describe the id's own rows.
    """
    careers = materialize_in_parts(
        entries,
        ["athlete_id"],
        lambda part: summarize_careers(repartition_by_athlete(part)),
        "careers",
    )
    links = materialize(
        link_careers(careers).withColumnRenamed("later_id", "athlete_id")
    )
    edges = links.frame.select("athlete_id", "earlier_id")
    components = label_components(careers, "athlete_id", edges, "person_id")
    output_columns = (
        "athlete_id",
        "person_id",
        "athlete_name",
        "entry_count",
        "medal_rows",
    )
    return join_lookup(components.select(*output_columns), links, ["athlete_id"])


def summarize_careers(entries: DataFrame) -> DataFrame:
    """Aggregate to one row per id: normalized name, first and last year, and attribute modes."""
    sex = upper(trim("sex"))
    attributes = {
        "sex": when(sex.isin(*SEXES), sex),
        "birth_year": col("games_year") - floor("age"),
        "sport": col("sport"),
        "noc": upper(trim("noc")),
        "height": when(col("height") > 0, col("height")),
        "weight": when(col("weight") > 0, col("weight")),
    }
    return (
        nan_to_null(entries)
        .groupBy("athlete_id")
        .agg(
            F.max(trim("athlete_name")).alias("athlete_name"),
            count("*").alias("entry_count"),
            count_if(won_medal()).alias("medal_rows"),
            F.min("games_year").alias("first_year"),
            F.max("games_year").alias("last_year"),
            *(
                mode(expr, deterministic=True).alias(name)
                for name, expr in attributes.items()
            ),
        )
        .withColumn("name_key", normalize_name(col("athlete_name")))
    )


def link_careers(careers: DataFrame) -> DataFrame:
    """Return the best ``earlier_id`` for each ``later_id``, if the match probability exceeds 0.5."""
    named_careers = careers.dropna(subset="name_key")
    name_counts, likelihood_ratios = run_concurrently(
        careers.sparkSession,
        lambda: measure(
            materialize_in_parts(
                named_careers, ["name_key"], _find_shared_names, "shared-names"
            )
        ),
        lambda: _estimate_likelihood_ratios(careers),
    )
    build_exact_blocks = partial(
        _build_exact_name_blocks, bearers=name_counts, evidence=likelihood_ratios
    )
    build_fuzzy_blocks = partial(_build_fuzzy_name_blocks, bearers=name_counts)
    members = materialize_in_parts(
        named_careers, ["name_key"], build_exact_blocks, "blocks"
    ).union(
        materialize_in_parts(
            named_careers, list(MATCH_ATTRIBUTES), build_fuzzy_blocks, "blocks"
        )
    )
    links = materialize_in_parts(
        members,
        ["block"],
        partial(_find_likely_matches, evidence=likelihood_ratios),
        "links",
    )
    best_links = first_per_key(links, ["later_id"], [desc("odds"), asc("earlier_id")])
    return best_links.withColumn("confidence", col("odds") / (1 + col("odds"))).drop(
        "odds"
    )


def _find_shared_names(careers: DataFrame) -> DataFrame:
    """Return the names shared by multiple ids, with the id count in ``bearers``."""
    return (
        careers.groupBy("name_key")
        .agg(count("*").alias("bearers"))
        .filter("bearers > 1")
    )


def _estimate_likelihood_ratios(careers: DataFrame) -> dict[str, LikelihoodRatios]:
    """Estimate each attribute's likelihood ratios from its chance agreement rate in the data."""
    chance_rates = {
        name: rates.usual_chance for name, rates in MATCH_ATTRIBUTES.items()
    } | _estimate_chance_agreement_rates(careers)
    return {
        name: LikelihoodRatios(
            max((1 - error_rate) / chance_rates[name], 1),
            error_rate / max(1 - chance_rates[name], error_rate),
        )
        for name, (error_rate, _) in MATCH_ATTRIBUTES.items()
    }


def _estimate_chance_agreement_rates(careers: DataFrame) -> dict[str, float]:
    """Estimate how often two different ids agree on each attribute that has non-null values."""
    id_count = col("row_count").cast("double")
    pair_counts = (
        category_counts(careers, list(MATCH_ATTRIBUTES))
        .groupBy("column_name")
        .agg(F.sum(id_count * (id_count - 1)), F.sum(id_count) * (F.sum(id_count) - 1))
    )
    return {
        name: (agreeing_pairs + _PRIOR_PAIRS * MATCH_ATTRIBUTES[name].usual_chance)
        / (total_pairs + _PRIOR_PAIRS)
        for name, agreeing_pairs, total_pairs in pair_counts.collect()
    }


def _build_exact_name_blocks(
    careers: DataFrame, bearers: Sized, evidence: dict[str, LikelihoodRatios]
) -> DataFrame:
    """Build a ``block`` key from the name and each attribute subset sufficient for a match.

    The attributes on which a matching pair agrees form exactly one such subset. The more ids share
    a name, the more attributes are required, so common names get finer blocks and none is skipped.
    """
    attribute_subsets = explode_records(
        {
            **{
                f"by_{name}": is_included
                for name, is_included in zip(_BLOCKING_ATTRIBUTES, mask)
            },
            "support": math.prod(
                evidence[name].support
                for name in ("sex", *compress(_BLOCKING_ATTRIBUTES, mask))
            ),
        }
        for mask in product((False, True), repeat=len(_BLOCKING_ATTRIBUTES))
    )
    missing_flags = [
        col(f"by_{name}") & col(name).isNull() for name in _BLOCKING_ATTRIBUTES
    ]
    has_enough_support = DUPLICATE_ID_PRIOR_ODDS * col("support") > col("bearers") - 1
    key_columns = {
        f"used_{name}": when(col(f"by_{name}"), col(name))
        for name in _BLOCKING_ATTRIBUTES
    }

    def assign_blocks(df: DataFrame) -> DataFrame:
        valid_subsets = df.select("*", attribute_subsets).filter(
            has_enough_support & ~greatest(*missing_flags)
        )
        return valid_subsets.withColumns(key_columns).withColumn(
            "block", hash_columns(["name_key", *key_columns])
        )

    pruning_columns = {
        "group": xxhash64("name_key"),
        "mark": hash_columns(["athlete_id"]),
    }
    candidates = join_lookup(careers, bearers, ["name_key"], "inner").select(
        *_CAREER_COLUMNS
    )
    candidates = stored(candidates, "namesakes").withColumns(pruning_columns)
    return _prune_uniform_blocks(candidates, assign_blocks).select(
        "block", struct(*_CAREER_COLUMNS).alias("later")
    )


def _build_fuzzy_name_blocks(careers: DataFrame, bearers: Sized) -> DataFrame:
    """Build ``block`` keys from all attributes plus the name or any one-character deletion of it.

    Blocks with a single spelling are not needed, since exact-name blocking covers those pairs.
    """
    position = explode(sequence(lit(1), length("name_key") + 1))
    deletion_variant = overlay("name_key", lit(""), col("place"), 1)

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("place", position).withColumn(
            "block", xxhash64("group", deletion_variant)
        )

    pruning_columns = {
        "group": hash_columns(list(MATCH_ATTRIBUTES)),
        "mark": xxhash64("name_key"),
    }
    blocks = _prune_uniform_blocks(
        careers.withColumns(pruning_columns), assign_blocks
    ).select("athlete_id", "block")
    blocks = measure(stored(blocks, "similar-names"))
    members = join_lookup(careers, blocks, ["athlete_id"], "inner", match_nulls=True)
    members = join_lookup(members, bearers, ["name_key"]).fillna({"bearers": 1})
    return members.select("block", struct(*_CAREER_COLUMNS).alias("later"))


def _prune_uniform_blocks(
    careers: DataFrame, assign_blocks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``assign_blocks`` and drop the blocks whose rows all have the same ``mark``.

    A career has dozens of blocks, nearly all of them singletons. No block spans two values of
    ``group``, so blocks are generated and pruned within their group's partition, without being
    shuffled. Skewed groups, too large for one task, are not repartitioned and keep all their blocks.
    """

    def filter_non_uniform(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys)
        has_multiple_marks = F.min("mark").over(window) != F.max("mark").over(window)
        return (
            df.withColumn("varies", has_multiple_marks).filter("varies").drop("varies")
        )

    skewed_groups = broadcast(materialize(find_skewed_keys(careers, ["group"])).frame)
    num_partitions = estimate_task_count(
        careers.sparkSession, _ENTRIES_PER_CAREER * careers.count()
    )
    partitioned = careers.join(skewed_groups, "group", "anti").repartition(
        num_partitions, "group"
    )
    pruned = filter_non_uniform(
        assign_blocks(filter_non_uniform(partitioned, "group")), "block", "group"
    )
    return pruned.unionByName(
        assign_blocks(careers.join(skewed_groups, "group", "semi"))
    )


def _find_likely_matches(
    members: DataFrame, evidence: dict[str, LikelihoodRatios]
) -> DataFrame:
    """Score the candidate pairs and return those with match ``odds`` greater than 1."""
    pairs = _generate_candidate_pairs(members).select(
        col("earlier.athlete_id").alias("earlier_id"),
        col("later.athlete_id").alias("later_id"),
        _match_odds(evidence).alias("odds"),
    )
    return pairs.filter(col("odds") > 1)


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each career (``later``) with the ``earlier`` ones in its blocks that could match best.

    Within a block, the odds depend on the earlier career only through its name, sex, last year and
    null pattern, so the first career with each such signature represents all of them. This bounds
    the number of pairs per career regardless of block size, without losing any match.
    """
    block_sizes = members.groupBy("block").agg(count("*").alias("n"))
    shared_blocks = measure(stored(block_sizes.filter("n > 1"), "block-sizes"))
    members = stored(
        join_lookup(members, shared_blocks, ["block"], "semi"), "shared-blocks"
    )
    later = col("later")
    signature = [
        later.name_key,
        later.sex,
        later.last_year,
        *(later[name].isNull() for name in MATCH_ATTRIBUTES),
    ]
    representatives = members.groupBy("block", *signature).agg(
        F.min(later).alias("earlier")
    )
    representatives = measure(
        stored(representatives.select("block", "earlier"), "first-careers")
    )
    return join_lookup(members, representatives, ["block"]).filter(
        col("earlier") < later
    )


def _match_odds(evidence: dict[str, LikelihoodRatios]) -> Column:
    earlier, later = col("earlier"), col("later")
    gap_years = later.first_year.cast("long") - earlier.last_year
    timing_factor = (
        when(gap_years.isNull(), MISSING_YEAR_FACTOR)
        .when(gap_years < 1, OVERLAP_FACTOR)
        .when(gap_years > MAX_TYPICAL_GAP_YEARS, LONG_GAP_FACTOR)
        .otherwise(1.0)
    )
    name_factor = when(
        earlier.name_key == later.name_key, 1 / (later.bearers - 1)
    ).otherwise(MISSPELLING_FACTOR / (earlier.bearers + later.bearers - 1))
    odds = DUPLICATE_ID_PRIOR_ODDS * name_factor * timing_factor
    for attribute, (agreement_ratio, disagreement_ratio) in evidence.items():
        is_equal = earlier[attribute] == later[attribute]
        odds *= (
            when(is_equal, agreement_ratio)
            .when(~is_equal, disagreement_ratio)
            .otherwise(1.0)
        )
    return odds
