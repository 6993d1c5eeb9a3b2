"""A k-nearest-neighbour toxicity classifier based on TF-IDF cosine similarity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from podiumprep.llm.documents import text_bytes, with_derived_columns
from podiumprep.llm.execution import batched, stored
from podiumprep.llm.toxicity.block_max import BlockMaxIndex
from podiumprep.llm.toxicity.terms import TfIdf, select_informative_terms
from podiumprep.llm.toxicity.votes import (
    PREDICTION_SCHEMA,
    ToxicityModel,
    sort_terms_by_weight,
)

_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options: the number of voting ``neighbours`` and the training set size limit.

    Labelled rows are uniformly downsampled to at most ``max_examples``. This bounds the size of the
    vocabulary and index that each task holds in memory, regardless of the corpus size.
    """

    neighbours: int = 15
    max_examples: int = 20_000


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``), computing IDF over all ``docs``.

    One fifth of the examples is held out from vocabulary selection. Their leave-one-out votes are
    therefore representative of unseen texts and are used to calibrate the scores.

    Labels other than 0 and 1, or with no matching document, are ignored. Identical texts are
    deduplicated into one example, which is toxic if any duplicate is. With no examples, every score
    is 0.5.
    """
    examples = stored(
        _select_training_examples(docs, labels, options.max_examples),
        "toxicity-examples",
    )
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    tfidf = TfIdf.fit(docs, select_informative_terms(examples.filter(~is_holdout)))

    vector = batched(tfidf.vector, "map<string,double>")(text_bytes())
    rows = examples.select("doc_id", "toxic", vector.alias("vector")).collect()
    indexed_rows = [row for row in rows if row.vector]
    # Group similar examples into the same blocks to tighten the bounds. The order also breaks ties.
    indexed_rows.sort(key=lambda row: (sort_terms_by_weight(row.vector), row.doc_id))
    model = ToxicityModel(
        tfidf,
        BlockMaxIndex([row.vector for row in indexed_rows]),
        [(row.doc_id, row.toxic) for row in indexed_rows],
        options.neighbours,
        base_rate=(sum(row.toxic for row in rows) + 1) / (len(rows) + 2),
    )
    leave_one_out_vote = batched(model.vote_of_others, "double")(text_bytes(), "doc_id")
    return model.calibrated(
        examples.filter(is_holdout).select(leave_one_out_vote, "toxic").collect()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``predicted`` (0 or 1) and explanation columns.

    The explanation consists of the text's informative ``terms``, by descending weight, and its
    nearest ``neighbours``. Scoring uses only each row's text and needs no shuffle. A text with no
    informative terms, including a null or empty one, has no neighbours and is scored at the toxicity
    rate of such texts.
    """

    def build_columns(prediction: Column) -> dict[str, Column]:
        return {
            "score": prediction.score,
            "predicted": (prediction.score >= threshold).cast("int"),
            "terms": prediction.terms,
            "neighbours": prediction.neighbours,
        }

    return with_derived_columns(
        docs, batched(model.verdict, PREDICTION_SCHEMA)(text_bytes()), build_columns
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled IDs and return their deduplicated texts.

    The limit keeps the sample small enough to broadcast.
    """
    toxic = col("toxic").cast("int")
    id_hash = xxhash64("doc_id")
    valid_labels = labels.filter(toxic.isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    # Prefilter before sorting: the smallest hashes almost certainly fall within this fraction.
    fraction = (2 * limit + 100) / max(valid_labels.count(), 1)
    sample = (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", text_bytes().cast("string").alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
