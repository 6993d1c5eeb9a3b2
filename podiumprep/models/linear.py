"""Convert column expressions to Spark ML features, and fitted linear models to expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, zeroifnull


def feature_vector(terms: Sequence[Column]) -> Column:
    """Assemble the terms into a ``features`` vector. Nulls become 0, so terms should be centred."""
    return array_to_vector(array(*map(_null_to_zero, terms))).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, terms: Sequence[Column]
) -> Column:
    """Return the model's intercept plus its weighted terms as a native column expression."""
    weighted_terms = (
        float(coef) * _null_to_zero(term)
        for coef, term in zip(model.coefficients, terms)
    )
    return sum(weighted_terms, lit(model.intercept))


def _null_to_zero(term: Column) -> Column:
    return zeroifnull(term.cast("double"))
