"""Term extraction, feature selection and TF-IDF vectorization.

Toxicity usually comes from a few words, which would barely affect cosine similarity over the full
vocabulary. Vectors therefore keep only terms associated with the label (Yang and Pedersen, 1997).
"""

import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log, when

from podiumprep.llm.documents import text_bytes
from podiumprep.llm.execution import batched, stored

_WORD_PATTERN = re.compile(r"\w+")
_STEM_CHARS = 4


def extract_terms(text: bytes) -> list[str]:
    """Return the lowercased words, followed by their prefixes as language-independent stems."""
    words = _WORD_PATTERN.findall(text.decode(errors="replace").lower())
    return words + [word[:_STEM_CHARS] for word in words if len(word) > _STEM_CHARS]


def select_informative_terms(examples: DataFrame) -> set[str]:
    """Return the terms whose presence is associated with the 0/1 label column ``toxic``.

    A term's likelihood-ratio (G-test) statistic must exceed twice the log of the number of terms,
    which is roughly the largest value expected by chance.
    """
    distinct_terms = batched(
        lambda text: list(set(extract_terms(text))), "array<string>"
    )
    term_counts = stored(
        examples.select("toxic", explode(distinct_terms(text_bytes())).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("toxic").alias("toxic")),
        "toxicity-terms",
    )
    n_texts, n_toxic = map(lit, examples.agg(count("*"), F.sum("toxic")).first())
    ll_with_term = _log_likelihood(col("toxic"), col("texts"))
    ll_without_term = _log_likelihood(n_toxic - col("toxic"), n_texts - col("texts"))
    g_statistic = 2 * (
        ll_with_term + ll_without_term - _log_likelihood(n_toxic, n_texts)
    )
    selected_terms = term_counts.filter(
        g_statistic > 2 * math.log(term_counts.count() + 1)
    )
    return {row.term for row in selected_terms.select("term").collect()}


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer holding the inverse document frequencies of a fixed vocabulary."""

    idf: dict[str, float]

    @classmethod
    def fit(cls, docs: DataFrame, vocabulary: Collection[str]) -> "TfIdf":
        """Compute the smoothed IDF of each vocabulary term that occurs in ``docs``."""
        vocab_set = frozenset(vocabulary)
        match_terms = batched(
            lambda text: list(vocab_set.intersection(extract_terms(text))),
            "array<string>",
        )
        doc_freqs = (
            docs.select(explode(match_terms(text_bytes())).alias("term"))
            .groupBy("term")
            .count()
        )
        n_docs = docs.count()
        return cls(
            {
                term: math.log((1 + n_docs) / (1 + n)) + 1
                for term, n in doc_freqs.collect()
            }
        )

    def vector(self, text: bytes) -> dict[str, float]:
        """Return the text's L2-normalized TF-IDF vector, using sublinear term frequency."""
        counts = Counter(filter(self.idf.__contains__, extract_terms(text)))
        weights = {
            term: (1 + math.log(counts[term])) * self.idf[term]
            for term in sorted(counts)
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n_toxic`` out of ``n_texts`` at the observed rate."""
    parts = [
        when(n > 0, n * log(n / n_texts)).otherwise(0.0)
        for n in (n_toxic, n_texts - n_toxic)
    ]
    return parts[0] + parts[1]
