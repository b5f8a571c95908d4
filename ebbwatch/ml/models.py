"""Models for scoring users: saved MLlib pipelines and tables of logistic regression terms."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, exp, lit, map_from_arrays, when

from ebbwatch.functions.numbers import finite
from ebbwatch.operators.columns import quoted
from ebbwatch.operators.predictions import with_scores


class Model(Protocol):
    """Interface for models that score each row of a feature table independently."""

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``features`` with ``churn_proba`` and ``churn_pred`` columns added."""


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib pipeline of preprocessing, feature selection and a classifier."""

    stages: PipelineModel

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write all stages to ``path``, which must not exist yet."""
        self.stages.save(path)

    @property
    def classifier(self):
        """The final pipeline stage."""
        return self.stages.stages[-1]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``features`` with ``churn_proba`` and ``churn_pred`` columns added."""
        scored = with_scores(
            self.stages.transform(features),
            vector_to_array(self.classifier.getProbabilityCol())[1],
        )
        return scored.select(
            *map(quoted, features.columns), "churn_proba", "churn_pred"
        )


def _term_contribution(term: Row, value: Column | float) -> Column | float:
    return term.weight * (value - term.center) / (term.spread or 1.0)


def _categorical_contribution(category: Column, terms: Sequence[Row]) -> Column:
    """Sum one feature's one-hot terms with a single map lookup, regardless of the number of categories."""
    unmatched = sum(_term_contribution(term, 0.0) for term in terms)
    matched = [
        unmatched - _term_contribution(term, 0.0) + _term_contribution(term, 1.0)
        for term in terms
    ]
    by_category = map_from_arrays(lit([term.category for term in terms]), lit(matched))
    imputed = sum(_term_contribution(term, term.fill) for term in terms)
    return when(category.isNull(), imputed).otherwise(
        coalesce(by_category[category], lit(unmatched))
    )


@dataclass(frozen=True)
class TermModel:
    """A logistic regression model and its preprocessing, stored as one term per encoded feature.

    The log-odds are the sum of ``weight * (x - center) / spread`` over all terms. ``x`` is the numeric ``feature``
    or, if the term has a ``category``, its one-hot indicator. If the value is missing or the column does not exist
    (as for the intercept), ``x`` is imputed with the term's ``fill``.
    """

    terms: Sequence[Row]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``features`` with ``churn_proba`` and ``churn_pred`` columns added."""
        columns = defaultdict(
            lambda: lit(None), {name: col(quoted(name)) for name in features.columns}
        )
        categorical_terms = defaultdict(list)
        log_odds = lit(0.0)
        for term in sorted(
            self.terms, key=lambda term: (term.feature, term.category or "")
        ):
            if term.category is None:
                log_odds += _term_contribution(
                    term, coalesce(finite(columns[term.feature]), lit(term.fill))
                )
            else:
                categorical_terms[term.feature].append(term)
        for feature, terms in categorical_terms.items():
            log_odds += _categorical_contribution(
                columns[feature].cast("string"), terms
            )
        return with_scores(features, 1 / (1 + exp(-log_odds)))
