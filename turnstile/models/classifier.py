"""Logistic regression whose fitted weights are published as a table.

Spark ML does the distributed fit. Scoring is then a join and a column expression, and the saved
model can be queried and audited like any other table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.joins import lookup
from turnstile.sources.database import Database
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace

_WEIGHTS_SCHEMA = pa.schema(
    {"feature": pa.string(), "level": pa.string(), "weight": pa.float64()}
)
_INTERCEPT = "(intercept)"

# Pseudo-count that smooths each category level toward the overall label rate.
_SMOOTHING = 20


@dataclass(frozen=True)
class Classifier:
    """Binary classifier for the boolean column ``label``.

    ``numbers`` names the non-null numeric features and ``category`` the one categorical feature.
    """

    table: str
    label: str
    numbers: Sequence[str]
    category: str

    def train(self, db: Database, examples: DataFrame) -> None:
        """Fit the model and publish it as rows of ``feature``, ``level`` and ``weight``.

        Every category level gets its own weight, regardless of cardinality: its weight of evidence
        (log odds relative to the overall odds) times one shared fitted coefficient.
        """
        db.publish(Replace(self.table, self._fit(examples)))

    def with_probability(self, db: Database, df: DataFrame) -> DataFrame:
        """Score ``df`` with the published model, adding the ``probability`` of a true label."""
        model = db.table(self.table)
        weights = dict(
            model.filter(F.isnull("level")).select("feature", "weight").collect()
        )
        log_odds = F.zeroifnull("weight") + weights.pop(_INTERCEPT)
        log_odds += sum(
            F.col(name).cast("double") * weight for name, weight in weights.items()
        )
        weighted = lookup(
            self._with_level(df), model.select("level", "weight"), "level"
        )
        return weighted.select(
            *df.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )

    def _with_level(self, df: DataFrame) -> DataFrame:
        return df.withColumn("level", F.col(self.category).cast("string"))

    def _fit(self, examples: DataFrame) -> DataFrame:
        def build_weights_df(weights: dict[str, float]) -> DataFrame:
            rows = [
                {"feature": name, "weight": weight} for name, weight in weights.items()
            ]
            return spark.createDataFrame(
                pa.Table.from_pylist(rows, _WEIGHTS_SCHEMA)
            ).coalesce(1)

        spark = examples.sparkSession
        examples = self._with_level(examples)
        positive_count = F.count_if(self.label).alias("yes")
        negative_count = F.count_if(~F.col(self.label)).alias("no")
        level_counts = materialize(
            examples.groupBy("level").agg(positive_count, negative_count)
        )
        positives, negatives = (
            count or 0 for count in level_counts.groupBy().sum("yes", "no").first()
        )
        if not (positives and negatives):
            return build_weights_df(
                {_INTERCEPT: math.log((positives + 1) / (negatives + 1))}
            )

        smoothing_term = _SMOOTHING / (positives + negatives)
        woe = F.log(
            (F.col("yes") / positives + smoothing_term)
            / (F.col("no") / negatives + smoothing_term)
        )
        features = F.array(*(F.col(name).cast("double") for name in self.numbers), woe)
        training_df = lookup(examples, level_counts, "level", "inner").select(
            array_to_vector(features).alias("features"),
            F.col(self.label).cast("double").alias("label"),
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-2
        ).fit(training_df)
        *weights, woe_coefficient = map(float, model.coefficients)
        weights_df = build_weights_df(
            {_INTERCEPT: model.intercept, **dict(zip(self.numbers, weights))}
        )
        return weights_df.union(
            level_counts.select(F.lit(self.category), "level", woe_coefficient * woe)
        )
