"""Binary naive Bayes classifier for categorical features, with Laplace (add-one) smoothing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.odds import logistic
from tallystar.operators.groups import null_safe_join
from tallystar.operators.joins import join_group_aggregates
from tallystar.sources.scratch import inline_table, materialize
from tallystar.sources.snapshots import Snapshot, publish


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model held in two DataFrames, so it scales to any size and is stored like any other result.

    `likelihoods` holds the conditional probability of each feature value given each class. `features` has one row
    per feature, with the likelihoods of a value unseen in training and the ``prior`` of the positive class.
    """

    likelihoods: DataFrame
    features: DataFrame

    @classmethod
    def train(cls, df: DataFrame, features: Sequence[str], label: str) -> NaiveBayes:
        feature_structs = [
            F.struct(
                F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")
            )
            for name in features
        ]
        counts = materialize(
            df.dropna(subset=label)
            .select(label, F.inline(F.array(*feature_structs)))
            .groupBy("feature", "value")
            .agg(
                F.count_if(label).alias("true_rows"),
                F.count_if(~F.col(label)).alias("false_rows"),
            )
        )
        # Add one placeholder row per feature to represent all of its unseen values.
        unseen_df = inline_table(
            df.sparkSession,
            [(name, None, 0, 0) for name in features],
            counts.schema.toDDL(),
        )
        feature_stats = (
            counts.unionByName(unseen_df)
            .groupBy("feature")
            .agg(
                F.expr("1 / sum(true_rows + 1) AS unseen_if_true"),
                F.expr("1 / sum(false_rows + 1) AS unseen_if_false"),
                F.expr(
                    "(sum(true_rows) + 1) / (sum(true_rows + false_rows) + 2) AS prior"
                ),
            )
        )
        # Safe to broadcast: there is one row per feature, regardless of cardinality.
        likelihoods = counts.join(F.broadcast(feature_stats), "feature").selectExpr(
            "feature",
            "value",
            "(true_rows + 1) * unseen_if_true AS if_true",
            "(false_rows + 1) * unseen_if_false AS if_false",
        )
        return cls(likelihoods, feature_stats)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> NaiveBayes:
        return cls._stored(Snapshot.latest(spark, location))

    def save(self, location: str) -> NaiveBayes:
        """Save the model, replacing any previous version, and return a model backed by the saved tables."""
        return self._stored(
            publish(
                {"likelihoods": self.likelihoods, "features": self.features}, location
            )
        )

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add `output_col` with the posterior probability of the positive class given the row's `features`."""
        constants = self.features.agg(
            F.expr("max(ln(prior / (1 - prior))) AS _log_odds"),
            *[
                F.max(
                    F.when(
                        F.col("feature") == feature,
                        F.expr("ln(unseen_if_true / unseen_if_false)"),
                    )
                ).alias(f"_unseen_{feature}")
                for feature in features
            ],
        )
        scored = df
        for feature in features:
            lookup_df = self.likelihoods.where(F.col("feature") == feature).select(
                F.col("value").cast(df.schema[feature].dataType).alias(feature),
                F.expr("ln(if_true / if_false)").alias(f"_seen_{feature}"),
            )
            scored = join_group_aggregates(scored, lookup_df, [feature], "left")
        log_likelihood_ratios = [
            F.coalesce(f"_seen_{feature}", f"_unseen_{feature}") for feature in features
        ]
        probability = logistic(sum(log_likelihood_ratios, F.col("_log_odds")))
        return null_safe_join(scored, constants, [], "left").select(
            *df.columns, probability.alias(output_col)
        )

    @classmethod
    def _stored(cls, snapshot: Snapshot) -> NaiveBayes:
        return cls(snapshot.table("likelihoods"), snapshot.table("features"))
