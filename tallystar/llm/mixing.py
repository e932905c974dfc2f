"""Source mixing to target weights with hierarchical token budgets, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column
from tallystar.functions.randomness import keyed_random_bits
from tallystar.operators.joins import join_group_aggregates
from tallystar.sources.scratch import condensed, materialize

_DRAW_BITS = 62


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree, such as domain, language or source, with weights relative to sibling nodes.

    `weights` is keyed either by a value, which matches under any parent, or by a tuple giving the full path from the
    root, which takes precedence. Null is treated as a regular value, and unlisted values get the `default` weight.
    `key` is the expression that computes the value, and defaults to the column `name`.
    """

    name: str
    weights: Mapping[object, float] = field(default_factory=dict)
    default: float = 1.0
    key: ColumnOrName | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def weight(self, path: Sequence[str]) -> Column:
        """Return the weight of the node identified by the `path` columns."""
        weight = F.lit(float(self.default))
        for selector, configured_weight in sorted(
            self.weights.items(), key=lambda entry: isinstance(entry[0], tuple)
        ):
            conditions = (
                zip(path, selector, strict=True)
                if isinstance(selector, tuple)
                else [(path[-1], selector)]
            )
            matches = F.array_min(
                F.array(
                    *[
                        F.col(col_name).eqNullSafe(value)
                        for col_name, value in conditions
                    ]
                )
            )
            weight = F.when(matches, float(configured_weight)).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """Configuration of a training data mixture.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. `tokens` gives a
    document's size, with null and negative values treated as 0. No document is used more than `max_epochs` times.
    The `identity` columns and `seed` determine a document's position in each epoch's sampling order.
    """

    levels: Sequence[MixtureLevel]
    tokens: ColumnOrName
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    identity: Sequence[str] = ("doc_id", "text")

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )

    @property
    def path(self) -> list[str]:
        return [f"level_{depth}" for depth in range(len(self.levels))]

    def place(self, docs: DataFrame, *extra_columns: Column) -> DataFrame:
        """Select each document's leaf `path` columns, its ``identity`` hash and any `extra_columns`."""
        keys = [
            column(level.name if level.key is None else level.key)
            for level in self.levels
        ]
        path_columns = [key.alias(col_name) for key, col_name in zip(keys, self.path)]
        return docs.select(
            *path_columns, F.xxhash64(*self.identity).alias("identity"), *extra_columns
        )

    def draw(self) -> Column:
        """Return a document's seeded random sort key for the partial epoch after its leaf's ``full_epochs``."""
        return F.shiftrightunsigned(
            keyed_random_bits(self.seed, "epoch", "full_epochs", "identity"),
            64 - _DRAW_BITS,
        )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampled documents with all their columns, one row per 0-based ``epoch`` in which they are used.

    Each leaf repeats all its documents for as many full epochs as its budget covers. For the next epoch it takes the
    prefix, in seeded order, whose token count is closest to the remaining budget. Documents are never truncated. Only
    aggregates are shuffled, never texts or a whole leaf, and the sample is independent of the table's physical layout.

    Rows with equal identity columns are included or excluded together. An existing ``epoch`` column is overwritten,
    and empty input gives an empty result. See `leaf_budgets` for the budgets and `MixtureLevel` for null handling.
    """
    rows = join_group_aggregates(
        mixture.place(docs, F.struct("*").alias("row")),
        _compute_leaf_cutoffs(docs, mixture),
        mixture.path,
    )
    n_epochs = F.col("full_epochs") + F.when(
        mixture.draw() < F.col("cutoff"), 1
    ).otherwise(0)
    sampled = rows.where(n_epochs > 0).select(
        "row", F.explode(F.sequence(F.lit(0), n_epochs.cast("int") - 1)).alias("epoch")
    )
    return sampled.select(
        F.col("row").withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")


@condensed
def leaf_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per leaf with a column for each level, its ``documents`` and ``tokens``, and its ``budget``.

    Each node splits its budget among its children by weight. A child's shortfall is redistributed to its siblings,
    and only their combined shortfall is redistributed to the parent's siblings. Nodes with weight 0 get no budget.
    If the budget exceeds the supply of the whole tree, every leaf with a positive weight is used to its limit.
    """
    budgets = _compute_budgets(_compute_document_sizes(docs, mixture), mixture)
    level_columns = [
        F.col(col_name).alias(level.name)
        for col_name, level in zip(mixture.path, mixture.levels)
    ]
    return budgets.select(*level_columns, "documents", "tokens", "budget")


def _compute_document_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return mixture.place(
        docs, F.greatest(column(mixture.tokens).cast("long"), F.lit(0)).alias("size")
    )


def _compute_budgets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    path = mixture.path
    leaves = materialize(
        sizes.groupBy(*path).agg(
            F.count("*").alias("documents"), F.sum("size").alias("tokens")
        )
    )
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = round(
            mixture.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )

    # Aggregate token supply bottom-up, then allocate budgets top-down.
    nodes_by_depth = []
    nodes = leaves.withColumn("supply", F.col("tokens") * mixture.max_epochs)
    for depth, level in reversed(list(enumerate(mixture.levels))):
        nodes = nodes.withColumn("weight", level.weight(path[: depth + 1]))
        nodes = nodes.withColumn(
            "supply", F.when(F.col("weight") > 0, F.col("supply")).otherwise(0)
        )
        nodes_by_depth.insert(0, nodes)
        nodes = nodes.groupBy(*path[:depth]).agg(F.sum("supply").alias("supply"))
    budgets = materialize(
        _allocate_sibling_budgets(
            nodes_by_depth[0].withColumn("available", F.lit(total_budget)), path[:1]
        )
    )
    for depth in range(1, len(path)):
        parents = budgets.select(*path[:depth], F.col("budget").alias("available"))
        budgets = materialize(
            _allocate_sibling_budgets(
                join_group_aggregates(nodes_by_depth[depth], parents, path[:depth]),
                path[: depth + 1],
            )
        )
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Allocate budgets by water-filling: each sibling gets its weight times a common rate, capped at its supply.

    Siblings saturate in ascending order of supply / weight. Assuming that the first k are saturated gives a lower
    bound on the rate that is exact for the correct k, so the rate is the maximum over all k.
    """
    sibling_window = Window.partitionBy(*path[:-1])
    ascending_window = sibling_window.orderBy(
        F.try_divide("supply", "weight"), path[-1]
    )
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = sibling_window.orderBy(
        F.try_divide("supply", "weight").desc(), F.desc(path[-1])
    )
    remaining_budget = F.col("available") - F.zeroifnull(
        F.sum("supply").over(preceding_window)
    )
    rates = nodes.withColumn(
        "rate", F.try_divide(remaining_budget, F.sum("weight").over(descending_window))
    )
    exact_shares = rates.withColumn(
        "exact", F.least("supply", F.col("weight") * F.max("rate").over(sibling_window))
    )
    # Round the running total rather than each share, to preserve the sum.
    preceding_total = F.zeroifnull(F.sum("exact").over(preceding_window))
    budget = F.least(
        "supply",
        (F.round(preceding_total + F.col("exact")) - F.round(preceding_total)).cast(
            "long"
        ),
    )
    return exact_shares.withColumn("budget", budget)


@condensed
def _compute_leaf_cutoffs(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the ``cutoff`` below which a draw is included in the partial epoch.

    A leaf of n documents is aggregated into sqrt(n) ranges of the draw, and only the range in which the budget is
    exhausted is sorted.
    """
    path = mixture.path
    sizes = materialize(_compute_document_sizes(docs, mixture))
    leaves = (
        _compute_budgets(sizes, mixture)
        .where("budget > 0")
        .select(
            *path,
            F.expr("budget DIV tokens").alias("full_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            (2**_DRAW_BITS / F.sqrt("documents")).cast("long").alias("range_width"),
        )
    )
    draws = join_group_aggregates(sizes, leaves, path).withColumn(
        "draw", mixture.draw()
    )
    draws = draws.withColumn("range", F.expr("draw DIV range_width"))

    def compute_remaining_budget(df: DataFrame, group_column: str) -> DataFrame:
        """Sum sizes by `group_column`, and subtract the total size of the leaf's preceding groups from ``rest``."""
        group_sizes = df.groupBy(*path, "rest", group_column).agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy(*path).orderBy(group_column)
        ) - F.col("size")
        return group_sizes.withColumn("rest", F.col("rest") - preceding_size)

    boundary_range = (
        compute_remaining_budget(draws, "range")
        .where("0 < rest AND rest <= size")
        .drop("size")
    )
    candidates = compute_remaining_budget(
        join_group_aggregates(
            draws.drop("rest"), materialize(boundary_range), [*path, "range"]
        ),
        "draw",
    )
    max_included_draw = F.max(F.when(2 * F.col("rest") >= F.col("size"), F.col("draw")))
    cutoffs = candidates.groupBy(*path).agg(
        F.coalesce(max_included_draw + 1, F.min("draw")).alias("cutoff")
    )
    return join_group_aggregates(
        leaves.select(*path, "full_epochs"), materialize(cutoffs), path, "left"
    )
