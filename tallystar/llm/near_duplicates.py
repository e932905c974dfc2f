"""Near-duplicate document detection using a chosen-path similarity join on word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.chosen_path import find_spanning_edges
from tallystar.llm.components import connected_components, with_component_id
from tallystar.llm.shingles import compute_minhash_sketches
from tallystar.llm.subtrees import ForestConfig
from tallystar.llm.words import prepare_texts, limit_arrow_batch_size
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import condensed, materialize


@condensed
def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_size: int = 32,
    task_shingles: int = 2_000_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and a ``kept`` flag marking its group's minimum id.

    Each text is split on ASCII whitespace, with A-Z lowercased, and represented as its set of shingles of
    `shingle_words` words; a shorter text is a single shingle. Two documents share an edge if their Jaccard similarity
    is at least `threshold`, and ``component_id`` is the minimum id in the connected component. Every edge is verified
    on the full shingle sets. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability.

    Identical shingle sets are deduplicated first, so exact duplicates need no comparisons. Tree nodes with up to
    `leaf_size` documents are compared exhaustively, and a task holds about `task_shingles` shingles at a time,
    regardless of group size.

    Texts are not truncated. A null or blank text has no shingles and no edges. Rows that share an id are treated as
    one document that can match on any of its texts, and all of them are returned. A row with a null id has no
    component and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not (
        0 < threshold <= 1
        and 0 < recall < 1
        and min(shingle_words, leaf_size, task_shingles) >= 1
    ):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and all sizes positive"
        )
    forest_config = ForestConfig(
        shingle_words, threshold, recall, leaf_size, task_shingles, seed
    )
    texts = prepare_texts(docs, id_column, text_column)

    with limit_arrow_batch_size(docs.sparkSession):
        sketches = materialize(compute_minhash_sketches(texts, shingle_words, seed))
        distinct_sketches, exact_edges = _deduplicate_shingle_sets(
            sketches.where("id IS NOT NULL AND n_shingles > 0")
        )
        components = connected_components(
            exact_edges.unionByName(
                find_spanning_edges(distinct_sketches, texts, forest_config)
            )
        )
    return with_component_id(sketches.select("id", "n_shingles"), components).select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        F.expr("id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups` with all their columns, one row per non-null id."""
    groups = near_duplicate_groups(docs, id_column=id_column, **options)
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    unique_by_id = (
        rows.where("id IS NOT NULL").withColumn("place", row_number).where("place = 1")
    )
    deduplicated = unique_by_id.join(
        groups.where("NOT kept").select(F.col(id_column).alias("id")).distinct(),
        "id",
        "left_anti",
    )
    return (
        deduplicated.select("row")
        .unionAll(rows.where("id IS NULL").select("row"))
        .select("row.*")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its minimum id, and edges from that id to its duplicates."""
    distinct_sketches = materialize(
        sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("id").alias("id"), (F.count("*") > 1).alias("copied")
        )
    )
    canonical_ids = materialize(
        distinct_sketches.where("copied").select("fingerprint", F.col("id").alias("a"))
    )
    edges = lookup_join(
        sketches.select("fingerprint", F.col("id").alias("b")),
        canonical_ids,
        "fingerprint",
    )
    return distinct_sketches.select("id", "n_shingles", "signature"), edges.select(
        "a", "b"
    )
