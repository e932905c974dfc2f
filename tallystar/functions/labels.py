"""Column expressions for formatting and sorting names, identifiers and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    return F.concat_ws(" ", first, last)


def collation_key(text: ColumnOrName) -> Column:
    """Return a case-insensitive sort key that orders accented letters next to their base letters."""
    return F.collate(text, "UNICODE_CI")


def label_sort_key(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return a sort key that follows the order of `labels`, with unlisted labels last."""
    position = F.array_position(F.lit(list(labels)), column(label))
    return F.when(position > 0, position).otherwise(len(labels) + 1)


def padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Return `prefix` followed by `number`, zero-padded to at least `width` digits and never truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))


def rate_label(successes: ColumnOrName, trials: ColumnOrName) -> Column:
    """Format a rate like a batting average, truncated exactly to three decimals: 2 of 3 is ``.666``."""
    return padded_id(
        ".",
        F.call_function("div", column(successes).cast("decimal(19,0)") * 1000, trials),
        3,
    )


def bucket_label(
    value: ColumnOrName, bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bound greater than `value`, or the last label if there is none."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("there must be one more label than bounds")
    value = column(value)
    label = F.lit(labels[-1])
    for bound, name in reversed(list(zip(bounds, labels))):
        label = F.when(value < bound, name).otherwise(label)
    return label


def map_lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], *, strict: bool = False
) -> Column:
    """Look up `key` in a small literal map. An unknown key returns null, or fails the job if `strict` is set."""
    key = column(key)
    value = F.try_element_at(
        F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry]), key
    )
    if not strict:
        return value
    return F.when(key.isin(*mapping), value).otherwise(
        F.raise_error(F.format_string("unknown key: %s", key))
    )
