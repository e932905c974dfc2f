"""Synthetic test texts: random documents, near-duplicates and edge-case strings."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO\x0bthree\x0c",
    "one two three",
    "É é İ ß\u00a0no-break\u2003em\u3000wide \x1c\x85 \ufeffmark",
    "😀 日本語のテキスト 𝔘𝔫𝔦 \x00 nul",
    "it's they'll  'quoted' \n\n  indented,\r\nlines. 12 345.6 a.b,c",
    "before  <|endoftext|> after <s> <0x41> ▁",
]

# Column names the operators use internally, for testing name collisions.
_INTERNAL_COLUMN_NAMES = (
    "id row a b node vector copies score rank host path rule verdict spans n_tokens learned toxic piece start"
    " sequence_id offset draw epoch size level_0 identity weight budget component_id kept _salt"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )
