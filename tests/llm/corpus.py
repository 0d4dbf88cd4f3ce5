"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from hireloom.llm.tables import WORD_PATTERN

# Names that collide with the operators' internal columns, plus some that need escaping.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "salt",
    "key",
    "path",
    "line",
    "Matches",
    "digest",
    "a.b",
    "back`tick",
]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def records(df):
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def tokenize(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_words(rng: random.Random, num_words, vocab_size=5_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def edited(rng: random.Random, items, num_edits, alphabet):
    """Return a copy of a list with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        index = rng.randrange(len(items) + 1)
        items[index : index + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return items
