"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa te vo zu é ön th ing".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İstanbul ΣΑΣ 漢字 🙂 é",
    "a b  c\x1cd\x0be\x00f",
    "same",
    "same",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        return (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            + rng.choices(["", ",", "."], [10, 1, 1])[0]
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_columns: Iterable[str] = (),
    partitions: int = 3,
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, with dummy ``extra_columns`` for testing name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )
    return docs.withColumns({name: lit("unrelated") for name in extra_columns})


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
