"""Synthetic documents and naive reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.sources.inputs import create_local_dataframe

# Synthetic edge cases: null, empty and blank texts, unusual whitespace, control characters and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nTwo  words\n",
    "no break em\x1cfile\x85next \x00 nul",
    "ΟΔΟΣ İstanbul STRAẞE é ́ ﬁ 日本語のテキスト 😀👩‍👩‍👧 ▁ � \U0010ffff",
    "it's they'RE 12345 ٣٤ x² <unk> <s> <|endoftext|> \\n",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, nearly all of them unique."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with tagged placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit-{tag}-{position}"
    return " ".join(words)


def create_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return create_local_dataframe(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return docs.withColumns(
        {name: F.lit(f"my {name}") for name in (*names, "odd.name here")}
    )


def assert_conflicting_columns_preserved(rows: Iterable[Mapping], *names: str) -> None:
    assert all(
        row[name] == f"my {name}" for row in rows for name in (*names, "odd.name here")
    )


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_rows(
    texts: Mapping[int, str | None], threshold: str
) -> list[tuple]:
    """Return (doc_id, shingle count, cluster id, keep flag) using exact Jaccard similarity on pairs sharing a shingle."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(threshold) * len(shingle_sets[a] | shingle_sets[b])
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    )


def remove_duplicate_windows(
    texts: Mapping[int, str | None], window: int
) -> dict[int, list[str]]:
    """Return each document's words after removing windows that also occur in a document with a smaller id."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        doc_windows = sliding_windows(words, window)
        removed_positions = {
            start + offset
            for start, passage in enumerate(doc_windows)
            if passage in seen
            for offset in range(window)
        }
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(doc_windows)
    return remaining_words
