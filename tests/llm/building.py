"""Builders for test corpora and embeddings, plus brute-force references. All text is synthetic."""

import random
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import frame

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "text_hash",
    "rank",
    "pos",
    "line",
    "count",
    "key",
    "value",
    "odd.name",
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build one document per text, with IDs starting at 0 and rows in reverse order."""
    return frame(spark, DOCUMENTS_DDL, list(enumerate(texts))[::-1])


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def keeps_clashing_columns(row: Mapping) -> bool:
    return all(row[name] == "own" for name in CONFLICTING_COLUMNS)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta ri mon es la du ken o sa vi",
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def compute_degrees_and_components(
    items: Mapping, are_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs to map each ID to its degree and its connected component's minimum ID."""
    neighbours = {key: set() for key in items}
    for a, b in combinations(items, 2):
        if are_linked(items[a], items[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key] = root
                stack += neighbours[key]
    return {key: (len(neighbours[key]), component_ids[key]) for key in items}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
