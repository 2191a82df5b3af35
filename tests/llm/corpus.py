"""Helpers for building small test corpora. All words, texts, hosts and vectors are synthetic."""

import os
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# Column names used by the operators, added to test inputs to expose name collisions.
CLASHING_NAMES = """
    id row doc lot score kept count size start end length rank bucket fingerprint component_id
    spans pass block target taken toxic host path verdict cell shard filters content _salt
""".split()

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu va".split()
_FUNCTION_WORDS = "the of and to in is that for it with".split()


def words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` random words, about 25% of which are stop words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_text(rng: Random, count: int) -> str:
    """Generate a text of ``count`` random words, grouped into sentences."""
    tokens = words(rng, count)
    sentences = (" ".join(tokens[start : start + 11]) for start in range(0, count, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a multi-partition DataFrame with extra ``CLASHING_NAMES`` columns.

    Rows may omit trailing values, which default to null.
    """
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS, enumerate(texts))


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
