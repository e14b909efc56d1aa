"""Helpers for building small test corpora. All texts here are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import make_df

# Texts that are empty, have no words or letters, or contain easily mishandled characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12345 !!! 678",
    "\ufeffÉcole İstanbul\u00a0STRASSE ß\x1c\x85 \x00 日本語のテキスト 😀😀 e\u0301\r\n",
    "it's  we'LL <|endoftext|>\n\n  don't   ",
]


def table(spark, records, schema_ddl: str):
    return make_df(spark, records, StructType.fromDDL(schema_ddl))


def documents(spark, texts):
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def read_sample_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_table(folder, name: str, records: list[dict], schema: pa.Schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(records, schema), os.path.join(folder, f"{name}.parquet")
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("etaoinshrd", k=rng.randint(2, 8))) for _ in range(count)
    ]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
