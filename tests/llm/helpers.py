"""Helpers for generating synthetic text, reading sample tables and inspecting results."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeilmnorstué", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def prose(seed: object, count: int) -> str:
    return " ".join(random_words(random.Random(seed), count))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_sample_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def run_sql(query: str, input_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        if (path := Path(input_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection.sql(query).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
