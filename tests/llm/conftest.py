from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from wickline.llm.piece_model import PieceModel
from wickline.llm.queries import PIECE_MODEL
from wickline.llm.tokens import resolve_tokenizer_path

# Disable Hypothesis timing checks, which are unreliable while Spark is loading the machine.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from ``(doc_id, text)`` pairs."""

    def build_df(rows: Iterable[tuple]) -> DataFrame:
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        return spark.createDataFrame(table).repartition(3)

    return build_df


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
