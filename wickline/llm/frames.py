"""DataFrame helpers shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.arrays import WORKING_BYTES
from wickline.session import configured, materialize


class Corpus:
    """An input DataFrame with standardized column names, to avoid collisions with an operator's own columns.

    ``rows`` has ``id``, ``text`` and the remaining columns as ``other_N``.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str) -> None:
        limit_arrow_batches(docs.sparkSession)
        self._names = docs.columns
        internal_names = {
            self._names.index(id_column): "id",
            self._names.index(text_column): "text",
        }
        renamed_df = docs.toDF(
            *(
                internal_names.get(index, f"other_{index}")
                for index in range(len(self._names))
            )
        )
        self.rows = renamed_df.withColumn(
            "text", F.make_valid_utf8(F.col("text").cast("string"))
        )
        self.id_type = self.rows.schema["id"].dataType.simpleString()

    def restore(self, df: DataFrame, **extra_columns: Column) -> DataFrame:
        """Select the input columns still in ``df`` under their original names, followed by ``extra_columns``."""
        available_names = set(df.columns)
        original_columns = [
            F.col(internal_name).alias(name)
            for internal_name, name in zip(self.rows.columns, self._names, strict=True)
            if internal_name in available_names and name.lower() not in extra_columns
        ]
        return df.select(
            *original_columns,
            *(column.alias(name) for name, column in extra_columns.items()),
        )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each running task holds several copies of it off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * WORKING_BYTES)


def id_sort_keys() -> list[Column]:
    """Return struct fields that sort rows by ``id``, nulls last."""
    return [F.col("id").isNull().alias("unnamed"), F.col("id")]


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up its upstream shuffle files.

    A multi-step operator then only needs enough disk space for its largest step, rather than for all steps combined.
    """
    with configured(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)
