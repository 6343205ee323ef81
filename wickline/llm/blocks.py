"""Write-once block storage that avoids shuffling document text.

Most operators compute a small per-document result from the whole corpus and then join it back to the text. A regular
join would shuffle the corpus. Instead, rows are stored in compressed blocks of bounded size, bucketed by block id,
so Spark shuffles only the small side of the join. A row's location, ``(block, row)``, also serves as a unique key
when ids are null or duplicated, and is stable across task retries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import RowWeightFn, rebatch, release_memory, row_bytes
from wickline.session import create_scratch_folder

BLOCK_BYTES = 8 << 20
ROW_LOCATION_COLUMNS = ("block", "row")

Columns = dict[str, object]


class BlockStore:
    """Stores ``rows`` in blocks with a total row weight of about ``budget`` each. Requires a ``text`` column."""

    def __init__(
        self,
        rows: DataFrame,
        budget: int = BLOCK_BYTES,
        weight_fn: RowWeightFn = row_bytes,
    ) -> None:
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in rebatch(batches, budget, weight_fn):
                weight = sum(
                    int(weight_fn(batch).sum()) for batch in table.to_batches()
                )
                yield pa.record_batch(
                    {"weight": [weight], "content": [_compress(table)]}
                )

        self._schema = rows.schema
        blocks_df = rows.mapInArrow(pack_blocks, "weight long, content binary")
        self._stored = _materialize_bucketed(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )

    def weight(self) -> int:
        """Return the total weight of all blocks."""
        return self._stored.agg(F.sum("weight")).first()[0] or 0

    def scan(self, block_fn: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``block_fn`` to each block's rows and prepend a ``block`` column to the result."""
        spark_schema, to_table = _prepare_result_schema(schema)

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"], batch["content"], strict=True
                ):
                    yield from to_table(
                        block_id, block_fn(_decompress(block_id, content))
                    ).to_batches()

        return self._stored.select("block", "content").mapInArrow(
            process_blocks, spark_schema
        )

    def meet(
        self,
        annotations_df: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`scan`, but cogroup on ``block`` so ``block_fn`` also receives that block's annotations."""
        spark_schema, to_table = _prepare_result_schema(schema)

        def process_cogroup(
            stored_block: pa.Table, block_annotations: pa.Table
        ) -> pa.Table:
            block_id = stored_block["block"][0]
            return to_table(
                block_id,
                block_fn(
                    _decompress(block_id, stored_block["content"][0]), block_annotations
                ),
            )

        grouped_blocks = self._stored.select("block", "content").groupBy("block")
        return grouped_blocks.cogroup(annotations_df.groupBy("block")).applyInArrow(
            process_cogroup, spark_schema
        )

    def attach(
        self, annotations_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Left-join the stored rows to at most one annotation per ``(block, row)``.

        If ``columns`` is given, only those stored columns are returned alongside the annotations.
        """
        left_columns = list(columns or self._schema.names)
        right_columns = [
            name for name in annotations_df.columns if name not in ROW_LOCATION_COLUMNS
        ]
        schema = StructType(
            [
                *(self._schema[name] for name in left_columns),
                *(annotations_df.schema[name] for name in right_columns),
            ]
        )

        def join_block(rows: pa.Table, block_annotations: pa.Table) -> Columns:
            matched = block_annotations.take(
                pc.index_in(
                    np.arange(len(rows), dtype=np.int32),
                    block_annotations["row"].combine_chunks(),
                )
            )
            return {name: rows[name] for name in left_columns} | {
                name: matched[name] for name in right_columns
            }

        return self.meet(annotations_df, join_block, schema.toNullable().toDDL()).drop(
            "block"
        )


def get_block_id(rows: pa.Table) -> int:
    """Return the block id from the metadata of a table passed to a block callback."""
    return int(rows.schema.metadata[b"block"])


def _materialize_bucketed(blocks_df: DataFrame) -> DataFrame:
    """Write the blocks as a bucketed Parquet table and read it back.

    Spark keeps bucketing metadata only in its catalog, so the table stays registered until the read is resolved.
    """
    spark = blocks_df.sparkSession
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    table_name = f"wickline_blocks_{uuid.uuid4().hex}"
    writer = blocks_df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), "block"
    )
    options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled": False,
    }
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_folder(spark, 'blocks')}/rows",
        **options,
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _compress(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _decompress(block_id: pa.Scalar, content: pa.BinaryScalar) -> pa.Table:
    release_memory()
    rows = pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    return rows.replace_schema_metadata({"block": str(block_id)})


def _prepare_result_schema(
    schema: str,
) -> tuple[StructType, Callable[[pa.Scalar, Columns], pa.Table]]:
    spark_schema = StructType.fromDDL(f"block long, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def to_table(block_id: pa.Scalar, columns: Columns) -> pa.Table:
        release_memory()
        num_rows = len(next(iter(columns.values())))
        return pa.table(
            {"block": pa.repeat(block_id, num_rows), **columns}, arrow_schema
        )

    return spark_schema, to_table
