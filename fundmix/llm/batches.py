"""Run vectorized code in Spark tasks on blocks of rows with a bounded size in bytes."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundmix.llm.ragged import slice_by_budget

# Keep blocks small: intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 1_500_000


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that split strings or ID lists into blocks. An oversized value gets its own block."""
    if pa.types.is_list(values.type):
        return slice_by_budget(4 * pc.list_value_length(values).to_numpy(), block_bytes)
    return slice_by_budget(pc.binary_length(values).to_numpy(), block_bytes)


def add_batch_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each block of ``source`` values.

    Only ``source`` is sent to Python workers, with no shuffle. The new columns replace any of the same name.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch, block_bytes):
                columns = zip(func(batch[block]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Wrap the UDF in explode() so it runs once. In a plain projection, a filter on its result would re-evaluate it.
    result_col = temp_column_name()
    with_result = df.withColumn(result_col, F.explode(F.array(process_blocks(source))))
    return (
        with_result.drop(*result_type.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    payload_col: str,
) -> DataFrame:
    """Apply ``func(batch, bounds)`` to batches of complete groups, which scales to millions of small groups.

    The caller must limit the group size. Each call receives roughly ``BLOCK_BYTES`` of ``payload_col`` data.
    """

    def process_complete_groups(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        end_offsets = np.cumsum(
            pc.binary_length(batch[payload_col]).to_numpy(), dtype=np.int64
        )
        for block in slice_by_budget(
            np.diff(end_offsets[bounds[1:] - 1], prepend=0), BLOCK_BYTES
        ):
            block_bounds = bounds[block.start : block.stop + 1]
            yield func(
                batch[block_bounds[0] : block_bounds[-1]],
                block_bounds - block_bounds[0],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_starts = np.flatnonzero(np.concatenate([[True], key_changed]))
            yield from process_complete_groups(batch, group_starts)
            pending = [batch[group_starts[-1] :]]
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *sort_cols)
        .mapInArrow(process_partition, schema)
    )
