"""Apply vectorized functions to a text column in size-bounded blocks of whole texts."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_SIZE = 1_000_000

_BLOCKS_PER_SORT = 8


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name), F.lit("")))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, e.g. [2, 3] -> [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_blocks(sizes: Sequence[int], max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `max_size`. Oversized items get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def annotate(
    docs: DataFrame,
    text_col: str,
    block_fn: Callable[[list[str]], Mapping[str, Sequence]],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in `schema`, which `block_fn` returns by name for each block of texts.

    Only the text column is sent to Python and there is no shuffle. Worker memory scales with the larger
    of `block_size` and the longest text, not with partition size. Nearby texts of similar length are
    grouped into a block to reduce wasted steps in code that processes them in lockstep.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_type))

    def process_block(texts: pa.Array) -> pa.Array:
        outputs = block_fn(texts.to_pylist())
        arrays = [pa.array(outputs[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(output_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).to_numpy()
            for sort_window in iter_blocks(sizes, _BLOCKS_PER_SORT * block_size):
                order = sort_window.start + np.argsort(
                    sizes[sort_window], kind="stable"
                )
                results = [
                    process_block(batch.take(order[block]))
                    for block in iter_blocks(sizes[order], block_size)
                ]
                yield pa.concat_arrays(results).take(np.argsort(order))
            pa.default_memory_pool().release_unused()

    temp_col = f"_{uuid.uuid4().hex}"
    annotated = docs.withColumn(temp_col, process_batches(sanitize_text(text_col)))
    return (
        annotated.drop(*output_type.names).select("*", f"{temp_col}.*").drop(temp_col)
    )
