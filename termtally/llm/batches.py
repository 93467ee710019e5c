"""Small helpers to run plain Python over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows taken from an Arrow batch at a time, and the text they may hold together.
SLICE_ROWS = 500
SLICE_BYTES = 8_000_000


def slices(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with little text each, so that memory stays low.

    A single row is never cut, however long its text.
    """
    start, size = 0, 0
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and (size + n > SLICE_BYTES or i - start >= SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    work: Callable[[], Callable[[list, list], list[list]]],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    as_bytes: bool = False,
) -> DataFrame:
    """Run a function over (ids, texts) where the rows are read.

    ``work()`` is called once in each task and returns a function from a list of ids and a
    list of texts (str, or UTF-8 bytes with ``as_bytes``; null is None) to the output
    columns in the order of ``schema``.  Other columns of ``docs`` are not read.
    """
    kinds = docs.sparkSession.createDataFrame([], schema).schema
    text = F.col(text_column).cast("string")
    source = docs.select(
        F.col(id_column).alias("id"), (text.cast("binary") if as_bytes else text).alias("text")
    )

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this process left
        do = work()
        for batch in batches:
            for part in slices(batch):
                columns = do(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow
                )

    return source.mapInArrow(run, kinds)
