"""Handing documents to tasks, and bringing decisions about them back to their rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showtally.llm.ragged import lengths_to_offsets, segment_sums
from showtally.operators.batches import with_small_batches
from showtally.operators.joins import broadcast_if_small

SLICE_BYTES = 4 << 20

# For steps that keep several numbers for every word, which take some twenty times the text's bytes.
WORD_SLICE_BYTES = 1 << 20

# Narrow rows cost far more than their bytes, so a slice with this many takes no further batch.
_SLICE_ROWS = 10_000


def sanitized_text() -> Column:
    """The column `text`, with null as the empty text and malformed UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Only `doc_id`, the `whole_text` and any further columns named."""
    return docs.select(col("doc_id").cast("long"), sanitized_text(), *more)


def row_key() -> Column:
    """A 64-bit name for a document, which also tells apart rows with a null or repeated id."""
    text = col("text").cast("string")
    return xxhash64(col("doc_id").cast("long"), text.isNull(), text).alias("row_key")


def document_sort_key() -> Column:
    """Orders rows of `doc_id` and `row_key` by id, with null ids last."""
    return F.struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of `doc_id` as text leaves this remainder. False for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it.

    A named column would not do: the optimizer inlines it into filters and lambdas, where a whole
    text would be split again for each of its words.
    """
    return transform(array(value), body)[0]


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute`, which returns the columns of `schema`, to slices of the rows.

    A slice has about `slice_bytes` and at least one row, so a task's working memory follows the
    longest text and not the size of its partition. To that end the rows come `in_small_batches`.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches, slice_bytes):
            yield pa.record_batch(list(compute(batch)), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return with_small_batches(rows).mapInArrow(apply, struct)


def _iter_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Batches are cut or joined, so a step that gains by large slices needs no large batches."""
    held, room = [], size
    for batch in batches:
        offsets = lengths_to_offsets(sum(map(_cell_bytes, batch.columns)))
        start = 0
        while start < len(batch):
            end = min(np.searchsorted(offsets, offsets[start] + room), len(batch))
            held.append(batch.slice(start, end - start))
            room = room - (offsets[end] - offsets[start])
            start = end
            if room <= 0 or sum(map(len, held)) >= _SLICE_ROWS:
                full, held, room = _concat_batches(held), [], size
                yield full
    if held:
        yield _concat_batches(held)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(batches) == 1:
        return batches[0]
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def _cell_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.broadcast_to(8, len(column))
    if pa.types.is_struct(column.type):
        return sum(map(_cell_bytes, column.flatten()))
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return segment_sums(_cell_bytes(column.flatten()), lengths_to_offsets(lengths))
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def join_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add `text` to a stored table that names documents by `row_key`."""
    return docs.select(row_key(), sanitized_text()).join(
        broadcast_if_small(wanted), "row_key"
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose `row_key` is not in the stored table."""
    key = unique_column_name(docs, "row_key")
    listed = broadcast_if_small(unwanted.select(col("row_key").alias(key)))
    return docs.join(listed, row_key() == col(key), "left_anti")


def deduplicate_by_row_key(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keep only one of the rows with each `row_key` in the stored table `repeated`."""
    if repeated.isEmpty():
        return docs
    key = unique_column_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    listed = broadcast_if_small(repeated.select(col("row_key").alias(key)))
    singles = keyed.join(listed, key, "left_semi").dropDuplicates([key])
    return keyed.join(listed, key, "left_anti").union(singles).drop(key)
