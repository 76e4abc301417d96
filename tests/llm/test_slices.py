from random import Random

import pyarrow as pa

from showtally.llm.documents import _iter_slices, map_slices
from showtally.operators.batches import with_small_batches

_VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


def _create_ten_megabyte_df(spark):
    df = spark.newSession().range(2500, numPartitions=1)
    return df.selectExpr("lpad(string(id), 4000, 'x') AS text")


def test_arrow_batches_are_limited_to_about_two_megabytes(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    batch_sizes = (
        with_small_batches(_create_ten_megabyte_df(spark))
        .mapInArrow(get_batch_sizes, "size long")
        .collect()
    )
    assert max(row.size for row in batch_sizes) < 2_200_000


def test_slice_size_can_exceed_arrow_batch_size(spark):
    row_counts = map_slices(
        _create_ten_megabyte_df(spark),
        lambda batch: [[len(batch)]],
        "rows long",
        8_000_000,
    )
    assert [row.rows for row in row_counts.collect()] == [2000, 500]


def test_slices_preserve_rows_in_order_and_split_at_size_threshold():
    rng = Random(33)
    texts = [rng.choice([None, "", "ab", "c" * 7, "d" * 90]) for _ in range(500)]
    full_batch = pa.record_batch({"text": texts})
    batches = [
        full_batch[:0],
        *(full_batch[start : start + 9] for start in range(0, len(texts), 9)),
    ]
    for size in (1, 50, 1000):
        slices = [batch["text"].to_pylist() for batch in _iter_slices(batches, size)]
        assert [text for slice_texts in slices for text in slice_texts] == texts
        lengths = [[len(text or "") for text in slice_texts] for slice_texts in slices]
        assert all(sum(text_lengths[:-1]) < size for text_lengths in lengths)
        assert all(sum(text_lengths) >= size for text_lengths in lengths[:-1])


def test_vectored_reads_are_disabled_unless_explicitly_enabled(spark):
    default_session = spark.newSession()
    enabled_session = spark.newSession()
    enabled_session.conf.set(_VECTORED_IO_KEY, "true")
    for session in (default_session, enabled_session):
        with_small_batches(session.range(1))
    assert (
        default_session.conf.get(_VECTORED_IO_KEY),
        enabled_session.conf.get(_VECTORED_IO_KEY),
    ) == ("false", "true")
