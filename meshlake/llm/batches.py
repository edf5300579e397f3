"""Helpers for functions that Spark runs over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows and text bytes handled at once. Working arrays take some 50 bytes per byte of text, so this bounds a
# task's memory whatever the number of rows in an Arrow batch; a longer document is a slice of its own.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 1_000


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut batches into runs of at most SLICE_ROWS rows and ``max_bytes`` of text (or one row), with
    their texts."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right"))))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def table_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of ``columns`` (arrays, NumPy arrays or lists) in the order and types of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type) for f, c in ((f, columns[f.name]) for f in schema)],
        schema=schema,
    )


def ragged(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """A list array whose row i holds ``values`` from the end of row i - 1 up to ``ends[i]``."""
    return pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(values))


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers among ``values`` in ascending order; faster than NumPy's own on large arrays."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
