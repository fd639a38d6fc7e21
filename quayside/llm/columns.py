"""Columns of Arrow batches as Python values, and the other way round."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

MAX_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                max_bytes: int = MAX_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices of about ``max_bytes`` of text, with each text's UTF-8 bytes.

    A null text gives no bytes. One longer text makes a slice of its own, so memory follows
    the longest text and not the number of rows that arrive together.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        start, size, texts = 0, 0, []
        for row, value in enumerate(column):
            value = value.as_py() or b""
            if texts and size + len(value) > max_bytes:
                yield batch.slice(start, row - start), texts
                start, size, texts = row, 0, []
            texts.append(value)
            size += len(value)
        if texts:
            yield batch.slice(start), texts
