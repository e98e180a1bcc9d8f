"""Tests for stripping markup from batches of HTML pages."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from hamsift.functions import markup


def test_strip_markup_does_not_materialize_batch_as_python_strings():
    # The pages are synthetic test data.
    texts = [f"{i} \N{SNOWMAN} " + "word " * 400 for i in range(2000)]
    pages = pa.array([None, "", *(f"<p>{text}</p>" for text in texts)])
    tracemalloc.start()
    try:
        actual, (_, peak) = (
            markup._strip_markup_batch(pages),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == [None, "", *texts] and peak < pages.nbytes / 4
    assert markup._strip_markup_batch(pages[:0]).equals(pages[:0])
