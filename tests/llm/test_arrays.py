"""Tests for the memory usage of a task processing a batch of texts."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa

from hearthline.llm.arrays import split_words, iter_text_slices
from tests.llm.support import random_text


def test_tokenizes_large_batch_with_bounded_memory():
    texts = pa.array([random_text(0, 200)] * 8000)
    tracemalloc.start()
    try:
        word_count = sum(
            len(split_words(chunk).codes) for chunk in iter_text_slices(texts)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert word_count == 200 * 8000
    assert peak_bytes < texts.nbytes / 2


def test_releases_unused_memory_after_batch(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert [chunk.to_pylist() for chunk in iter_text_slices(pa.array(["a", None]))] == [
        ["a", ""]
    ]
    pool.release_unused.assert_called_once()
