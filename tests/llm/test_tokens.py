"""Test that a Python worker does not leak memory across tokenization tasks."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa

from hearthline.llm.arrays import iter_text_slices
from hearthline.llm.queries import TOKENIZER_FILE
from hearthline.llm.tokens import _WordEncoder
from tests.llm.support import random_text


def resident_bytes_after_a_task(seed):
    encoder = _WordEncoder(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text("utf-8")
    )
    for text_slice in iter_text_slices(pa.array([random_text(seed, 12_000)])):
        encoder.encode(text_slice)
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def test_worker_memory_stays_bounded_across_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_bytes = list(pool.map(resident_bytes_after_a_task, range(14)))
    assert rss_bytes[-1] - rss_bytes[3] < 12 << 20
