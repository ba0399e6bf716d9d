"""Test that Python workers have low per-batch memory overhead and return freed memory to the OS."""

import resource
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from tiffin.llm import texts
from tiffin.llm.bpe_model import WordSplitter
from tiffin.llm.minhash import MultiIndex

MB = 2**20


def measure_peak_memory(func, *args):
    """Call `func` and return its result with the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()


def test_memory_is_released_to_os_after_each_block():
    for _ in texts.blocks([pa.record_batch({"text": ["one block"]})]):
        columns = [pa.repeat(1, MB // 8) for _ in range(128)]
        peak_rss = get_rss_bytes()
        columns.clear()
    assert peak_rss - get_rss_bytes() > 96 * MB


def test_word_splitter_does_not_materialize_all_chunks_as_python_strings():
    splitter = WordSplitter(r"\w+|[^\s\w]", ())
    expected = [[f"w{n}", *"!" * (n % 3)] for n in range(200_000)]
    chunks = pa.array(["".join(words) for words in expected])
    (words, offsets), peak_bytes = measure_peak_memory(splitter.split, chunks)
    assert texts.as_lists(words, offsets).to_pylist() == expected
    assert texts.as_lists(*splitter.split(chunks[:0])).to_pylist() == []
    assert peak_bytes < 12 * MB


def test_large_tile_does_not_expand_all_signatures_at_once():
    index, rows = MultiIndex(), np.arange(14_000)
    symbols = np.random.default_rng(0).integers(
        2**index.bits, size=(len(rows), index.length)
    )
    keys = index.keys(symbols)
    key_indices = rows % keys.shape[1]
    chunks, peak_bytes = measure_peak_memory(
        index.chunks_of, keys[rows, key_indices], index.pack(symbols)
    )
    assert (chunks == key_indices % index.chunks).all()
    assert peak_bytes < 12 * MB
