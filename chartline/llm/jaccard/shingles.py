"""Convert texts to sets of word shingles.

Texts are tokenized on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
width produces a single shingle of all its words. A text with no words produces no shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    splitmix64,
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets concatenated into a flat array, each deduplicated and sorted ascending."""

    elements: np.ndarray
    sizes: np.ndarray


def hashed_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Encode shingles as 64-bit hashes that are consistent across tasks."""
    windows = _WordWindows(texts, width)
    vocab = windows.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    hashes = np.uint64(0)
    for words in windows.columns(np.append(word_hashes, np.uint64(0))):
        hashes = hashes * np.uint64(0xD1342543DE82EF95) + words
    return windows.sets(splitmix64(hashes))


def numbered_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Encode shingles as small integer IDs that are equal if and only if all their words match."""
    windows = _WordWindows(texts, width)
    vocab_size = len(windows.spellings) + 1
    shingle_ids = 0
    for word_ids in windows.columns(np.arange(vocab_size)):
        shingle_ids, _ = pd.factorize(shingle_ids * vocab_size + word_ids)
    return windows.sets(shingle_ids)


class _WordWindows:
    """Sliding windows over the concatenated words of all texts, with short texts padded."""

    def __init__(self, texts: pa.Array, width: int):
        tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = tokenized.flatten().dictionary_encode()
        self.spellings = words.dictionary
        self._width = width

        word_ids = words.indices.to_numpy()
        is_word = word_ids != words.dictionary.index("").as_py()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(tokenized.value_lengths().to_numpy())
        ]
        word_counts = np.diff(offsets)
        pad_counts = np.maximum(width - word_counts, 0) * (word_counts > 0)
        self._numbers = np.insert(
            word_ids[is_word], np.repeat(offsets[1:], pad_counts), len(self.spellings)
        )
        self._firsts = lengths_to_offsets(word_counts + pad_counts)[:-1]
        self._counts = np.maximum(word_counts + pad_counts - width + 1, 0)

    def columns(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the mapped values for the first word of every window, then the second, and so on."""
        values = word_values.take(self._numbers)
        num_windows = max(len(values) - self._width + 1, 0)
        return (values[shift : shift + num_windows] for shift in range(self._width))

    def sets(self, window_values: np.ndarray) -> ShingleSets:
        """Collect each text's distinct window values, skipping windows that span multiple texts."""
        elements = window_values.take(concat_ranges(self._firsts, self._counts))
        for start, end in pairwise(lengths_to_offsets(self._counts).tolist()):
            elements[start:end].sort()
        text_ids = lengths_to_run_ids(self._counts)
        distinct = run_starts(text_ids, elements)
        return ShingleSets(
            elements[distinct],
            np.bincount(text_ids[distinct], minlength=len(self._counts)),
        )
