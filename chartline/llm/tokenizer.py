"""Fast, cached tokenization of text columns with a pretrained tokenizer.

A tokenizer first pre-tokenizes text into words, and no token spans two words. Texts are therefore
split at *safe boundaries*, where the tokenizer would split anyway, and only pieces missing from the
worker's cache are passed to the `tokenizers` library. The ids match those of the unsplit text.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from chartline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    slices_by_bytes,
)
from chartline.llm.frames import share
from chartline.llm.memo import MemoCache
from chartline.llm.memory import release_unused_memory

TOKEN_ID = np.dtype("<u4")

BATCH_BYTES = 1024 * 1024
MEMO_BYTES = 96 * 1024 * 1024

_CALL_BYTES = 16 * 1024
_PIECES_PER_TEXT = 32
_SEPARATOR = " ~"

# Covers every character class that tokenizers distinguish, to test whether splitting is safe.
_PROBE_CHARACTERS = "sB7.' \né\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}"

_CASE_FOLD_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")

_SPACE, _SOLID, _LETTER, _STOP = 1, 2, 3, 4


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a `tokenizers` JSON file and broadcast it as a ColumnTokenizer."""
    return share(spark, ColumnTokenizer(Path(path).read_text(encoding="utf-8")))


class ColumnTokenizer:
    """Encodes Arrow columns without special tokens, truncation or padding. Nulls count as empty.

    There are two kinds of safe boundary: before the whitespace character preceding a word, and
    between a letter and a punctuation mark. If splitting changes the output for a probe text,
    texts are encoded unsplit. If the tokenizer ignores case and line breaks, both are normalized
    up front to improve the cache hit rate.
    """

    def __init__(self, tokenizer_json: str):
        self._library = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = max(self._library.get_vocab().values()) + 1
        self._batch_bytes = BATCH_BYTES
        self._memo_bytes = MEMO_BYTES

        added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._kinds = _classify_bytes(added)
        probe = "".join(chain(*product(_PROBE_CHARACTERS, repeat=3)))
        added_token_probe = "".join(
            f"a\n\n{token}\n\na {token} a{token}." for token in added
        )
        self.cuts_texts = self._cuts_are_safe(probe + added_token_probe)
        folded_probe, *folded_added = (
            text.encode().translate(_CASE_FOLD_TABLE) for text in (probe, *added)
        )
        self.folds_texts = self._ids_of(probe) == self._ids_of(folded_probe.decode())
        # Case still affects added tokens and how a letter composes with a combining mark.
        self._unfoldable = [b"\xcc", b"\xcd", *folded_added]
        self._separator_ids = self._ids_of(_SEPARATOR)

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._memo_bytes)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its full id sequence."""
        data, offsets = to_byte_buffers(texts)
        id_offsets = np.zeros(len(offsets), np.int64)
        for splits, ids, indices in self._batches(data, offsets):
            lengths = np.diff(to_byte_buffers(ids)[1]) // TOKEN_ID.itemsize
            id_offsets += _tokens_before(
                offsets, splits, lengths_to_offsets(lengths[indices.to_numpy()])
            )
        return np.diff(id_offsets)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and their offsets."""
        data, offsets = to_byte_buffers(texts)
        id_offsets = np.zeros(len(offsets), np.int64)
        parts = [np.zeros(0, TOKEN_ID)]
        for splits, ids, indices in self._batches(data, offsets):
            part, piece_offsets = to_byte_buffers(ids.take(indices))
            id_offsets += (
                _tokens_before(offsets, splits, piece_offsets) // TOKEN_ID.itemsize
            )
            parts.append(part.view(TOKEN_ID))
        return np.insert(
            np.concatenate(parts), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _batches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        """Tokenize the bytes in batches of roughly equal size, which may end inside a long text.

        Yields the split offsets, the distinct pieces' token ids, and each piece's index into those.
        """
        # Workers are reused, and their allocators retain memory freed by earlier batches and jobs.
        release_unused_memory()
        pa.default_memory_pool().release_unused()
        start, window_size = 0, self._batch_bytes
        while start < len(data):
            window = data[start : start + window_size]
            is_split = (
                self._safe_cuts(window)
                if self.cuts_texts
                else np.zeros(len(window) + 1, bool)
            )
            text_ends = (
                offsets[(offsets > start) & (offsets <= start + len(window))] - start
            )
            # Trailing whitespace is not a boundary, even if the next text starts with a word.
            is_split[text_ends - 1] = False
            is_split[0] = is_split[text_ends] = True
            splits = np.flatnonzero(is_split)
            if len(splits) == 1:
                window_size *= 2
                continue
            pieces = to_binary_array(self._folded(window), splits).dictionary_encode()
            ids = self._memo.values_of(pieces.dictionary, self._encode_pieces)
            yield start + splits, ids, pieces.indices
            start = start + splits[-1]
            window_size = self._batch_bytes

    def _folded(self, data: np.ndarray) -> np.ndarray:
        if not self.folds_texts:
            return data
        folded = data.tobytes().translate(_CASE_FOLD_TABLE)
        is_safe = not any(unfoldable in folded for unfoldable in self._unfoldable)
        return np.frombuffer(folded, np.uint8) if is_safe else data

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, with one entry per byte plus one for the end."""
        classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (classes[:-1] == _SPACE) & (classes[1:] >= _SOLID)
        is_split[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
        return is_split

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, batching tokenizer calls by byte size."""
        data, offsets = to_byte_buffers(pieces)
        starts_word = self._safe_cuts(data)[offsets[:-1]] & (
            data[offsets[:-1]] <= ord(" ")
        )
        joinable = starts_word & (np.diff(offsets) > 1) & self.cuts_texts

        parts = [pa.array([], pa.binary())]
        for mask, encode in (
            (~joinable, self._encode_each),
            (joinable, self._encode_joined),
        ):
            subset = pieces.filter(mask)
            texts = subset.to_numpy(zero_copy_only=False)
            parts += [
                encode(texts[batch]) for batch in slices_by_bytes(subset, _CALL_BYTES)
            ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(joinable, kind="stable"))
        )

    def _encode_each(self, pieces: np.ndarray) -> pa.Array:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = [piece.decode(errors="replace") for piece in pieces]
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        return to_binary_array(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        )

    def _encode_joined(self, pieces: np.ndarray) -> pa.Array:
        """Encode word-initial pieces in concatenated chunks, delimited by a one-token separator.

        This is nearly twice as fast, but falls back to encoding pieces individually if any of
        them contains the separator token.
        """
        chunks = np.split(
            pieces, range(_PIECES_PER_TEXT, len(pieces), _PIECES_PER_TEXT)
        )
        texts = [_SEPARATOR.encode().join([*chunk, b""]) for chunk in chunks]
        ids = to_byte_buffers(self._encode_each(texts))[0].view(TOKEN_ID)
        ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(ends) != len(pieces):
            return self._encode_each(pieces)
        return to_binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _cuts_are_safe(self, text: str) -> bool:
        """Check that splitting a probe text leaves its pre-tokenized words and ids unchanged."""
        data = np.frombuffer(text.encode(), np.uint8)
        splits = np.unique([0, *np.flatnonzero(self._safe_cuts(data)), len(data)])
        pieces = to_binary_array(data, splits).cast(pa.string()).to_pylist()
        return all(
            tokenize(text) == list(chain.from_iterable(map(tokenize, pieces)))
            for tokenize in (self._words_of, self._ids_of)
        )

    def _words_of(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        splitter = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids


def _tokens_before(
    offsets: np.ndarray, splits: np.ndarray, prefix_sums: np.ndarray
) -> np.ndarray:
    """Return the batch's running total at each text offset, given the prefix sums per split."""
    return prefix_sums[np.searchsorted(splits, offsets.clip(splits[0], splits[-1]))]


def _classify_bytes(added: list[str]) -> bytes:
    """Build the byte class lookup table. A _SOLID byte always starts a non-whitespace character."""
    classes = np.zeros(256, np.uint8)
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    classes[0x21:0x7F] = classes[0xC3:0xE1] = classes[0xE4:0xF5] = _SOLID
    classes[ord("A") : ord("Z") + 1] = classes[ord("a") : ord("z") + 1] = _LETTER
    classes[list(b" \t\n\r")] = _SPACE
    classes[list(b'.,;:!?)"#$%&*')] = _STOP
    # Whitespace before an added token ends a separately tokenized segment and must not be split.
    classes[[token.encode()[0] for token in added if token]] = 0
    return classes.tobytes()
