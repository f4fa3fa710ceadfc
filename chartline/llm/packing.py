"""Pack documents into training sequences using the minimum bin slack heuristic.

Follows Gupta and Ho (1999), with each context window seeded by the longest buffered piece as
proposed by Fleszar and Hindi (2002).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chartline.llm.arrays import slices_by_bytes
from chartline.llm.tokenizer import (
    BATCH_BYTES,
    TOKEN_ID,
    ColumnTokenizer,
    broadcast_tokenizer,
)

_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    capacity: the sequence length in tokens.
    end_id: the end-of-document token id, appended to each document.
    pad_id: the padding token id.
    max_padding: the fraction of padding allowed before a document is split to fill the sequence.
    pool_sequences: the size of each task's buffer of candidate pieces, measured in sequences.
    """

    capacity: int
    end_id: int
    pad_id: int = 0
    max_padding: float = 0.01
    pool_sequences: int = 1024

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.pool_sequences < 1
            or not 0 <= self.max_padding <= 1
        ):
            raise ValueError(
                "capacity and pool_sequences must be positive, max_padding a share"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning sequence_id, n_tokens, input_ids and pieces.

    input_ids are little-endian unsigned 32-bit integers, padded to the capacity unless n_tokens is
    a power of two. Each piece records its doc_id, the document's token count (doc_tokens), its
    `start` in the document, its `length`, and its `offset` in the sequence. Every token belongs to
    exactly one piece.

    Partitions are packed independently, so tokens are never shuffled or persisted and any upstream
    source mix is preserved. Only a partition's last sequence can exceed max_padding. Output is
    deterministic for the same rows and partitioning; sequence ids are unique but not consecutive.

    A null or empty text produces only end_id. A text longer than the capacity is split into full
    sequences, and the remainder is packed like a short text. Equal-length pieces are packed in
    FIFO order. Duplicate rows are each packed, and null ids are preserved. Other columns are
    ignored regardless of name. Empty input produces no sequences.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts_df = docs.select(id_column, col(text_column).cast("string")).toDF(
        "doc_id", "text"
    )
    schema = _sequence_schema(texts_df.schema["doc_id"].dataType)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for window in fill_windows(
            _tokenize_batches(batches, tokenizer.value, config.end_id), config
        ):
            rows.append(_build_sequence(window, config))
            if len(rows) == _SEQUENCES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sequences_df = texts_df.mapInArrow(pack_partition, schema)
    return sequences_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of one document's token ids."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = replace(self, start=self.start + length, ids=self.ids[length:])
        return replace(self, ids=self.ids[:length]), remainder


def fill_windows(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into context windows using a bounded pool of candidates."""
    pool = _PiecePool()
    for piece in documents:
        while len(piece.ids) > config.capacity:
            full_piece, piece = piece.cut(config.capacity)
            yield [full_piece]
        pool.add(piece)
        if pool.tokens >= config.pool_sequences * config.capacity:
            while pool.tokens >= config.capacity:
                yield _next_window(pool, config)
    while pool.tokens:
        yield _next_window(pool, config)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many pieces of each length best fill `capacity`, given (length, count) pairs.

    Bit n of `reachable` is set if some subset sums to n. Counts use binary splitting: groups of 1,
    2, 4 and so on can form any count. The search stops at an exact fit, leaving later lengths unused.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


class _PiecePool:
    """A buffer of pieces not yet packed, indexed by length."""

    def __init__(self):
        self.tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, deque[Piece]] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            self._pieces[length] = deque()
            insort(self._lengths, length)
        self._pieces[length].append(piece)
        self.tokens += length

    def take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.tokens -= length
        return piece

    def take_longest(self) -> Piece:
        return self.take(self._lengths[-1])

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) up to `max_length`, longest first to keep short pieces for gaps."""
        for index in reversed(range(bisect_right(self._lengths, max_length))):
            length = self._lengths[index]
            yield length, len(self._pieces[length])


def _next_window(pool: _PiecePool, config: PackingConfig) -> list[Piece]:
    window = [pool.take_longest()]
    slack = config.capacity - len(window[0].ids)
    for length in solve_subset_sum(pool.stock(slack), slack).elements():
        window.append(pool.take(length))
        slack -= length
    if slack > config.max_padding * config.capacity and pool.tokens:
        # After the optimal selection, every piece left in the pool is longer than the slack.
        head, remainder = pool.take_longest().cut(slack)
        window.append(head)
        pool.add(remainder)
    return window


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: ColumnTokenizer, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for rows in slices_by_bytes(batch["text"], BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"][rows], end_id)
            for doc_id, token_ids in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(doc_id, len(token_ids), 0, token_ids)


def _build_sequence(window: list[Piece], config: PackingConfig) -> dict:
    ids = np.full(config.capacity, config.pad_id, TOKEN_ID)
    pieces = []
    num_tokens = 0
    for piece in window:
        length = len(piece.ids)
        ids[num_tokens : num_tokens + length] = piece.ids
        pieces.append((piece.doc_id, piece.start, length, piece.doc_tokens, num_tokens))
        num_tokens += length
    input_ids = ids[:num_tokens] if num_tokens.bit_count() == 1 else ids
    return {"n_tokens": num_tokens, "input_ids": input_ids.tobytes(), "pieces": pieces}


def _sequence_schema(id_type: DataType) -> StructType:
    piece_schema = StructType().add("doc_id", id_type)
    for name in ("start", "length", "doc_tokens", "offset"):
        piece_schema.add(name, LongType())
    schema = StructType().add("n_tokens", LongType()).add("input_ids", BinaryType())
    return schema.add("pieces", ArrayType(piece_schema))
