"""On-disk format for a tokenized corpus, using about 1.5 bytes per token.

Token ids are replaced by their frequency rank, most frequent first, and the ranks are encoded with
Stream VByte (Lemire, Kurz and Rupp, 2018): one to four little-endian *data* bytes each, plus a
separate *control* byte for every four ranks, with two bits per length. The output is stored as
three Parquet tables, so failed or retried tasks never leave partial files:

    ranks    rank, token_id, occurrences
    tokens   shard, doc_id, offset (in the shard), n_tokens, control, data; one file per shard
    shards   shard, first_token, n_tokens; written last, so only a complete corpus can be read

Each document is padded with rank 0 to a multiple of four, so it can be decoded independently.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, pmod, xxhash64

from chartline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)
from chartline.llm.frames import share
from chartline.llm.tokenizer import BATCH_BYTES, TOKEN_ID, broadcast_tokenizer
from chartline.operators.joins import broadcast_if_small
from chartline.storage import Folder, escape_glob

SHARD_TOKENS = 2**24
# Past this count, shard size grows instead. This bounds the boundary sample and the shards table.
MAX_SHARDS = 2**16

_SAMPLES_PER_SHARD = 32

# Lookup tables by control byte: which of its four ranks' 16 bytes are stored, and how many.
_LENGTH_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)
_DATA_BYTES = _STORED_BYTE_MASKS.sum(axis=1).astype(np.uint8)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each document's token ids followed by `end_id`, ordered by integer document id.

    Texts are tokenized once, and only the encoded form is shuffled. `folder` must contain no data.

    Null or empty texts produce only `end_id`. Documents are never split, even if they exceed the
    shard size. Null document ids sort first, and rows with duplicate ids are all written, ordered
    by their encoded bytes. Frequency ties are broken by token id. Other columns are ignored,
    regardless of name. Empty input produces a readable, empty corpus.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.holds_data():
        raise FileExistsError(target.uri)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    vocab_size = max(tokenizer.value.vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    def tokenize(batch: pa.RecordBatch) -> dict:
        ids, offsets = tokenizer.value.encode(batch["text"], end_id)
        binary_ids = to_binary_array(ids.astype(id_dtype), offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": binary_ids,
        }

    texts = docs.select(col(id_column).cast("long"), text_column).toDF("doc_id", "text")
    tokenized = _map_slices(
        texts, "text", tokenize, "doc_id long, n_tokens long, ids binary"
    )
    with target.staging() as staging:
        tokenized.write.parquet(staging.path("plain"), compression="zstd")
        staged = _table(spark, staging, "plain")

        ranks = _build_rank_table(staged, id_dtype, vocab_size)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(target.path("ranks"))
        id_to_rank = np.argsort(ranks["token_id"].to_numpy()).astype(TOKEN_ID)
        total_tokens = int(ranks["occurrences"].to_numpy().sum())
        bounds = _shard_bounds(staged, max(shard_tokens, total_tokens // MAX_SHARDS))
        encoded = _encode_shards(staged, id_dtype, id_to_rank, bounds)
        encoded.write.parquet(target.path("tokens"), compression="none")

    tokens = _table(spark, target, "tokens")
    shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = shard_sizes.select("shard", first_token.alias("first_token"), "n_tokens")
    shards.write.parquet(target.path("shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, start (token offset in the corpus), n_tokens and ids for each document.

    The ids are little-endian unsigned 32-bit integers. Filtering on doc_id prunes other shards.
    """
    source = Folder(spark, folder)
    ranks = _table(spark, source, "ranks").toArrow().sort_by("rank")
    rank_to_id = share(spark, ranks["token_id"].to_numpy().astype(TOKEN_ID))

    @arrow_udf("binary")
    def decode_udf(control: pa.Array, data: pa.Array, n_tokens: pa.Array) -> pa.Array:
        parts = []
        for row_slice in slices_by_bytes(data, BATCH_BYTES):
            lengths = n_tokens[row_slice].to_numpy()
            ids = rank_to_id.value.take(
                decode_ranks(control[row_slice], data[row_slice], lengths)
            )
            parts.append(to_binary_array(ids, lengths_to_offsets(lengths)))
        return pa.concat_arrays(parts)

    shards = broadcast_if_small(
        _table(spark, source, "shards").select("shard", "first_token")
    )
    return (
        _table(spark, source, "tokens")
        .join(shards, "shard")
        .select(
            "doc_id",
            (col("first_token") + col("offset")).alias("start"),
            "n_tokens",
            decode_udf("control", "data", "n_tokens").alias("ids"),
        )
    )


def encode_ranks(ranks: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated rank sequences, returning the control and data bytes for each."""
    padded = np.insert(ranks, np.repeat(np.cumsum(lengths), -lengths % 4), 0)
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = padded.view(np.uint8).take(_stored_positions(control))
    control_offsets = lengths_to_offsets((lengths + 3) // 4)
    data_offsets = lengths_to_offsets(_DATA_BYTES.take(control))[control_offsets]
    return to_binary_array(control, control_offsets), to_binary_array(
        data, data_offsets
    )


def decode_ranks(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Invert encode_ranks, looking up each data byte's position from the control bytes."""
    control_bytes, control_offsets = to_byte_buffers(control)
    unpacked = np.zeros(16 * len(control_bytes), np.uint8)
    unpacked[_stored_positions(control_bytes)] = to_byte_buffers(data)[0]
    padding_indices = concat_ranges(4 * control_offsets[:-1] + lengths, -lengths % 4)
    return np.delete(unpacked.view(TOKEN_ID), padding_indices)


def _stored_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


def _build_rank_table(
    tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> pa.Table:
    """Rank every token id in the vocabulary by descending corpus frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in slices_by_bytes(batch["ids"], BATCH_BYTES):
                ids = to_byte_buffers(batch["ids"][row_slice])[0].view(id_dtype)
                counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "occurrences": counts[seen_ids]})

    partial = tokenized.select("ids").mapInArrow(
        count_partition, "token_id long, occurrences long"
    )
    totals = (
        partial.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["occurrences"].to_numpy()
    order = np.argsort(-counts, kind="stable")
    return pa.table(
        {"rank": np.arange(vocab_size), "token_id": order, "occurrences": counts[order]}
    )


def _shard_bounds(tokenized: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the document ids that start new shards, estimated from a token-weighted sample.

    Spark's range partitioning would balance rows instead of tokens, and encode the corpus twice.
    """
    jitter = pmod(xxhash64("doc_id"), lit(2**30)) / 2**30
    points = floor(col("n_tokens") * _SAMPLES_PER_SHARD / shard_tokens + jitter)
    sample = (
        tokenized.select("doc_id", points.alias("points"))
        .filter("points > 0")
        .dropna()
        .toArrow()
    )
    sampled_ids = np.sort(
        np.repeat(sample["doc_id"].to_numpy(), sample["points"].to_numpy())
    )
    return np.unique(sampled_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD])


def _encode_shards(
    tokenized: DataFrame, id_dtype: np.dtype, id_to_rank: np.ndarray, bounds: np.ndarray
) -> DataFrame:
    """Encode the documents and repartition so that partition n holds shard n in sorted order."""
    lookups = share(tokenized.sparkSession, (id_to_rank, bounds))

    def encode(batch: pa.RecordBatch) -> dict:
        rank_lookup, shard_bounds = lookups.value
        ranks = rank_lookup.take(to_byte_buffers(batch["ids"])[0].view(id_dtype))
        control, data = encode_ranks(ranks, batch["n_tokens"].to_numpy())
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        return {
            "shard": np.searchsorted(shard_bounds, doc_ids, side="right").astype(
                np.int32
            ),
            "doc_id": batch["doc_id"],
            "n_tokens": batch["n_tokens"],
            "control": control,
            "data": data,
        }

    schema = "shard int, doc_id long, n_tokens long, control binary, data binary"
    sharded = _map_slices(tokenized, "ids", encode, schema).repartitionById(
        len(bounds) + 1, "shard"
    )
    window = Window.partitionBy("shard").orderBy(
        "doc_id", "data", "control", "n_tokens"
    )
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (running_total - col("n_tokens")).alias("offset")
    return sharded.select("shard", "doc_id", offset, "n_tokens", "control", "data")


def _map_slices(
    df: DataFrame,
    payload_column: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply `func` to record batch slices bounded by the byte size of `payload_column`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch[payload_column], BATCH_BYTES):
                yield pa.record_batch(func(batch[row_slice]))

    return df.mapInArrow(map_partition, schema)


def _table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(folder.path(name)))
