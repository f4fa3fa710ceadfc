"""Inverted index over text segments, used to generate candidate pairs.

Texts are hash-partitioned into blocks of bounded size, and segment keys are range-partitioned into
buckets. Each block sends each bucket one packed row of stats, pre-aggregated per key. The bucket
merges the stats and responds only for keys shared by multiple texts. A very common passage appears
in every block, so with very many blocks the stats first go through intermediate aggregators
(relays) to limit fan-in.

The index is built in two passes. The first indexes whole segments only, where most texts have
enough unique segments to prove that they have no match. The second covers the remaining texts,
adds the one-deletion neighbourhoods, and allocates lookups by cost.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chartline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_starts,
    splitmix64,
    slices_by_bytes,
)
from chartline.llm.frames import checkpoint_and_cleanup
from chartline.llm.jaccard.shingles import ShingleSets, hashed_sets
from chartline.llm.jaccard.signatures import Segments, Similarity
from chartline.llm.memory import release_unused_memory

BLOCK_BYTES = 2 * 1024 * 1024
# Maximum number of partial aggregates that one task merges for a single key.
FAN_IN = 2**18

# Row indices of the stats matrix, which has one column per key. The first pass uses only the first
# two rows. _WHOLE and _DELETED count the texts that have the key as a whole segment and as a
# deletion. _MARK is a fingerprint (the sum of their hashes), so posting lists with the same texts
# get the same ID. _FIRST is their minimum node ID.
_KEY, _WHOLE, _DELETED, _MARK, _FIRST = range(5)
_STAT_REDUCERS = (np.minimum, np.add, np.add, np.add, np.minimum)

_STATS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "keys": pa.int64(),
        "tallies": pa.binary(),
    }
)
_SCREENED_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "text": pa.string(),
    }
)
_SHARED_SHINGLES_SCHEMA = pa.schema(
    {"node": pa.int64(), "n_shingles": pa.int64(), "shared": pa.int64()}
)

# The three fact types a block emits. Each maps an ID (`name`) to a list of `values`.
_LIST_HOLDS_NODES, _CELL_LOOKS_UP_LISTS, _CELL_HAS_PROBES = range(3)
_FACTS_SCHEMA = pa.schema(
    {
        "fact": pa.int64(),
        "block": pa.int64(),
        "name": pa.int64(),
        "values": pa.list_(pa.int64()),
    }
)


def screen_candidates(
    texts: DataFrame, text_bytes: int, similarity: Similarity
) -> DataFrame:
    """Deduplicate (digest, text) rows, assign node IDs and screen out texts that cannot match.

    `text_bytes` is the total size of the distinct texts. Returns (node, digest, n_shingles, text)
    for each one, with text set to null unless it may have a match.
    """

    def compute_stats(block: pa.Table) -> np.ndarray:
        return _count_keys(Segments(_shingle_sets(block, similarity), similarity).keys)

    def screen_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        sets = _shingle_sets(block, similarity)
        segments = Segments(sets, similarity)
        is_unique = _look_up_totals(responses, segments.keys, _WHOLE + 1)[_WHOLE] == 0
        is_candidate = (
            np.bincount(segments.text, segments.may_link(is_unique), len(block)) > 0
        )
        nodes = (block["block"][0].as_py() << 32) + np.arange(len(block))
        candidate_texts = block["text"].take(
            pa.array(np.arange(len(block)), mask=~is_candidate)
        )
        return pa.table(
            [nodes, block["digest"], sets.sizes, candidate_texts], _SCREENED_SCHEMA
        )

    num_blocks = max(math.ceil(text_bytes / BLOCK_BYTES), 1)
    pre_deduped = texts.mapInArrow(_deduplicate_batches, texts.schema)
    blocked = pre_deduped.withColumn(
        "block", _block_id("digest", num_blocks)
    ).repartition("block")
    distinct = blocked.dropDuplicates(["block", "digest"])
    return _query_index(
        distinct,
        num_blocks,
        compute_stats,
        screen_block,
        _SCREENED_SCHEMA,
        blocks_per_bucket=4,
    )


def build_candidate_cells(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Group materialized (node, text) rows into cells, returning (cell, node, probes, listed).

    For every similar pair, there is a cell with one text on the probe side (`probes`) and the other
    on the indexed side (`listed`). Each text probes in only one cell, identified by the minimum
    node in the posting lists it looks up, so near-duplicates share a cell. A cell's indexed side
    contains every text found by any of its lookups.
    """

    def compute_stats(block: pa.Table) -> np.ndarray:
        return _DeletionNeighbourhoods(block, similarity).tallies()

    def plan_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _DeletionNeighbourhoods(block, similarity).facts(responses)

    facts = _query_index(
        *_assign_small_blocks(texts), compute_stats, plan_lookups, _FACTS_SCHEMA
    )

    def filter_facts(fact: int) -> DataFrame:
        return facts.where(col("fact") == fact)

    postings = filter_facts(_LIST_HOLDS_NODES).select(
        col("name").alias("list"), "block", "values"
    )
    lookups = (
        filter_facts(_CELL_LOOKS_UP_LISTS)
        .select("name", explode("values"))
        .toDF("cell", "list")
    )
    # Merge posting lists per block, so no group is larger than what one block has indexed.
    matches = postings.join(lookups.distinct(), "list").groupBy("cell", "block")
    merged = matches.agg(
        array_distinct(flatten(collect_list("values"))).alias("values")
    )
    indexed = merged.select(
        "cell", explode("values").alias("node"), lit(False).alias("probes")
    )
    probes = filter_facts(_CELL_HAS_PROBES).select("name", explode("values"), lit(True))
    roles = bool_or("probes").alias("probes"), bool_or(~col("probes")).alias("listed")
    return indexed.union(probes).groupBy("cell", "node").agg(*roles)


def count_shared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count each materialized text's total and shared shingles as (node, n_shingles, shared)."""

    def compute_stats(block: pa.Table) -> np.ndarray:
        return _count_keys(_shingle_sets(block, similarity).elements)

    def count_shared(block: pa.Table, responses: pa.Table) -> pa.Table:
        sets = _shingle_sets(block, similarity)
        is_shared = _look_up_totals(responses, sets.elements, _WHOLE + 1)[_WHOLE] > 0
        shared_counts = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sets.sizes)]
        )
        return pa.table(
            [block["node"], sets.sizes, shared_counts], _SHARED_SHINGLES_SCHEMA
        )

    return _query_index(
        *_assign_small_blocks(texts),
        compute_stats,
        count_shared,
        _SHARED_SHINGLES_SCHEMA
    )


class _DeletionNeighbourhoods:
    """One block's second-pass index entries: its segments and their one-deletion variants."""

    def __init__(self, block: pa.Table, similarity: Similarity):
        sets = _shingle_sets(block, similarity)
        self._number = block["block"][0].as_py()
        self._segments = Segments(sets, similarity)
        self._node_of_seat = (
            block["node"].to_numpy().astype(np.uint64)[self._segments.text]
        )

        whole_keys = self._segments.keys
        deletion_segments, deletion_keys = self._segments.deletions()
        self._keys = np.concatenate([whole_keys, deletion_keys])
        self._segment = np.concatenate([np.arange(len(whole_keys)), deletion_segments])
        self._is_deletion = np.arange(len(self._keys)) >= len(whole_keys)
        self._seat = self._segments.seat[self._segment]

    def tallies(self) -> np.ndarray:
        nodes = self._node_of_seat[self._seat]
        is_deletion = self._is_deletion
        hashes = splitmix64(nodes + nodes + is_deletion)
        return _aggregate_stats(
            np.stack([self._keys, ~is_deletion, is_deletion, hashes, nodes])
        )[0]

    def facts(self, responses: pa.Table) -> pa.Table:
        """Allocate lookups from the index responses and return posting, lookup and probe facts."""
        segments = self._segments
        placement = self._seat
        is_deletion = self._is_deletion
        totals = _look_up_totals(responses, self._keys, _FIRST + 1)
        num_whole = totals[_WHOLE].astype(np.int64)
        num_deleted = totals[_DELETED].astype(np.int64)

        first_costs = np.maximum(num_whole[~is_deletion] - 1, 0)
        second_costs = np.bincount(
            self._segment, np.where(is_deletion, num_whole, num_deleted)
        )
        free_steps = (first_costs == 0) * (
            1 + ((second_costs == 0) & (segments.sizes > 1))
        )
        allocated = segments.allocate(first_costs, second_costs)
        steps = allocated[self._segment]

        # Each key has two posting lists: whole segments (ID = fingerprint) and deletions (ID + 1).
        probe_whole = np.where(
            is_deletion, (steps == 2) & (num_whole > 0), (steps > 0) & (num_whole > 1)
        )
        probe_deleted = ~is_deletion & (steps == 2) & (num_deleted > 0)
        # A placement whose shingles fall into too few segments must scan its entire band.
        band_lists = splitmix64(~segments.band)
        probe_band = np.bincount(segments.seat, allocated) < segments.steps_for_smaller

        fingerprints = totals[_MARK]
        min_nodes = totals[_FIRST]
        lookup_ids = np.concatenate(
            [
                fingerprints[probe_whole],
                fingerprints[probe_deleted] + 1,
                band_lists[probe_band],
            ]
        )
        probes = np.concatenate(
            [
                placement[probe_whole],
                placement[probe_deleted],
                np.flatnonzero(probe_band),
            ]
        )
        cell_candidates = np.concatenate(
            [min_nodes[probe_whole], min_nodes[probe_deleted], band_lists[probe_band]]
        )
        cell_by_text = np.full(segments.text.max() + 1, np.iinfo(np.uint64).max)
        np.minimum.at(cell_by_text, segments.text[probes], cell_candidates)
        cells = cell_by_text[segments.text[probes]]

        is_indexed = segments.at_home & segments.may_link(free_steps)
        has_posting = is_indexed[placement] & (num_whole > 0)
        list_ids = np.concatenate(
            [(fingerprints + is_deletion)[has_posting], band_lists[is_indexed]]
        )
        members = self._node_of_seat[
            np.concatenate([placement[has_posting], np.flatnonzero(is_indexed)])
        ]
        return pa.concat_tables(
            [
                self._told(_LIST_HOLDS_NODES, list_ids, members),
                self._told(_CELL_LOOKS_UP_LISTS, cells, lookup_ids),
                self._told(_CELL_HAS_PROBES, cells, self._node_of_seat[probes]),
            ]
        )

    def _told(self, fact: int, names: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build one fact row per name, containing its distinct values."""
        order = np.lexsort((values, names))
        distinct = order[run_starts(names[order], values[order])]
        names = names[distinct].view(np.int64)
        values = values[distinct].view(np.int64)
        starts = run_starts(names)
        lists = pa.ListArray.from_arrays(np.append(starts, len(values)), values)
        constants = (
            np.full(len(starts), constant) for constant in (fact, self._number)
        )
        return pa.table([*constants, names[starts], lists], _FACTS_SCHEMA)


def _query_index(
    blocked_texts: DataFrame,
    num_blocks: int,
    compute_stats: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    blocks_per_bucket: int = 1,
) -> DataFrame:
    """Aggregate each block's key-sorted stats globally, then process each block with its totals."""
    num_buckets = math.ceil(num_blocks / blocks_per_bucket)

    def build_requests(block: pa.Table) -> pa.Table:
        stats = compute_stats(block)
        bucket = (stats[_KEY] >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(
            32
        )
        return _packed(stats, bucket, np.full(len(bucket), block["block"][0].as_py()))

    blocks = blocked_texts.groupBy("block")
    requests = blocks.applyInArrow(build_requests, from_arrow_schema(_STATS_SCHEMA))
    cogrouped = blocks.cogroup(
        _aggregate_shared_keys(requests, num_blocks).groupBy("block")
    )
    return checkpoint_and_cleanup(
        cogrouped.applyInArrow(process_block, from_arrow_schema(schema))
    )


def _aggregate_shared_keys(requests: DataFrame, num_blocks: int) -> DataFrame:
    """Return, for each block, the global totals of its keys that are shared by multiple texts."""

    def build_responses(group: pa.Table) -> pa.Table:
        totals, inverse = _aggregate_stats(_unpack_stats(group))
        is_shared = (totals[_WHOLE] > 0) & (
            totals[_WHOLE : _DELETED + 1].sum(axis=0) > 1
        )
        return _pack_responses(
            group, totals[:, inverse[is_shared[inverse]]], is_shared[inverse]
        )

    def merge_requests(group: pa.Table) -> pa.Table:
        totals, _ = _aggregate_stats(_unpack_stats(group))
        routing_ids = (
            np.full(totals.shape[1], group[name][0].as_py())
            for name in ("bucket", "relay")
        )
        return _packed(totals, *routing_ids)

    def fan_out_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        stats = _unpack_stats(group)
        totals = _look_up_totals(responses, stats[_KEY], len(stats))
        return _pack_responses(group, totals[:, totals[_WHOLE] > 0], totals[_WHOLE] > 0)

    schema = from_arrow_schema(_STATS_SCHEMA)
    if num_blocks <= FAN_IN:
        return requests.groupBy("bucket").applyInArrow(build_responses, schema)
    num_relays = math.ceil(num_blocks / FAN_IN)
    relays = requests.withColumn("relay", col("block") % num_relays).groupBy(
        "bucket", "relay"
    )
    relay_responses = _aggregate_shared_keys(
        relays.applyInArrow(merge_requests, schema), num_relays
    )
    return relays.cogroup(relay_responses.groupBy("bucket", "block")).applyInArrow(
        fan_out_responses, schema
    )


def _pack_responses(
    requests: pa.Table, totals: np.ndarray, has_response: np.ndarray
) -> pa.Table:
    """Pack the totals of the keys selected by `has_response`, grouped by requesting block."""
    row = lengths_to_run_ids(requests["keys"].to_numpy())[has_response]
    return _packed(
        totals, requests["bucket"].to_numpy()[row], requests["block"].to_numpy()[row]
    )


def _assign_small_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Assign texts to blocks sized for one index key per shingle. Also return the block count."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(2 * text_bytes / BLOCK_BYTES)
    return texts.withColumn("block", _block_id("node", num_blocks)), num_blocks


def _shingle_sets(block: pa.Table, similarity: Similarity) -> ShingleSets:
    release_unused_memory()
    return hashed_sets(block["text"].combine_chunks(), similarity.shingle_words)


def _count_keys(keys: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(keys, return_counts=True)
    return np.stack([distinct, counts.astype(np.uint64)])


def _aggregate_stats(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce stats by key. Return the key-sorted totals and each input's index into them."""
    order = np.argsort(tallies[_KEY])
    starts = run_starts(tallies[_KEY, order])
    totals = [
        reducer.reduceat(row[order], starts)
        for row, reducer in zip(tallies, _STAT_REDUCERS)
    ]
    inverse = np.empty_like(order)
    inverse[order] = lengths_to_run_ids(np.diff(starts, append=len(order)))
    return np.stack(totals), inverse


def _look_up_totals(
    responses: pa.Table, keys: np.ndarray, num_fields: int
) -> np.ndarray:
    """Return the totals for each key, or all zeros for keys missing from the responses."""
    sentinel = np.zeros((num_fields, 1), np.uint64)
    sentinel[_KEY] = np.iinfo(np.uint64).max
    totals = (
        np.hstack([_unpack_stats(responses.sort_by("bucket")), sentinel])
        if len(responses)
        else sentinel
    )
    nearest = totals.take(np.searchsorted(totals[_KEY], keys), axis=1)
    return nearest * (nearest[_KEY] == keys)


def _packed(tallies: np.ndarray, bucket: np.ndarray, block: np.ndarray) -> pa.Table:
    """Serialize stats into one row per consecutive run with the same bucket and block."""
    starts = run_starts(bucket, block)
    counts = np.diff(starts, append=len(bucket))
    payloads = to_binary_array(
        tallies.T.ravel(), lengths_to_offsets(counts * len(tallies))
    )
    return pa.table([bucket[starts], block[starts], counts, payloads], _STATS_SCHEMA)


def _unpack_stats(rows: pa.Table) -> np.ndarray:
    return (
        to_byte_buffers(rows["tallies"])[0]
        .view(np.uint64)
        .reshape(rows["keys"].to_numpy().sum(), -1)
        .T
    )


def _block_id(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop exact duplicates within a task so that a very common text does not skew its block."""
    release_unused_memory()
    seen = set()
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], BLOCK_BYTES):
            row_by_digest = {
                digest: row
                for row, digest in enumerate(batch["digest"][row_slice].to_pylist())
            }
            unseen_rows = [
                row for digest, row in row_by_digest.items() if digest not in seen
            ]
            yield batch[row_slice].take(np.array(unseen_rows, int))
            seen.update(row_by_digest)
