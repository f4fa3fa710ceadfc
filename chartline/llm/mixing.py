"""Weighted sampling of sources into shuffled shards.

Each document's id is hashed to a *position* between 0 and 2^48. This turns every source into a
randomly ordered stream that repeats each epoch. The mix samples the stream up to a cutoff and
splits that range into equal-width blocks, whose count is the source's exact quota.

A binary tree over the shards then splits the quotas. Each node divides its blocks between its
children with a multivariate hypergeometric draw. The result is equivalent to a global shuffle of
the blocks, although each task evaluates only its own branch. A leaf holds a range of draw indices
for each source, which a permutation maps to blocks unique to that leaf.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chartline.llm.arrays import lengths_to_run_ids, concat_ranges
from chartline.llm.frames import unique_column_name
from chartline.operators.joins import broadcast_if_small
from chartline.workspace import checkpoint

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The plan has one entry per source and is sent to every task.
MAX_SOURCES = 100_000

_MAX_PARTITIONS = 2**16
_PLACE_BITS, _DIGIT_BITS = 48, 12


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings. Sizes are measured in words.

    weights: a mapping from source to weight, or a function that builds one from the sources
        (sorted by code point, null last). Sources without a weight are excluded.
    budget: the size of the mix, as a multiple of the corpus size.
    max_epochs: the maximum number of times a document is sampled. A source's shortfall is
        redistributed to the others.
    block_words: the approximate size of a block, the unit in which a source is assigned to shards.
    shard_blocks: the maximum number of blocks per shard.
    seed: the random seed for document selection and ordering.
    """

    weights: Weights
    budget: float = 1
    max_epochs: int = 3
    block_words: int = 2**15
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_epochs < 2 ** (62 - _PLACE_BITS):
            raise ValueError("max_epochs is out of range")
        if (
            min(self.budget, self.seed) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "budget and seed must not be negative, and sizes must be positive"
            )


@dataclass(frozen=True)
class SourcePlan:
    """Sampling plan for one source: stream positions below `cutoff`, in blocks of `block_width`."""

    source: Source
    size: int
    target: float
    cutoff: int
    block_width: int

    @property
    def quota(self) -> int:
        return -(-self.cutoff // self.block_width)


def word_count(text_column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    num_words = regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the weighted mix, with one unchanged row for each time a document is sampled.

    Shards are output in order, each shuffled internally and contained in a single partition.
    Documents are never truncated, so a source deviates from its target by at most half a document.
    The result is deterministic for the same rows and seed.

    Null is treated as a regular source. Null or empty texts have size 0 and are sampled normally,
    but a source with no words contributes no rows. Rows that share an id, including null, are
    sampled together. Other columns pass through regardless of name. Empty input returns an empty
    DataFrame.
    """
    sizes_df = docs.select(id_column, source_column, word_count(text_column))
    plans = plan_mix(checkpoint(sizes_df.toDF("doc_id", "source", "size")), config)
    return draw_mix(docs, plans, config, id_column, source_column)


def plan_mix(sizes_df: DataFrame, config: MixConfig) -> list[SourcePlan]:
    """Build a plan per source from (doc_id, source, size) rows. Scans the input several times."""
    totals = (
        sizes_df.groupBy(col("source").cast("string"))
        .agg(F.sum("size"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    sizes = dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))
    weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    budget = Fraction(config.budget) * sum(sizes.values())
    targets = capped_targets(sizes, weights, budget, config.max_epochs)

    epochs = {
        source: divmod(targets[source], size or 1) for source, size in sizes.items()
    }
    cutoffs = _find_cutoff_positions(
        sizes_df,
        {source: remainder for source, (_, remainder) in epochs.items()},
        config,
    )
    return [
        SourcePlan(
            source,
            size,
            float(targets[source]),
            cutoff=(epochs[source][0] << _PLACE_BITS) + cutoffs.get(source, 0),
            block_width=(config.block_words << _PLACE_BITS)
            // max(size, config.block_words)
            + 1,
        )
        for source, size in sizes.items()
    ]


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's `max_epochs` cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = budget * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def draw_mix(
    docs: DataFrame,
    plans: Sequence[SourcePlan],
    config: MixConfig,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Execute the plans with one shuffle, or two if the block mapping is too large to broadcast."""
    spark = docs.sparkSession
    quotas = np.array([plan.quota for plan in plans], np.int64)
    shards = max(math.ceil(quotas.sum() / config.shard_blocks), 1)
    plan_col, epoch_col, source_id_col, block_col, shard_col = (
        unique_column_name(docs, f"mix_{name}")
        for name in ("plan", "epoch", "number", "block", "shard")
    )

    plans_df = broadcast_if_small(
        plans_to_dataframe(spark, plans).select(struct("*").alias(plan_col))
    )
    join_condition = col(plan_col)["source"].eqNullSafe(
        col(source_column).cast("string")
    )
    position = shiftleft(col(epoch_col).cast("long"), _PLACE_BITS) + _hash_position(
        id_column, config.seed
    )
    block_id = call_function("div", position, col(plan_col)["block_width"])
    sampled_df = (
        docs.join(plans_df, join_condition)
        .withColumn(epoch_col, explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .filter(position < col(plan_col)["cutoff"])
        .withColumns({source_id_col: col(plan_col)["number"], block_col: block_id})
    )

    assignments_df = checkpoint(
        _assign_block_shards(spark, quotas, shards, config.seed)
    ).toDF(source_id_col, block_col, shard_col)
    num_partitions = min(shards, _MAX_PARTITIONS)
    return (
        sampled_df.join(broadcast_if_small(assignments_df), [source_id_col, block_col])
        .repartitionById(
            num_partitions, (col(shard_col) * num_partitions / shards).cast("int")
        )
        .sortWithinPartitions(shard_col, xxhash64(position), id_column)
        .drop(plan_col, epoch_col, source_id_col, block_col, shard_col)
    )


def plans_to_dataframe(spark: SparkSession, plans: Sequence[SourcePlan]) -> DataFrame:
    """Convert the plans to a DataFrame, with each plan's index in the `number` column."""
    long_fields = [
        (name, pa.int64()) for name in ("number", "size", "cutoff", "block_width")
    ]
    schema = pa.schema(
        [("source", pa.string()), ("target", pa.float64()), *long_fields]
    )
    rows = [{"number": source_id, **vars(plan)} for source_id, plan in enumerate(plans)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def split_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with its starting draw index and block count per source.

    Each tree node is seeded by the shards it covers, so all tasks compute the same split for it.
    """
    total_blocks = int(quotas.sum())

    def split_node(low: int, high: int, starts: np.ndarray, counts: np.ndarray):
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, starts, counts
            return
        middle = (low + high) // 2
        left_size = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        yield from split_node(low, middle, starts, left_counts)
        yield from split_node(middle, high, starts + left_counts, counts - left_counts)

    return split_node(0, shards, np.zeros_like(quotas), quotas)


def _assign_block_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Return the source id (`number`), block id and assigned shard for every block in the mix."""
    # Draw d maps to block (stride * d + shift) mod quota. Block contents are already random, so an
    # affine permutation is sufficient.
    rng = np.random.default_rng(seed)
    moduli = np.maximum(quotas, 1)
    strides, shifts = rng.integers(moduli), rng.integers(moduli)
    while (not_coprime := np.gcd(strides, moduli) != 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, starts, counts in split_quotas(
                quotas, shards, shard_range, seed
            ):
                source_ids = lengths_to_run_ids(counts)
                block_ids = (
                    strides[source_ids] * concat_ranges(starts, counts)
                    + shifts[source_ids]
                ) % moduli[source_ids]
                shard_ids = np.full(len(block_ids), shard)
                yield pa.record_batch(
                    {"number": source_ids, "block": block_ids, "shard": shard_ids}
                )

    shards_df = spark.range(
        0, shards, 1, min(shards, spark.sparkContext.defaultParallelism)
    )
    return shards_df.mapInArrow(assign_blocks, "number long, block long, shard long")


def _hash_position(id_column: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), id_column), 64 - _PLACE_BITS)


def _find_cutoff_positions(
    sizes_df: DataFrame, targets: Mapping[Source, Fraction], config: MixConfig
) -> dict[Source, int]:
    """Return, per source, the hash position where the cumulative size is closest to the target.

    Uses radix selection: each pass sums sizes by the next digit over the documents that match the
    current prefix, so even the largest source is never sorted or collected.
    """
    sources = [source for source, target in targets.items() if target]
    if not sources:
        return {}
    source_ids = {"number": np.arange(len(sources))}
    spark = sizes_df.sparkSession
    names = pa.array(sources, pa.string())
    sources_df = broadcast_if_small(
        spark.createDataFrame(pa.table({**source_ids, "name": names}))
    )
    positions_df = sizes_df.join(
        sources_df, col("name").eqNullSafe(col("source").cast("string"))
    )
    positions_df = positions_df.select(
        "number", "size", _hash_position("doc_id", config.seed).alias("place")
    )

    targets_table = pa.table(
        {**source_ids, "missing": [float(targets[source]) for source in sources]}
    )
    prefixes_df = spark.createDataFrame(targets_table).withColumn("prefix", lit(0))
    preceding_words = F.sum("words").over(
        Window.partitionBy("number").orderBy("prefix")
    ) - col("words")
    for shift in range(_PLACE_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefixes_df = (
            # One numeric row per source, so MAX_SOURCES bounds the broadcast size.
            positions_df.join(broadcast(prefixes_df), "number")
            .filter(shiftright("place", shift + _DIGIT_BITS) == col("prefix"))
            .groupBy("number", "missing", shiftright("place", shift).alias("prefix"))
            .agg(F.sum("size").alias("words"))
            .withColumn("missing", col("missing") - preceding_words)
            .filter("0 <= missing AND missing < words")
        )
    nearest_cutoff = col("prefix") + (2 * col("missing") >= col("words")).cast("long")
    return {
        sources[source_id]: cutoff
        for source_id, cutoff in prefixes_df.select("number", nearest_cutoff).collect()
    }
