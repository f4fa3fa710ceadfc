"""Corpus preparation settings shared by the queries and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from chartline.llm.language_id import LanguageModel, fit_language_model
from chartline.llm.mixing import MixConfig, Source
from chartline.llm.packing import PackingConfig

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: i % 3 + 1 for i, source in enumerate(sources)}


MIX_CONFIG = MixConfig(rotating_weights, budget=1, max_epochs=3)
PACKING_CONFIG = PackingConfig(capacity=4096, end_id=2)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from all training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on labelled documents outside the holdout set."""
    return fit_language_model(docs.filter(~is_held_out()))
