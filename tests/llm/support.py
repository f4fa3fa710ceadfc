"""Small synthetic corpora and reference implementations of the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from chartline.llm import recipe
from chartline.llm.tokenizer import tokenizer_path

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "ro", "mi", "tan", "lo", "su", "ne"],
    "bb": ["sch", "ung", "ei", "ver", "ü", "ne", "keit"],
    "cc": ["да", "ко", "ми", "ше", "ло", "ну"],
}


def generate_text(num_words: int, seed: object = 0, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def corpus_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) rows, null-padding short rows."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in rows], DOCUMENT
    )


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(corpus_table(rows)).coalesce(num_partitions)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, plus a column whose name needs escaping and a map column."""
    extra_columns = {name: lit("mine") for name in (*column_names, "a.b `c`")}
    return docs.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(
    text: str | None, name: str = recipe.TRAINING_TOKENIZER
) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(
    texts: Sequence[str | None], width: int = 5, threshold_pct: int = 75
) -> list[int]:
    """Label each text with the lowest index in its connected component by comparing all pairs."""
    shingle_sets, labels = [reference_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= threshold_pct * len(left | right):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Randomly replace, insert or delete up to `num_edits` words."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(words)
