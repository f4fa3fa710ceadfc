"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.

Stages that send text to Python workers limit the session's Arrow batch size. Because their results
are evaluated lazily, the limit remains set after they return.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartline.llm import recipe
from chartline.llm.exact_dedup import drop_copies
from chartline.llm.jaccard.join import drop_near_duplicates
from chartline.llm.language_id import filter_by_language
from chartline.llm.memory import use_small_batches
from chartline.llm.mixing import mix_sources
from chartline.llm.packing import pack_documents
from chartline.llm.tables import documents
from chartline.llm.tokenizer import tokenizer_path
from chartline.session import build_session
from chartline.storage import escape_glob
from chartline.workspace import create_scratch_workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language scores at least 0.5.

    The model is trained on the documents' own labels but scores only the text, so duplicate rows
    and rows with a null label, ID or source are retained. Texts that are null, empty or contain no
    letters are dropped. If no row has a label, only those texts are dropped.
    """
    use_small_batches(spark)
    return filter_by_language(docs, recipe.train_language_model(docs), min_score=0.5)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest doc_id (nulls last).

    Null and empty texts are treated as equal. Only one row is kept among identical rows or rows
    that tie on doc_id.
    """
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per connected component of near-duplicates (5-word shingle Jaccard >= 0.75).

    The row with the smallest doc_id is kept (nulls last), and only one in case of a tie. Texts
    that are null or have no words never match and are all retained.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them.

    The total word count is preserved, and each row appears at most three times. A null source is
    treated as its own source, null or empty texts count as zero words, and rows that share a doc_id
    are sampled together.
    """
    return mix_sources(docs, recipe.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of 4096 token IDs, each with its pieces and doc_ids.

    A null or empty text is encoded as just the EOS token. Duplicate rows are each packed.
    """
    use_small_batches(spark)
    sequences = pack_documents(
        docs, tokenizer_path(recipe.TRAINING_TOKENIZER), recipe.PACKING_CONFIG
    )
    return sequences.withColumn("doc_ids", sequences["pieces.doc_id"])


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Output is written under `output_folder`, by default a new directory under spark.checkpoint.dir.
    """
    output_dir = output_folder or create_scratch_workspace(spark, "corpus").root
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_folder", help="new folder for each stage's result, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("chartline corpus"), args.data_dir, args.output_folder)


if __name__ == "__main__":
    main()
