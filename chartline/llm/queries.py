"""Audit queries that run each operator on a full table and select the columns to compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    map_keys,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from chartline.llm import recipe
from chartline.llm.exact_dedup import mark_copies
from chartline.llm.jaccard.join import mark_near_duplicates
from chartline.llm.language_id import identify_languages
from chartline.llm.mixing import draw_mix, plan_mix, plans_to_dataframe, word_count
from chartline.llm.packing import pack_documents
from chartline.llm.pii import BASE_RECOGNIZERS, detect_pii
from chartline.llm.tables import documents, embeddings
from chartline.llm.token_counts import count_tokens
from chartline.llm.token_files import read_token_files, write_token_files
from chartline.llm.tokenizer import TOKEN_ID, tokenizer_path
from chartline.llm.top_k import quantise, top_k_search
from chartline.operators.joins import broadcast_if_small, null_safe_join
from chartline.workspace import checkpoint, create_scratch_workspace


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Rows flagged held_out form the evaluation set."""
    docs = documents(spark, data_dir)
    predictions = identify_languages(docs, recipe.train_language_model(docs))
    return predictions.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join(map_keys("lang_shares"), ",").alias("languages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the source mix and return the number of words each document contributes."""
    docs = documents(spark, data_dir)
    doc_sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    plans = plan_mix(doc_sizes, recipe.MIX_CONFIG)
    sampled = draw_mix(doc_sizes, plans, recipe.MIX_CONFIG).select(
        *doc_sizes.columns, lit(1).alias("copies")
    )
    grouped = sampled.union(doc_sizes.withColumn("copies", lit(0))).groupBy(
        doc_sizes.columns
    )
    targets = plans_to_dataframe(spark, plans).selectExpr(
        "source", "size AS source_size", "target"
    )
    copy_counts = grouped.agg(F.sum("copies").alias("copies"))
    return null_safe_join(copy_counts, broadcast_if_small(targets), ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with a checksum of its token ids."""
    tokenizer_file = tokenizer_path(recipe.TRAINING_TOKENIZER)
    sequences = pack_documents(
        documents(spark, data_dir), tokenizer_file, recipe.PACKING_CONFIG
    )
    id_bytes = TOKEN_ID.itemsize
    ids = substring("input_ids", id_bytes * col("offset") + 1, id_bytes * col("length"))
    return sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    marked = mark_near_duplicates(documents(spark, data_dir))
    return marked.select("doc_id", "n_shingles", "component_id", "component_size")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the row that exact deduplication keeps: the one with the largest id."""
    digest = sha2(coalesce("text", lit("")), 256)
    docs = documents(spark, data_dir).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    marked = mark_copies(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds 1024 tokens."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    docs = documents(spark, data_dir).select("doc_id", "text", n_bytes.alias("n_bytes"))
    token_counts = count_tokens(docs, tokenizer_path(recipe.COUNTING_TOKENIZER))
    over_limit = col("n_tokens") > 1024
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts and spans per document, with a hash of the four base kinds' spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        array_max("pii_spans.score").alias("top_score"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return a checksum for each."""
    output_dir = create_scratch_workspace(spark, "tokens").root
    tokenizer_file = tokenizer_path(recipe.TRAINING_TOKENIZER)
    write_token_files(documents(spark, data_dir), output_dir, tokenizer_file, end_id=1)
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose id is divisible by 50."""
    vector = quantise("embedding", scale=256).alias("vector")
    vectors = embeddings(spark, data_dir).select("vec_id", vector)
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
