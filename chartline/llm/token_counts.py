"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from chartline.llm.tokenizer import broadcast_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add n_tokens, the token count of each text without special tokens or truncation.

    No shuffle is needed. Only the text column is sent to Python, and only counts are returned.
    Texts are encoded in batches of equal byte size, and very long texts are split across batches
    at safe boundaries, so the working set does not grow with text length.

    Null and empty texts have 0 tokens. All rows and columns are preserved, including duplicate
    rows; an existing n_tokens column is overwritten. Empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("bigint")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.count(texts))

    return docs.withColumn("n_tokens", token_count_udf(col(text_column).cast("string")))
