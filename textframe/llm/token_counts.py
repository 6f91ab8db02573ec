"""Token counts of whole texts, for budgets and context limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textframe.llm.hashing import small_batches
from textframe.llm.token_ids import tokenizer_text, word_encoder


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)``, one row per row of ``docs``.

    ``tokenizer`` is the path of a tokenizers file, read on the driver.
    Texts are counted whole, in batches of about equal bytes; only lengths
    leave the Arrow function. A null or empty text has no tokens. Further
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in small_batches(batches, "text"):
            yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(encoder.counts(batch.column("text")))], ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    counted = source.mapInArrow(count, source.select("id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
