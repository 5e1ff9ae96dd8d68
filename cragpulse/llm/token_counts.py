"""Token counts of documents, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragpulse.llm.text_bytes import TOKEN_GROUP_BYTES, byte_groups, raw_bytes, texts_of
from cragpulse.llm.tokenizing import token_lengths


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every text: the id column, n_bytes, n_tokens, over_limit.

    Texts go to the tokenizer in groups of about equal bytes, long ones cut
    at points where it can restart. Only lengths return to Spark. Special
    strings inside a text count as the tokenizer file defines them; no other
    special token is added.

    A null text counts as empty and has no token. Every row yields one row,
    repeated rows and null ids included; an empty table yields none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_groups(texts_of(batch.column(1)), TOKEN_GROUP_BYTES):
                tokens = token_lengths(texts, tokenizer_file)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(np.diff(raw_bytes(texts)[1])),
                        pa.array(tokens),
                        pa.array(tokens > limit),
                    ],
                    names=[id_col, "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(F.col(id_col), F.col(text_col))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
