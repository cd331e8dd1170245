"""Tokens per document, counted by a transducer compiled from the tokenizer's file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.bpe_transducer import BpeTransducer
from arrivals_engine.llm.tables import read_table
from arrivals_engine.llm.text_batches import parts
from arrivals_engine.session import ship_package

TOKENIZER_NAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file below ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@lru_cache(maxsize=1)
def _transducer(tokenizer_file: str) -> BpeTransducer:
    return BpeTransducer(tokenizer_file)


def token_counter(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function that gives the number of tokens of a text.

    Null and the empty text have none. The file must lie at the same path on every
    executor. Each worker compiles the transducer once and keeps it for later tasks.
    """

    @F.pandas_udf("long")
    def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(tokenizer_file)
        for texts in batches:
            counts = [transducer.count(part) for part in parts(texts)]
            yield pd.Series(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return count_tokens


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    ship_package(spark)
    count_tokens = token_counter(tokenizer_path(tokenizer_dir))
    return (
        read_table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            count_tokens("text").alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )
