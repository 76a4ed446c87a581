"""Helpers for corpus tables, tokenizer files and the ``doc_id`` and ``text`` input columns."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
# A lookup row holds an id and a few numbers, so this limit corresponds to about 100 MB.
MOST_ROWS_TO_BROADCAST = 2_000_000


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by the empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    docs: DataFrame, lookup_df: DataFrame, column: str, join_key: Column | None = None
) -> tuple[DataFrame, Column]:
    """Left join ``docs`` to a materialised lookup table with one row per ``doc_id``.

    Returns the joined DataFrame and the looked-up ``column``, which is null for unmatched documents.
    Select ``quoted_columns(docs)`` to drop the added columns. ``join_key`` defaults to ``doc_id``.

    Triggers a count of the lookup table. A small table is broadcast to avoid shuffling the texts;
    otherwise they are shuffled once.
    """
    key_col = unique_column_name(docs, "looked_up_id")
    value_col = unique_column_name(docs, "looked_up")
    right_df = lookup_df.select(
        col("doc_id").alias(key_col), col(column).alias(value_col)
    )
    if right_df.count() <= MOST_ROWS_TO_BROADCAST:
        right_df = right_df.hint("broadcast")
    join_key = col("doc_id") if join_key is None else join_key
    return docs.join(right_df, join_key.eqNullSafe(col(key_col)), "left"), col(
        value_col
    )


def quoted_columns(docs: DataFrame) -> list[Column]:
    """Return the columns of ``docs``, backtick-quoted so that any name can be selected."""
    return [col("`" + name.replace("`", "``") + "`") for name in docs.columns]
