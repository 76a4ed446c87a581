"""Pipeline that converts raw documents into training-ready token ids.

Quality filtering runs first, so that deduplication cannot keep a low-quality document as a group's
representative. Secret masking runs just before tokenization, so that deduplication and
decontamination see the original text. Every stage takes the session, the previous stage's output
and the corpus directory. Empty input gives empty output, texts are never truncated, and all stages
but the last preserve any extra columns, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from freightbook.llm.bpe import encode_documents
from freightbook.llm.corpus import (
    BYTE_BPE,
    read_benchmark,
    read_documents,
    resolve_tokenizer_path,
)
from freightbook.llm.decontamination import drop_contaminated
from freightbook.llm.jaccard_join import drop_near_duplicates
from freightbook.llm.quality_classifier import drop_low_quality, fit_quality_model
from freightbook.llm.runtime import checkpoint_to_storage
from freightbook.llm.secret_scan import mask_secrets
from freightbook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop its rejects, including null and blank texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group, plus texts that have no words.

    Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. An empty benchmark drops nothing.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for the texts that change.

    No rows are dropped: null texts stay null, and duplicate rows are each masked.
    """
    return mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, its byte-level BPE ``ids`` and ``n_tokens`` (0 for a null text).

    Each input row produces one output row, including duplicates. Other columns are dropped.
    """
    encoded = encode_documents(docs, resolve_tokenizer_path(BYTE_BPE))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
