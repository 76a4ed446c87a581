"""Queries that run each operator on a full corpus and reduce texts and ids to counts and digests.

The results are small enough to store for every run, yet reflect any change in an operator's full
output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.bpe import decode_documents, encode_documents
from freightbook.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    read_benchmark,
    read_documents,
    resolve_tokenizer_path,
)
from freightbook.llm.decontamination import find_contamination
from freightbook.llm.jaccard_join import find_near_duplicate_groups
from freightbook.llm.language_id import fit_language_model, identify_languages
from freightbook.llm.merkle_manifest import write_manifest
from freightbook.llm.neighbours import build_index
from freightbook.llm.quality_classifier import fit_quality_model, score_quality
from freightbook.llm.quality_rules import apply_quality_rules
from freightbook.llm.secret_scan import BASE_RULES, find_secrets
from freightbook.llm.suffix_dedup import remove_duplicate_substrings
from freightbook.llm.token_shards import read_token_shards, write_token_shards
from freightbook.llm.vectors import (
    resize_embeddings,
    filter_finite_vectors,
    read_embeddings,
    get_max_dimension,
)
from freightbook.llm.whitening import fit_whitening, whiten
from freightbook.sources.scratch import new_scratch_path

EOS_TOKEN_ID = 2
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"
# Vector entries are quantized to integers in steps of 1/64, then shifted by a large offset.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
IS_QUERY = "vec_id % 20 = 0"
NUM_NEIGHBOURS = 20


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents.

    Returns each document's removal counts and a digest of the remaining text.
    """
    return remove_duplicate_substrings(read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_bytes",
        *aliased_exprs(
            n_removed="n_bytes - length(kept)",
            n_spans="CAST(size(spans) AS long)",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    path = resolve_tokenizer_path(BYTE_BPE)
    return decode_documents(
        encode_documents(read_documents(spark, corpus_dir), path), path
    ).select(
        "doc_id",
        *aliased_exprs(
            n_tokens="CAST(size(ids) AS long)",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(text, 256)",
        ),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Base rule spans cover the whole match, so an assignment's span starts at its key.
    """

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(formatted, ",")

    base_spans = F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))
    return find_secrets(
        read_documents(spark, corpus_dir), whole_matches=BASE_RULES
    ).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality rule metrics, ``kept`` flag and cleaned text digest."""
    results = apply_quality_rules(read_documents(spark, corpus_dir))
    return results.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 10-word benchmark matches, and the items it matches."""
    docs = read_documents(spark, corpus_dir)
    benchmark = read_benchmark(spark, corpus_dir)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_exprs(
            n_items="CAST(size(item_ids) AS long)",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component at 75% Jaccard similarity of 5-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, corpus_dir))


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, corpus_dir)
    model = fit_language_model(docs.filter(f"NOT ({IS_HELD_OUT})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "array_join(mixture.lang, ',') AS languages",
    )


def token_shard_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset and checksum."""
    shard_dir = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_documents(spark, corpus_dir),
        shard_dir,
        resolve_tokenizer_path(WORD_BPE),
        EOS_TOKEN_ID,
    )
    return read_token_shards(spark, shard_dir, packed=True).select(
        "doc_id",
        "start",
        *aliased_exprs(n_tokens="length(ids) DIV 4", ids_crc32="crc32(ids)"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score and flag each document with a classifier trained on the corpus's own weak labels."""
    docs = read_documents(spark, corpus_dir)
    return score_quality(docs, fit_quality_model(docs))


def whitened_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quantize and whiten each embedding, returning one row per ``component``.

    ``n`` is the number of distinct quantized vectors. ``deviation`` is the squared distance from
    their mean, scaled by n squared to make it an integer; it is null if it cannot be represented
    exactly in 64 bits. Vectors with an entry too large to quantize are excluded.
    """
    vectors = filter_finite_vectors(read_embeddings(spark, corpus_dir))
    quantize_expr = f"if(abs(entry) < 1E17D, floor({GRID_STEPS} * double(entry)) + {GRID_ORIGIN}, NULL)"
    quantized = resize_embeddings(vectors, get_max_dimension(vectors)).select(
        "vec_id",
        *aliased_exprs(embedding=f"transform(embedding, entry -> {quantize_expr})"),
    )
    model = fit_whitening(quantized)

    n = lit(model.count).cast("long")
    explained = lit(model.explained.tolist()).cast("array<double>")
    sums = lit([int(total) if abs(total) < 2**53 else None for total in model.sums])
    scaled_diffs = zip_with(
        "embedding",
        sums.cast("array<long>"),
        lambda entry, total: try_subtract(try_multiply(n, entry), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    return (
        whiten(quantized, model)
        .select("vec_id", "whitened", deviation.alias("deviation"))
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained, "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def manifest_audit(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Write the documents' manifest and verify a copy against it, with a digest of each proof."""
    manifest = write_manifest(docs, new_scratch_path(docs.sparkSession, "manifest"))
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return manifest.verify(docs_copy).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        *aliased_exprs(proof_sha256=f"sha2({siblings_expr}, 256)"),
        "folded_root",
        "verified",
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, with measured ``recall``."""
    embeddings = read_embeddings(spark, corpus_dir)
    index = build_index(embeddings, new_scratch_path(spark, "neighbour-graph"))
    result = index.search(embeddings.filter(IS_QUERY), NUM_NEIGHBOURS)
    return result.rows.withColumn("recall", lit(result.recall))
