import random

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from freightbook.llm.corpus import BYTE_BPE, read_documents, resolve_tokenizer_path
from freightbook.llm.secret_scan import MASK
from tests.llm.support import (
    sort_rows,
    random_words,
    random_prose,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import to_sorted_tuples


def test_each_stage_removes_only_injected_defects(spark, tmp_path):
    rng = random.Random(19)
    clean_docs = dict(enumerate(random_prose(rng, 200) for _ in range(60)))
    question = random_prose(rng, 20)
    body = random_prose(rng, 200)
    injected_docs = {
        100: clean_docs[0],
        101: clean_docs[1] + " One more sentence.",
        102: f"{random_prose(rng, 100)} {question.lower()} {random_prose(rng, 100)}",
        # Fake password, used only for this test.
        103: f'{body} password = "made-up-1" {body[:20]}.',
        104: None,
    }
    low_quality_docs = {
        doc_id: "### ".join(random_words(rng, 90)) for doc_id in range(200, 210)
    }
    corpus = write_corpus(
        tmp_path,
        (clean_docs | injected_docs | low_quality_docs).items(),
        [(1, question)],
    )

    expected = clean_docs | {103: injected_docs[103].replace("made-up-1", MASK)}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    encoded = (
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected.items()
    )
    actual = to_sorted_tuples(corpus_pipeline.run(spark, corpus))
    assert actual == [(doc_id, ids, len(ids)) for doc_id, ids in encoded]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_columns_for_edge_case_documents(spark, tmp_path, name, stage):
    # Fake token, used only for this test.
    rows = with_edge_case_rows(
        [
            "Plain words here.",
            random_prose(random.Random(20), 20_000),
            "token=made.up.1",
        ]
    )
    corpus = write_corpus(tmp_path, rows, [(None, None)])
    docs = read_documents(spark, corpus).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = stage(spark, docs, corpus)
    assert result_df.dtypes == docs.dtypes, name
    assert set(to_sorted_tuples(result_df, "n_chars <=> length(text)", "masked")) == {
        (True, "own")
    }


def test_last_three_stages_preserve_null_texts_and_duplicate_rows(spark, tmp_path):
    rows = with_edge_case_rows(["a leaked answer", "Plain words here."])
    corpus = write_corpus(tmp_path, rows, [(1, "Leaked answer")])
    docs = read_documents(spark, corpus)
    stages = corpus_pipeline.STAGES[2:]
    decontaminated_df, masked_df, encoded_df = (
        stage(spark, docs, corpus) for _, stage in stages
    )

    assert to_sorted_tuples(decontaminated_df, "doc_id", "text") == sort_rows(
        row for row in rows if row != rows[0]
    )
    assert to_sorted_tuples(masked_df, "doc_id", "text") == sort_rows(rows)
    assert to_sorted_tuples(encoded_df, "doc_id", "n_tokens > 0") == sort_rows(
        (n, bool(t)) for n, t in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
