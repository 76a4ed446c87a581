import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from freightbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    select_languages,
)
from freightbook.llm.queries import language_predictions
from tests.llm.support import documents, random_prose, read_rows, with_edge_case_rows
from tests.support import to_sorted_tuples

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aourstk", "cc": "аеидклм"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (lang, random_prose(rng, 300, ALPHABETS[lang]))
        for lang in ["aa"] * 20 + ["bb", "cc"] * 4
    ]
    rows += [(None, "no label"), ("dd", None), ("dd", "123")]
    return fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_second_language_is_selected_only_if_gain_exceeds_penalty():
    def make_segment_scores(*counts):
        return np.repeat(30.0 * np.eye(3), counts, axis=0)

    assert list(select_languages(make_segment_scores(1, 99, 0))[0]) == [1]
    selected, proportions = select_languages(make_segment_scores(30, 1, 70))
    assert list(selected) == [2, 0]
    assert proportions == pytest.approx([0.7, 0.3], abs=0.01)


def test_estimates_proportions_for_mixed_and_very_long_texts(spark, model):
    rng = random.Random(13)
    cases = [
        {"bb": 20},
        {"aa": 300, "bb": 700},
        {"bb": 20_000, "aa": 60_000},
        {"cc": 50},
    ]
    texts = [
        " ".join(
            random_prose(rng, n_words, ALPHABETS[lang])
            for lang, n_words in word_counts.items()
        )
        for word_counts in cases
    ]
    actual = to_sorted_tuples(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for word_counts, (_, primary_lang, score, mixture) in zip(
        cases, actual, strict=True
    ):
        proportions = {
            lang: n_words / sum(word_counts.values())
            for lang, n_words in word_counts.items()
        }
        assert dict(mixture) == pytest.approx(proportions, abs=0.03)
        assert primary_lang == max(proportions, key=proportions.get)
        assert score == pytest.approx(proportions[primary_lang], abs=0.03)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(ALPHABETS)
    rows = with_edge_case_rows(["mel", "12 + ½ = ?", "😀 — €", "ß"])
    actual = to_sorted_tuples(identify_languages(documents(spark, rows), model))
    assert len(actual) == len(rows)
    for doc_id, language, score, _ in actual:
        has_letter = any(map(str.isalpha, dict(rows)[doc_id] or ""))
        assert language in (ALPHABETS if has_letter else ["und"])
        assert 0 < score <= 1 if has_letter else score == 0


def test_size_limited_model_stays_accurate_with_hundreds_of_languages(spark):
    rng = random.Random(14)
    letters = "abcdefghijklmnopqrstuvwxyzабвгдежзиклмнопрстуф"
    alphabets = {
        f"made-up-{n:03d}": "".join(rng.sample(letters, 5)) for n in range(300)
    }
    rows = [
        (lang, random_prose(rng, 200, alphabet)) for lang, alphabet in alphabets.items()
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    docs = documents(
        spark,
        enumerate(random_prose(rng, 30, alphabet) for alphabet in alphabets.values()),
    )

    full_model = fit_language_model(labelled_df)
    compact_model = fit_language_model(
        labelled_df, model_bytes=8 * len(full_model.gain) - 1
    )

    assert compact_model.slot_bits < full_model.slot_bits and len(
        compact_model.gain
    ) < len(full_model.gain)
    for model in (full_model, compact_model):
        actual = to_sorted_tuples(
            identify_languages(docs, model), "doc_id", "lang_pred"
        )
        assert (
            np.mean([lang == f"made-up-{doc_id:03d}" for doc_id, lang in actual])
            >= 0.99
        )


def test_tie_resolves_to_first_language_regardless_of_duplicate_rows(spark):
    labelled_df = spark.createDataFrame(
        [("zz", "same")] * 4 + [("aa", "same")], LABELLED_SCHEMA
    )
    assert fit_language_model(labelled_df).identify("same")[:2] == ("aa", 0.5)


def test_proportions_match_reference_em():
    scores = np.random.default_rng(15).normal(size=(90, 2)) + np.repeat(
        9 * np.eye(2), [60, 30], 0
    )
    likelihoods = [
        [math.exp(score - max(row)) + 1e-3 for score in row] for row in scores
    ]
    weight = 0.5
    for _ in range(200):
        weight = sum(
            weight * a / (weight * a + (1 - weight) * b) for a, b in likelihoods
        ) / len(scores)
    assert select_languages(scores)[1] == pytest.approx([weight, 1 - weight], abs=1e-4)


def test_handles_empty_tables(spark, model):
    untrained_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    result_df = identify_languages(documents(spark, [(1, "words")]), untrained_model)
    assert to_sorted_tuples(result_df) == [(1, "und", 0.0, [])]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    rows = read_rows(sample_corpus, "documents", "doc_id", "lang", "text")
    expected = {
        doc_id: lang
        for doc_id, lang, _ in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        {
            "doc_id": doc_id,
            "lang": "wrong" if doc_id in expected else lang,
            "text": text,
        }
        for doc_id, lang, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = language_predictions(spark, str(tmp_path)).filter("held_out")
    actual = dict(to_sorted_tuples(predictions, "doc_id", "lang_pred"))
    assert actual.keys() == expected.keys()
    assert np.mean([actual[doc_id] == expected[doc_id] for doc_id in expected]) >= 0.98
