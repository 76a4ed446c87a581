import random
from collections import Counter
from math import exp, prod, sqrt

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from freightbook.llm.arrays import splitmix64
from freightbook.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from freightbook.llm.queries import quality_scores
from freightbook.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    LabelModel,
    apply_labeling_functions,
)
from tests.llm.support import (
    documents,
    random_words,
    random_prose,
    read_rows,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples


def make_corrupted_texts(rng):
    """Generate four synthetic texts, each with a different kind of corruption."""
    words = random_words(rng, 80)
    return [
        " ".join(word + rng.choice("#$*") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        "\n".join([random_prose(rng, 10)] * 12),
    ]


def reference_em_posteriors(rows):
    """Return the posterior probability of GOOD for each row of votes, using row-by-row EM."""

    def estimate_accuracy(votes, weights, label):
        correct_weight = sum(
            weight for vote, weight in zip(votes, weights) if vote == label
        )
        total_weight = sum(
            weight for vote, weight in zip(votes, weights) if vote != ABSTAIN
        )
        return (correct_weight + 0.7) / (total_weight + 1)

    def compute_joint_probs(weights, label):
        prior = (sum(weights) + 1) / (len(rows) + 2)
        accuracies = (estimate_accuracy(votes, weights, label) for votes in zip(*rows))
        vote_probs = [
            {label: accuracy, -label: 1 - accuracy, ABSTAIN: 1}
            for accuracy in accuracies
        ]
        return [
            prior * prod(probs[vote] for probs, vote in zip(vote_probs, row))
            for row in rows
        ]

    posteriors = [0.2 ** row.count(BAD) for row in rows]
    for _ in range(500):
        joint_good = compute_joint_probs(posteriors, GOOD)
        joint_bad = compute_joint_probs(
            [1 - posterior for posterior in posteriors], BAD
        )
        posteriors = [good / (good + bad) for good, bad in zip(joint_good, joint_bad)]
    return posteriors


def shape_of(byte):
    char = "a" if byte >= 0x80 else chr(byte)
    char_classes = (" \t", "\n\r", ".,;:", "!?", "'\"()-")
    matches = [
        char.islower(),
        char.isupper(),
        char.isdigit(),
        *(char in chars for chars in char_classes),
    ]
    return matches.index(True) + 1 if any(matches) else 0


def reference_score(text, model):
    data = (text or "").encode()
    words = data.lower().split()
    shapes = list(map(shape_of, data))
    if not words:
        return 0.0
    feature_hashes = splitmix64(np.arange(1, 7 + 9**3, dtype=np.uint64)).tolist()
    bigrams = list(zip(words, words[1:])) or words
    bigram_counts = Counter(bigrams)
    feature_groups = (
        [xxh3_64_intdigest(word) % len(model.weights) for word in words],
        [
            feature_hashes[min(bigram_counts[bigram].bit_length() - 1, 5)]
            for bigram in bigrams
        ],
        [
            feature_hashes[6 + 81 * a + 9 * b + c]
            for a, b, c in zip(shapes, shapes[1:], shapes[2:])
        ],
    )
    log_odds = model.bias + sum(
        model.weights[feature % len(model.weights)] * sqrt(count / len(group))
        for group in feature_groups
        for feature, count in Counter(group).items()
    )
    return 1 / (1 + exp(-log_odds))


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(16)
    texts = [random_prose(rng, rng.randrange(10, 300)) for _ in range(300)]
    return with_edge_case_rows(
        texts + [text for _ in range(15) for text in make_corrupted_texts(rng)]
    )


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_quality_model(documents(spark, training_rows), training_rows=250)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)
    is_good = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.02
    )


def test_label_model_matches_reference_em():
    rng = np.random.default_rng(3)
    true_labels = np.where(rng.random((300, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((300, 5)) < [0.95, 0.9, 0.85, 0.8, 0.6], true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < [0.9, 0.9, 0.8, 0.5, 0]
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.posterior(votes) == pytest.approx(
        reference_em_posteriors(votes.tolist()), abs=1e-4
    )


def test_scores_match_reference(spark, model, training_rows):
    texts = [text for _, text in training_rows]
    scored_df = score_quality(documents(spark, enumerate(texts)), model)
    actual = [score for _, score, _ in to_sorted_tuples(scored_df)]
    assert actual == pytest.approx(
        [reference_score(text, model) for text in texts], abs=1e-9
    )


def test_each_corruption_is_flagged_by_multiple_labeling_functions(spark):
    rng = random.Random(17)
    texts = [random_prose(rng, 100), "SHORT!!", *make_corrupted_texts(rng)]
    votes = dict(
        to_sorted_tuples(apply_labeling_functions(documents(spark, enumerate(texts))))
    )
    assert [
        {n for n, vote in zip(LABELING_FUNCTIONS, votes[text]) if vote == BAD}
        for text in texts
    ] == [
        set(),
        set(),
        {"symbols", "punctuation_runs", "non_prose", "line_ends"},
        {"capitals", "punctuation_runs", "non_prose"},
        {"symbols", "letterless_words", "non_prose", "line_ends"},
        {"vocabulary", "repeated_pairs", "repeated_lines"},
    ]


def test_drops_unseen_corrupted_text_and_keeps_unseen_prose(spark, model):
    rng = random.Random(18)
    good_texts = [
        random_prose(rng, n_words) for n_words in (10, 50, 200, 1000, 100_000)
    ]
    docs = documents(
        spark, enumerate([*good_texts, *make_corrupted_texts(rng), None, "", " \n"])
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(docs)[: len(good_texts)]


def test_scores_every_row_and_training_is_order_independent(
    spark, model, training_rows
):
    docs = documents(spark, training_rows[::-1]).repartition(5)
    assert np.array_equal(
        fit_quality_model(docs, training_rows=250).weights, model.weights
    )
    scores = to_sorted_tuples(score_quality(docs, model), "score")
    assert len(scores) == len(training_rows)
    assert all(0 <= score <= 1 for (score,) in scores)


def test_keeps_all_documents_in_clean_corpus(spark, training_rows):
    docs = documents(spark, training_rows[:40])
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == 40


def test_handles_empty_training_set(spark):
    untrained_model = fit_quality_model(documents(spark, []))
    scored_df = score_quality(
        documents(spark, [(1, "Words."), (2, None)]), untrained_model
    )
    assert to_sorted_tuples(scored_df) == [(1, 0.5, True), (2, 0.0, False)]


def test_predictions_agree_with_unseen_ground_truth_labels(spark, sample_corpus):
    kept_by_id = dict(
        to_sorted_tuples(quality_scores(spark, sample_corpus), "doc_id", "kept")
    )
    labels = read_rows(sample_corpus, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, kept_by_id[doc_id]) for doc_id, quality in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
