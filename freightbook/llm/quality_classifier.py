"""A weakly supervised quality classifier, trained on heuristics instead of manual labels.

The label model in ``weak_labels`` converts labeling function votes into the probability that a text
is high quality. Those soft labels train a logistic regression on hashed features. It uses words,
character classes and repetition rather than the votes, so it also scores texts on which the
labeling functions abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from freightbook.llm.arrays import pack, rows_of, splitmix64, unpack
from freightbook.llm.corpus import select_id_and_text, text_or_empty
from freightbook.llm.runtime import make_arrow_udf, checkpoint_to_storage
from freightbook.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    apply_labeling_functions,
    count_vote_patterns,
    sigmoid,
)
from freightbook.llm.words import hash_shingles, hash_words

NUM_FEATURES = 1024
MAX_TRAINING_ROWS = 8000
THRESHOLD = 0.5

_REGULARISATION, _STEPS = 2e-5, 400
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 1024, 1 << 20
# Each entry defines a character class. All unlisted bytes share one additional class.
_CHAR_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?",
    b"'\"()-",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.select(
    [np.isin(np.arange(256), list(chars)) for chars in _CHAR_CLASSES],
    range(1, _NUM_CHAR_CLASSES),
).astype(np.int16)


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear classifier trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        features = hashed_features(texts)
        return sigmoid(features @ self.weights + self.bias) * features.any(axis=1)


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
    training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``training_rows``.

    Sampling is hash-based, so the model does not depend on row order. Texts with no words are
    excluded. If there is no training data, the model scores every text that has words as 0.5.
    """
    non_blank_docs = select_id_and_text(docs).filter(col("text").rlike(r"\S"))
    patterns, counts = count_vote_patterns(non_blank_docs, labeling_functions)
    label_model = LabelModel.fit(patterns, counts)
    if not len(counts):
        return QualityModel(label_model, np.zeros(NUM_FEATURES), 0.0)
    votes, features = _sample_training_data(
        non_blank_docs, labeling_functions, training_rows, int(counts.sum())
    )
    return QualityModel(
        label_model, *_fit_logistic(features, label_model.posterior(votes))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and a ``kept`` flag for meeting the threshold.

    Null texts and texts with no words score 0. Each row's score depends only on its own text.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that ``score_quality`` flags as ``kept``."""
    return docs.filter(_score_column(docs, model) >= threshold)


def hashed_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text, all zeros for texts with no words.

    Three feature groups are hashed into it, each as square roots of relative frequencies: words,
    byte-level character class trigrams, and log-scaled repeat counts of word bigrams. Words that
    hash to the same feature count as one word.
    """
    n_texts = len(texts)
    word_hashes, n_words = hash_words(texts)
    bigram_hashes, n_bigrams = hash_shingles(word_hashes, n_words, 2)
    _, bigram_ids, bigram_counts = np.unique(
        bigram_hashes + rows_of(n_bigrams).astype(np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    repeat_histogram = _bincount_2d(
        rows_of(n_bigrams),
        np.log2(bigram_counts).astype(np.int64).clip(max=5)[bigram_ids],
        n_texts,
        6,
    )

    features = _sqrt_normalize(
        _bincount_2d(rows_of(n_words), _slots(word_hashes), n_texts, NUM_FEATURES)
    )
    extra_features = np.hstack(
        [
            _sqrt_normalize(repeat_histogram),
            _sqrt_normalize(_count_char_class_trigrams(texts)),
        ]
    )
    slots = _slots(
        splitmix64(np.arange(1, extra_features.shape[1] + 1, dtype=np.uint64))
    )
    for column in np.flatnonzero(extra_features.any(axis=0)):
        features[:, slots[column]] += extra_features[:, column]
    return features * (n_words > 0)[:, None]


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.score(batch) for batch in _split_into_batches(texts)])
        )

    return make_arrow_udf(docs.sparkSession, score, "double")(text_or_empty())


def _sample_training_data(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction],
    limit: int,
    n_docs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect votes and features for up to ``limit`` documents. Texts stay on the executors."""

    def pack_features(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            list(map(hashed_features, _split_into_batches(texts))), dtype=np.float16
        )
        return pack(matrix.ravel(), NUM_FEATURES * np.arange(len(matrix) + 1))

    sampled_docs = docs.filter(pmod(xxhash64("doc_id", "text"), lit(n_docs)) < limit)
    features = make_arrow_udf(docs.sparkSession, pack_features, "binary")("text")
    examples = apply_labeling_functions(sampled_docs, labeling_functions).select(
        "votes", features.alias("features")
    )
    examples = checkpoint_to_storage(examples, "quality-examples")
    sample = examples.orderBy(xxhash64("features", "votes")).limit(limit).toArrow()
    votes = np.array(sample["votes"].to_pylist()).reshape(-1, len(labeling_functions))
    return votes, unpack(sample["features"], np.float16)[0].reshape(-1, NUM_FEATURES)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft targets using Nesterov accelerated gradient descent."""
    n_samples = max(1, len(targets))
    centred = features.astype(np.float32)
    mean = centred.sum(axis=0) / n_samples
    centred -= mean
    # The loss curvature is at most a quarter of the mean squared row norm, including the bias term.
    step_size = 4 / (1 + np.einsum("ij,ij->", centred, centred) / n_samples)
    params = lookahead = np.zeros(NUM_FEATURES + 1)
    for iteration in range(_STEPS):
        weights = lookahead[:-1].astype(np.float32)
        bias = lookahead[-1]
        errors = ((sigmoid(centred @ weights + bias) - targets) / n_samples).astype(
            np.float32
        )
        gradient = np.append(errors @ centred + _REGULARISATION * weights, errors.sum())
        prev_params = params
        params = lookahead - step_size * gradient
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return params[:-1], float(params[-1] - mean @ params[:-1])


def _count_char_class_trigrams(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack(texts)
    counts = np.zeros((len(texts), _NUM_CHAR_CLASSES**3), np.int64)
    classes = _BYTE_TO_CHAR_CLASS[data]
    trigrams = (
        classes[:-2] * _NUM_CHAR_CLASSES + classes[1:-1]
    ) * _NUM_CHAR_CLASSES + classes[2:]
    for row, start, end in zip(counts, offsets, offsets[1:] - 2):
        for batch_start in range(start, end, _BYTES_AT_ONCE):
            batch = trigrams[batch_start : min(end, batch_start + _BYTES_AT_ONCE)]
            row += np.bincount(batch, minlength=len(row))
    return counts


def _bincount_2d(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_cols: int
) -> np.ndarray:
    return np.bincount(rows * n_cols + columns, minlength=n_rows * n_cols).reshape(
        n_rows, n_cols
    )


def _sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % NUM_FEATURES).astype(np.int64)


def _split_into_batches(texts: pa.Array) -> list[pa.Array]:
    return [
        texts.slice(start, _TEXTS_AT_ONCE)
        for start in range(0, len(texts), _TEXTS_AT_ONCE)
    ]
