"""Weak supervision for text quality: a label model combines heuristic labeling functions.

Each labeling function votes good or bad, or abstains. Their per-class accuracies are estimated
from their agreement by expectation-maximisation (Dawid and Skene, 1979). This needs only the
number of documents per vote pattern, which Spark aggregates over the whole corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    size,
    struct,
    transform,
    xxhash64,
)

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.corpus import text_or_empty
from freightbook.llm.expressions import let, split_lines, split_words

GOOD, ABSTAIN, BAD = 1, 0, -1
# At most 3 ** MAX_LABELING_FUNCTIONS vote patterns are collected to the driver.
MAX_LABELING_FUNCTIONS = 12
# Ratios are unreliable on very short texts, so no labeling function votes BAD below this length.
MIN_WORDS_FOR_NEGATIVE_VOTE = 20

# Pseudo-counts of correct and incorrect votes, used as the prior for each accuracy.
_PRIOR_RIGHT, _PRIOR_WRONG = 0.7, 0.3
_EM_STEPS, _EM_TOLERANCE = 500, 1e-7
# Java regexes match an explicit list of Latin-1 characters much faster than a range or category.
_LOWERCASE_CHARS = "".join(filter(str.islower, map(chr, range(256))))


class LabelingFunction(NamedTuple):
    """Two SQL predicates over ``text`` and the metrics ``apply_labeling_functions`` computes."""

    bad: str
    good: str


LABELING_FUNCTIONS = {
    "symbols": LabelingFunction("symbols > 0.1 * words", "symbols < 0.01 * words"),
    "capitals": LabelingFunction("capitals > 0.2 * chars", "capitals < 0.06 * chars"),
    "punctuation_runs": LabelingFunction("runs > 0.1 * words", "runs < 0.01 * words"),
    "letterless_words": LabelingFunction(
        "letterless > 0.2 * words", "letterless < 0.05 * words"
    ),
    "non_prose": LabelingFunction(
        "non_prose > 0.06 * chars", "non_prose < 0.02 * chars"
    ),
    "vocabulary": LabelingFunction(
        "own_words < pow(words, 0.75)", "own_words > pow(words, 0.85)"
    ),
    "repeated_pairs": LabelingFunction(
        "own_pairs < 0.5 * words", "own_pairs > 0.75 * words"
    ),
    "repeated_lines": LabelingFunction("own_lines < 0.6 * lines", "own_lines = lines"),
    "line_ends": LabelingFunction("ended_lines < 0.7 * lines", "ended_lines = lines"),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and the per-class accuracy of each labeling function."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct vote patterns and their counts."""
        # Each kind of bad text triggers only some rules, so every BAD vote lowers the initial estimate.
        prob_good = 0.2 ** (patterns == BAD).sum(axis=1)
        for _ in range(_EM_STEPS):
            good_weights = counts * prob_good
            bad_weights = counts * (1 - prob_good)
            model = cls(
                (good_weights.sum() + 1) / (counts.sum() + 2),
                _estimate_accuracies(patterns, good_weights, GOOD),
                _estimate_accuracies(patterns, bad_weights, BAD),
            )
            prev_prob_good = prob_good
            prob_good = model.posterior(patterns)
            if np.abs(prob_good - prev_prob_good).max(initial=0) < _EM_TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )


def apply_labeling_functions(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
) -> DataFrame:
    """Return each ``text`` with a ``votes`` array holding one vote per labeling function."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"A label model weighs 1 to {MAX_LABELING_FUNCTIONS} labellers."
        )
    vote_exprs = (
        f"""CASE WHEN words >= {MIN_WORDS_FOR_NEGATIVE_VOTE} AND ({lf.bad}) THEN {BAD}
            WHEN {lf.good} THEN {GOOD} ELSE {ABSTAIN} END"""
        for lf in labeling_functions.values()
    )
    return _compute_text_metrics(docs).select(
        "text", *aliased_exprs(votes=f"array({', '.join(vote_exprs)})")
    )


def count_vote_patterns(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns in sorted order and the document count of each."""
    rows = sorted(
        apply_labeling_functions(docs, labeling_functions)
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([votes for votes, _ in rows]).reshape(
        -1, len(labeling_functions)
    )
    return patterns, np.array([count for _, count in rows], np.int64)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _estimate_accuracies(
    patterns: np.ndarray, weights: np.ndarray, true_label: int
) -> np.ndarray:
    correct_votes = weights @ (patterns == true_label)
    total_votes = weights @ (patterns != ABSTAIN)
    return (correct_votes + _PRIOR_RIGHT) / (total_votes + _PRIOR_RIGHT + _PRIOR_WRONG)


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    def compute_word_metrics(words):
        bigrams = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
        return struct(
            size(words).alias("words"),
            size(array_distinct(words)).alias("own_words"),
            size(array_distinct(bigrams)).alias("own_pairs"),
        )

    def compute_line_metrics(lines):
        sentence_end_pattern = r"""[.!?…。！？؟।]["'”’»)\]]*\s*$"""
        terminated_lines = F.filter(
            lines, lambda line: right(line, lit(8)).rlike(sentence_end_pattern)
        )
        return struct(
            size(lines).alias("lines"),
            size(array_distinct(lines)).alias("own_lines"),
            size(terminated_lines).alias("ended_lines"),
        )

    text = text_or_empty()
    # Collapse runs of lower-case prose to one letter so the regexes below scan far less text.
    collapsed_text = regexp_replace(
        text, f"[{_LOWERCASE_CHARS}][{_LOWERCASE_CHARS} ]*[{_LOWERCASE_CHARS}]", "a"
    )
    base_metrics = docs.select(
        text.alias("text"),
        collapsed_text.alias("outline"),
        let(split_words(text), compute_word_metrics).alias("of_words"),
        let(split_lines(text), compute_line_metrics).alias("of_lines"),
    )
    patterns = {
        "symbols": r"[#*$%&|<>]",
        "capitals": r"\p{Lu}",
        "runs": r"[!?#*$%&~=_]{2,}",
        "letterless": r"(?<!\S)[^\s\p{L}]++(?!\S)",
        "non_prose": r"[\p{Punct}&&[^.,'\"()-]]",
    }
    match_counts = {
        name: regexp_count("outline", lit(pattern))
        for name, pattern in patterns.items()
    }
    metrics = base_metrics.withColumns(match_counts | {"chars": length("text")})
    return metrics.select("text", "chars", *match_counts, "of_words.*", "of_lines.*")
