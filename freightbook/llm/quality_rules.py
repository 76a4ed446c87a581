"""Rule-based text cleaning: line-level filters followed by document-level filters.

Navigation, boilerplate, badly punctuated, blank and duplicate lines are removed. A document is
rejected if cleaning removes too much of its text, or if the original is too short or too
repetitive. Everything runs as a single projection of built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from freightbook.llm.corpus import text_or_empty
from freightbook.llm.expressions import let, split_lines, split_words, total

REPEAT_WINDOW = 3

_SYMBOLS = "#*$%&|<>"
_NOISE_CHARS = _SYMBOLS + "!?{}~=_"
_MENU_SEPARATORS = "|>·"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
# Navigation patterns match whole lines; boilerplate patterns match legal and technical phrases.
_MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to (main )?content",
    "read more",
    "log ?in",
    "log ?out",
    "sign (in|up|out)",
    "share( this)?",
    "contact us",
)
_BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "copyright ©",
    "licensed under",
    "released under the .{1,40} licen[cs]e",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting lines and documents. Ratios are given as percentages."""

    min_words: int = 50
    max_repeated_words: int = 50
    max_lost_text: int = 40
    max_line_noise: int = 15
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each ``doc_id`` with its quality metrics, a ``kept`` flag and its ``clean_text``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in a
    repeated 3-word window) describe the original text, from which ``base_failed`` is determined.
    ``n_<rule>_lines`` and ``lost_chars`` report what cleaning removed. Null or empty texts have
    zero metrics and are rejected. Rows are evaluated independently, so duplicate rows and null ids
    pass through. Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    metrics = docs.select(
        "doc_id",
        let(split_words(text_or_empty()), _compute_word_stats).alias("words"),
        let(
            split_lines(text_or_empty()), lambda lines: _clean_lines(lines, thresholds)
        ).alias("lines"),
    ).select("doc_id", "words.*", "lines.*")

    n_words = col("n_words")
    lost_chars = col("line_chars") - F.length("clean_text")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_words * n_words
    )
    within_loss_limit = 100 * lost_chars <= thresholds.max_lost_text * col("line_chars")
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
        lost_chars.alias("lost_chars"),
        "clean_text",
    )


def classify_line(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of the line's ``symbols`` count and its ``failure`` reason.

    The reason is navigation, boilerplate or punctuation, or null if the line passes.
    """

    def classify(special_chars: Column) -> Column:
        def count_chars(characters: str) -> Column:
            return F.length(_keep_characters(special_chars, characters)).cast("long")

        length = F.length(line).cast("long")
        n_separators = count_chars(_MENU_SEPARATORS)
        n_noise = count_chars(_NOISE_CHARS)
        is_menu = (n_separators >= 2) & (
            length <= thresholds.max_menu_item_chars * (n_separators + 1)
        )
        is_short = length <= thresholds.max_notice_chars
        is_menu_item = is_short & line.rlike(
            rf"(?i)^\s*({'|'.join(_MENU_ITEMS)})[\s.…»›>]*$"
        )
        is_boilerplate = is_short & line.rlike(
            rf"(?i)(?<![a-z])({'|'.join(_BOILERPLATE_PATTERNS)})"
        )
        is_noisy = (n_noise > 1) & (100 * n_noise > thresholds.max_line_noise * length)
        failure = (
            when(is_menu | is_menu_item, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
        )
        return struct(count_chars(_SYMBOLS).alias("symbols"), failure.alias("failure"))

    return let(_keep_characters(line, _NOISE_CHARS + _MENU_SEPARATORS), classify)


def _keep_characters(text: Column, characters: str) -> Column:
    return regexp_replace(text, f"[^{characters}]+", "")


def _clean_lines(lines: Column, thresholds: QualityThresholds) -> Column:
    def build_summary(line_results: Column) -> Column:
        def count_failures(rule: str) -> Column:
            count = size(
                F.filter(line_results, lambda result: result["failure"] == rule)
            )
            return count.cast("long").alias(f"n_{rule}_lines")

        valid_lines = F.filter(lines, lambda _, i: line_results[i]["failure"].isNull())
        return struct(
            total(line_results["symbols"]).alias("n_symbols"),
            (size(lines) - size(array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            *map(count_failures, ("navigation", "boilerplate", "punctuation")),
            F.length(array_join(lines, "\n")).cast("long").alias("line_chars"),
            array_join(array_distinct(valid_lines), "\n").alias("clean_text"),
        )

    return let(
        transform(lines, lambda line: classify_line(line, thresholds)), build_summary
    )


def _compute_word_stats(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(array_join(words, "")).cast("long").alias("word_chars"),
        _count_words_in_repeated_windows(words).alias("n_repeat_words"),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting makes equal windows adjacent, which avoids quadratic cost on long texts. String sorts
    are slow, so windows are first sorted by an integer key with the hash in the high bits and the
    position in the low bits. Only windows that share a hash are then compared as text.
    """

    def get_window(pos: Column) -> list[Column]:
        return [
            words[pos],
            *(words[pos + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def find_candidate_positions(keys: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(0), size(keys)),
            lambda i: shiftright(get(keys, i).bitwiseXOR(get(keys, i + 1)), 32) == 0,
        )
        matched_keys = flatten(
            transform(match_indices, lambda i: array(keys[i], keys[i + 1]))
        )
        positions = transform(
            array_distinct(matched_keys), lambda key: key.bitwiseAND(2**32 - 1)
        )
        return positions.cast("array<int>")

    def build_phrase(pos: Column) -> Column:
        return struct(concat_ws(" ", *get_window(pos)).alias("phrase"), pos.alias("at"))

    def find_repeated_starts(sorted_phrases: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_phrases, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_phrase) | (entry["phrase"] == next_phrase)

        return sort_array(F.filter(sorted_phrases, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, i: Column) -> Column:
            return least(lit(REPEAT_WINDOW), get(starts, i + 1) - start)

        return total(transform(starts, count_non_overlapping_words))

    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    keys = transform(
        start_words,
        lambda _, pos: shiftleft(xxhash64(*get_window(pos)), 32).bitwiseOR(pos),
    )
    phrases = sort_array(
        transform(let(sort_array(keys), find_candidate_positions), build_phrase)
    )
    return let(let(phrases, find_repeated_starts), count_covered_words)
