import random
import re
from collections import Counter

from pyspark.sql.functions import col

from freightbook.llm.quality_rules import apply_quality_rules, classify_line
from freightbook.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    random_words,
    random_prose,
    read_rows,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples

WORD_PATTERN = re.compile(r"[^ \t-\r]+")
BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_CASES = {
    "An ordinary sentence.": None,
    "She said, “Is it $5?”": None,
    "A paragraph that was cut off. Its last sentence never": None,
    "これは文です。": None,
    "Home | News | About us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more…": "navigation",
    "This site uses cookies.": "boilerplate",
    "ALL RIGHTS RESERVED": "boilerplate",
    "A heading without an end": "punctuation",
    "version 3.5": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "one### two$$$ three.": "punctuation",
}


def reference_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(8)
    fragments = ["a ", "b ", "A ", "é😀 ", "c\n", "\n", " \n", "\r\n", "#|", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    unique = [f"w{number}" for number in range(50)]
    texts += map(
        " ".join,
        [unique, unique[1:], unique[:26] + ["x"] * 26, unique[:26] + ["x"] * 27],
    )
    rows = with_edge_case_rows([*texts, random_prose(rng, 40_000) * 2])
    actual = to_sorted_tuples(
        apply_quality_rules(documents(spark, rows)), "doc_id", *BASE
    )
    assert actual == sort_rows(
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text in rows
    )


def test_classify_line_reports_expected_failure(spark):
    lines_df = documents(spark, enumerate(LINE_CASES))
    assert (
        dict(
            to_sorted_tuples(
                lines_df.select("text", classify_line(col("text"))["failure"])
            )
        )
        == LINE_CASES
    )


def test_removes_failing_lines_and_rejects_heavily_trimmed_documents(spark):
    rng = random.Random(9)
    body = random_prose(rng, 90)
    menu = " | ".join(random_words(rng, 70))
    noisy_text = f"Menu\n{body}\n\n{body.splitlines()[0]}\nAll rights reserved.\nno end"
    rows = [(1, noisy_text), (2, f"{menu}\n{body}"), (3, "Too short."), (4, None)]
    count_columns = (
        f"n_{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
    )
    result_df = apply_quality_rules(documents(spark, rows))
    assert to_sorted_tuples(
        result_df, "doc_id", "base_failed", "kept", *count_columns, "clean_text"
    ) == [
        (1, False, True, 1, 1, 1, body),
        (2, False, False, 1, 0, 0, body),
        (3, True, False, 0, 0, 0, "Too short."),
        (4, True, False, 0, 0, 0, ""),
    ]


def test_rule_results_agree_with_ground_truth_labels(spark, sample_corpus):
    result_df = quality_rule_verdicts(spark, sample_corpus)
    kept_by_id = dict(
        to_sorted_tuples(result_df.filter("n_words >= 50"), "doc_id", "kept")
    )
    labels = read_rows(sample_corpus, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, kept_by_id[doc_id])
        for doc_id, quality in labels
        if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert_no_python_udfs(result_df)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
