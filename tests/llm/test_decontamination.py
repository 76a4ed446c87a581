import random
import re

import pytest

from freightbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, sort_rows, random_words, with_edge_case_rows
from tests.support import to_sorted_tuples

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS_SCHEMA = "item_id long, text string"


def find_words(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def reference_contamination(text, items):
    word_matches = find_words(text)
    words = [match[0] for match in word_matches]
    hit_mask = bytearray(len(word_matches))
    matched_ids = set()
    for item_id, item in items:
        item_words = [match[0] for match in find_words(item)]
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + size]) in ngrams:
                hit_mask[i : i + size] = b"\1" * size
                matched_ids.add(item_id)
    runs = [match.span() for match in re.finditer(b"\1+", hit_mask)]
    spans = [
        (word_matches[a].start(), word_matches[b - 1].end(), a, b - a) for a, b in runs
    ]
    return len(words), sum(hit_mask), sorted(map(str, matched_ids - {None})), spans


@pytest.fixture(scope="module")
def items():
    rng = random.Random(10)
    texts = [
        " ".join(random_words(rng, size, "abé😀k1"))
        for size in (30, 25, 11, 10, 9, 2, 1)
    ]
    edge_cases = [
        (20, None),
        (21, " ?! "),
        (None, "no id here"),
        (7, texts[0]),
        (100, texts[0]),
    ]
    return [*enumerate(texts, start=7), *edge_cases]


@pytest.fixture(scope="module")
def rows(items):
    rng, texts = random.Random(11), []
    for _ in range(120):
        words = random_words(rng, rng.randrange(4))
        for _, item in rng.sample(items, 2):
            words += (item or "").split()[
                rng.choice([0, 0, 1, 12]) : rng.choice([9, 22, 99])
            ]
        separators = rng.choices(
            [" "] * 30 + [", ", "\n\n", "_", " -- "] * 5 + ["x"], k=len(words)
        )
        texts.append(
            "".join(
                word.replace("a", "A") + sep for word, sep in zip(words, separators)
            )
        )
    return with_edge_case_rows([*texts, f"{items[0][1]} and " * 1500])


def test_contamination_matches_brute_force(spark, rows, items):
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    expected = sort_rows(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )
    assert to_sorted_tuples(find_contamination(docs_df, benchmark_df)) == expected

    clean_ids = {doc_id for doc_id, _, n_hit, *_ in expected if not n_hit}
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert to_sorted_tuples(clean_df) == [
        row for row in to_sorted_tuples(docs_df) if row[0] in clean_ids
    ]


def test_overlapping_patterns_match_brute_force(spark):
    rng = random.Random(12)
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(5, 16)))) for n in range(25)
    ]
    rows = [
        (n, " ".join(rng.choices("aaabbbc", k=rng.randrange(200)))) for n in range(100)
    ]
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(result_df) == [
        (n, *reference_contamination(text, items)) for n, text in rows
    ]


def test_large_benchmark_uses_single_scan_without_shuffle_or_join(spark):
    rng = random.Random(13)
    vocabulary = random_words(rng, 5000)
    items = [(n, " ".join(rng.choices(vocabulary, k=50))) for n in range(10_000)]
    leaked_items = items[::500]
    rows = [(n, f"Before. {text[9:200]} after") for n, text in leaked_items] + [
        (-1, "clean text")
    ]

    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Exchange|Join", plan)
    assert to_sorted_tuples(result_df) == sorted(
        (n, *reference_contamination(text, leaked_items)) for n, text in rows
    )


def test_spans_locate_questions_and_answers_in_original_text(spark):
    text = "Déjà 😀: WHAT is...six  times seven?! Sixty, or forty-two; not fortytwo."
    benchmark_rows = [("q1", "What is six times seven?", "Forty two")]
    benchmark_df = spark.createDataFrame(
        benchmark_rows, "item_id string, question string, answer string"
    )
    result_df = find_contamination(
        documents(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    )
    passages = [text[span.start : span.end] for span in result_df.first().spans]
    assert passages == ["WHAT is...six  times seven", "forty-two"]


def test_empty_tables(spark, items):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), empty_benchmark_df
    )
    assert to_sorted_tuples(result_df) == [(1, 2, 0, [], [])]
    assert find_contamination(
        documents(spark, []), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).isEmpty()
