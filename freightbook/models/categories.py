"""Charge category classification from free-text descriptions.

The model is a decision list (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994).
Each feature of a description (a unigram, a bigram or the full normalized text) predicts its most
frequent category, and the most reliable feature wins. The list is applied with a join, so neither
the vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs
from freightbook.models import IS_HELD_OUT
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.operators.joins import left_join_lookup
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

# Strip punctuation and reference numbers of four or more digits, which do not predict the category.
_NORMALIZED_DESCRIPTION = r"trim(regexp_replace(lower(chargedescription), r'(?:[0-9]{4,}|[^\p{L}0-9])++', ' '))"

# Pseudocount added to each feature's errors, so that rare features are not overrated.
_SMOOTHING = 2

# Every description includes the empty feature, a fallback that predicts the most common category.
_FEATURES = """array_distinct(concat(
    array('', concat('=', wording)),
    words,
    transform(words, (word, at) -> concat(coalesce(get(words, at - 1), '^'), ' ', word))))"""


def predict_categories(lines: DataFrame, is_example: str) -> DataFrame:
    """Add ``predicted_category`` to lines with a description, training on rows where ``is_example``.

    The prediction is null only if there are no training examples. Normalized descriptions are
    deduplicated before feature extraction.
    """
    normalized = with_columns_evaluated_once(lines, wording=_NORMALIZED_DESCRIPTION)
    label = f"if({is_example}, chargecategory, NULL)"
    label_counts = normalized.groupBy("wording", *aliased_exprs(category=label)).agg(
        *aliased_exprs(lines="count(*)")
    )
    label_counts = materialize(label_counts, "wordings")

    rules = _fit_decision_list(label_counts.filter("category IS NOT NULL"))
    predictions = (
        left_join_lookup(
            _explode_features(label_counts.select("wording").distinct()),
            rules,
            ["clue"],
        )
        .groupBy("wording")
        .agg(*aliased_exprs(predicted_category="max(rule).category"))
    )
    return left_join_lookup(
        normalized, materialize(predictions, "predictions"), ["wording"]
    ).drop("wording")


def _fit_decision_list(examples: DataFrame) -> DataFrame:
    """Return one ``rule`` per feature (``clue``). The rule that sorts highest wins.

    A full description seen at least twice with the same category outranks its n-grams.
    """
    rule = f"""struct(
        clue LIKE '=%' AND max(lines) > 1 AS is_known_wording,
        clue != '' AS is_specific,
        max(lines) / (sum(lines) + {_SMOOTHING}) AS reliability,
        max(struct(lines, category)).category AS category)"""
    return (
        _explode_features(examples)
        .groupBy("clue", "category")
        .agg(*aliased_exprs(lines="sum(lines)"))
        .groupBy("clue")
        .agg(*aliased_exprs(rule=rule))
    )


def _explode_features(descriptions: DataFrame) -> DataFrame:
    tokenized = with_columns_evaluated_once(descriptions, words="split(wording, ' ')")
    return tokenized.select(
        *descriptions.columns, *aliased_exprs(clue=f"explode({_FEATURES})")
    )


def learn_charge_categories(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Predict a category for each line with a description, so missing categories can be imputed.

    ``row_role`` marks each line as training data, held out for testing, or unlabeled.
    """
    row_role = f"""CASE WHEN chargecategory IS NULL THEN 'unlabeled'
        WHEN {IS_HELD_OUT} THEN 'held_out' ELSE 'train' END"""
    lines = (
        Snapshot(spark, snapshot_dir)
        .facts.filter("chargedescription IS NOT NULL")
        .select(
            "controlno",
            "trackingnumber",
            "chargedescription",
            "chargecategory",
            *aliased_exprs(row_role=row_role),
        )
    )
    return predict_categories(lines, is_example="row_role = 'train'")
