"""Data profiling for invoice columns, including the effects of cleaning and type inference."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import AMOUNT_CHARACTERS, clean_amount
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.functions.text import (
    DECIMAL_PATTERN,
    EXPONENT_PATTERN,
    is_missing,
    is_missing_token,
    matches_pattern,
)
from freightbook.operators.columns import cells
from freightbook.operators.joins import left_join_lookup
from freightbook.operators.partitioning import repartition_if_few_splits
from freightbook.schemas import AMOUNT_COLUMNS, INVOICE_COLUMNS, TEXT_COLUMNS
from freightbook.sources.snapshot import Snapshot

# An opening parenthesis, the Unicode minus sign and the accounting "CR" all mark a negative amount.
_NEGATIVE_SIGN_PATTERN = "[(\N{MINUS SIGN}]|CR"


def guess_column_types(lines: DataFrame) -> DataFrame:
    """Return the type that schema inference would assign to each column of each file.

    ``zeros_lost`` counts the values, such as the account ``007``, that would lose leading zeros.
    """

    def matches_trimmed(pattern: str) -> str:
        return matches_pattern(
            "value", rf"\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+"
        )

    kind = first_matching_label(
        missing=is_missing("value"),
        text=f"NOT {matches_trimmed(f'{DECIMAL_PATTERN}(?:{EXPONENT_PATTERN})?')}",
        fraction="contains(value, '.') OR contains(value, 'e') OR contains(value, 'E')",
        leading_zero=matches_trimmed("[+-]?0[0-9]++"),
        otherwise="integer",
    )
    inferred_type = first_matching_label(
        empty="bool_and(kind = 'missing')",
        text="bool_or(kind = 'text')",
        integer="bool_and(kind IN ('integer', 'leading_zero'))",
        otherwise="float",
    )
    return (
        cells(repartition_if_few_splits(lines), ["staged_name"], INVOICE_COLUMNS)
        .select("*", *aliased_exprs(kind=kind))
        .groupBy("staged_name", "column_name")
        .agg(
            *aliased_exprs(
                inferred_type=inferred_type,
                missing_values="count_if(kind = 'missing')",
                zeros_lost="if(bool_or(kind = 'text'), 0, count_if(kind = 'leading_zero'))",
            )
        )
    )


def classify_amounts(lines: DataFrame) -> DataFrame:
    """Count values by format for each client and amount column, with an example of each format."""
    kind = first_matching_label(
        missing=is_missing("value"),
        unreadable=f"{clean_amount('value')} IS NULL",
        exponent=matches_pattern("value", DECIMAL_PATTERN + EXPONENT_PATTERN),
        no_digits="NOT value RLIKE '[0-9]'",
        plain=matches_pattern("value", f"[{AMOUNT_CHARACTERS}]+"),
        lost_sign=f"value RLIKE '{_NEGATIVE_SIGN_PATTERN}' AND NOT contains(value, '-')",
        decimal_comma=r"value RLIKE r',[0-9]{1,2}\z'",
        otherwise="decorated",
    )
    keys = ["clientid", "column_name", "kind"]
    values = cells(
        repartition_if_few_splits(lines), ["clientid", "staged_name"], AMOUNT_COLUMNS
    )
    file_counts = (
        values.select("*", *aliased_exprs(kind=kind))
        .groupBy(*keys)
        .agg(*aliased_exprs(files="count(DISTINCT staged_name)"))
    )
    # min() on a string column needs a sort-based aggregate, so run it on distinct values only.
    examples = (
        values.groupBy("clientid", "column_name", "value")
        .agg(*aliased_exprs(uses="count(*)", kind=kind))
        .groupBy(*keys)
        .agg(*aliased_exprs(value_count="sum(uses)", example="min(value)"))
    )
    return left_join_lookup(examples, file_counts, keys).select(
        *keys, "value_count", "files", "example"
    )


def profile_text_columns(facts: DataFrame) -> DataFrame:
    """Profile each client's text columns: nulls, null tokens, cardinality, max length and mode.

    Values are pre-aggregated into counts, so other metrics are evaluated once per distinct value.
    """
    value_counts = (
        cells(facts, ["childid"], TEXT_COLUMNS)
        .groupBy("childid", "column_name", "value")
        .agg(*aliased_exprs(uses="count(*)"))
    )
    most_frequent = (
        "min(struct(-uses AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return value_counts.groupBy("childid", "column_name").agg(
        *aliased_exprs(
            fact_rows="sum(uses)",
            null_values="sum(if(value IS NULL, uses, 0))",
            token_values=f"sum(if({is_missing_token('value')}, uses, 0))",
            distinct_values="count(value)",
            max_length="max(length(value))",
            top_value=f"({most_frequent}).value",
            top_count="max(if(value IS NULL, 0, uses))",
        )
    )


def infer_column_types(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report where schema inference would strip leading zeros from identifiers."""
    return guess_column_types(Snapshot(spark, snapshot_dir).parsed_lines)


def amount_cleaning_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the amounts whose sign or magnitude the format-unaware cleaning rule may change."""
    return classify_amounts(Snapshot(spark, snapshot_dir).parsed_lines)


def fact_column_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the fact table's unvalidated text columns for each client."""
    return profile_text_columns(Snapshot(spark, snapshot_dir).facts)
