"""Detect and mask credentials using regular expressions with a trigram index as a prefilter.

Each rule's pattern is converted to a Boolean trigram query. One pass builds the postings for those
trigrams; intersecting them gives each rule's candidate documents, and the regex runs only on those.
A rule with no required trigram runs on every text. No Python code runs on the executors.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from freightbook.functions.sql import sql_string_list
from freightbook.llm import corpus
from freightbook.llm.corpus import (
    quoted_columns,
    unique_column_name,
    text_or_empty,
    join_lookup,
)
from freightbook.llm.expressions import let, prefix_scan
from freightbook.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from freightbook.sources.scratch import materialize, materialize_with_metrics

MASK = "[SECRET]"
_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    The secret is capture ``group`` of each leftmost match, if at least ``min_length`` characters
    long. The pattern must use syntax common to Java and Python and must not match the empty string.
    The group must end where the match ends, so use a lookahead for any trailing context.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def query(self) -> Query:
        return build_trigram_query(self.pattern)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9+/_.~=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    whole_matches: Collection[SecretRule] = (),
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans``, sorted by ``start``, then ``rule`` index.

    Offsets are zero-based code points with an exclusive ``end``; spans of different ``kind`` may
    overlap. Null or empty texts have no spans. Rows with duplicate or null ids each get their own
    spans. Empty input returns no rows. Other columns are ignored regardless of their names.

    A span covers only the secret. For rules in ``whole_matches`` it covers the whole match,
    including leading context such as ``password =``.
    """
    joined, candidate_rules = _with_candidate_rules(docs, rules)
    return joined.select(
        "doc_id",
        _find_secret_spans(rules, candidate_rules, whole_matches).alias("spans"),
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous run of secret spans in the documents with ``mask``.

    ``length_column`` is recomputed for masked rows. Other rows, including null texts, are unchanged.
    """
    joined, candidate_rules = _with_candidate_rules(docs, rules)
    masked_text = let(
        _find_secret_spans(rules, candidate_rules),
        lambda spans: when(size(spans) > 0, _mask_spans(spans, mask)),
    )
    masked_column = unique_column_name(docs, "masked")
    updates = {"text": coalesce(masked_column, "text")}
    if length_column:
        updates[length_column] = coalesce(length(masked_column), length_column)
    return (
        joined.withColumn(masked_column, masked_text)
        .withColumns(updates)
        .select(*quoted_columns(docs))
    )


def build_trigram_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build an inverted index of the trigrams: one (``trigram``, ``doc_id``) row per occurrence."""
    case_combinations = (
        product(*zip(trigram, trigram.upper())) for trigram in trigrams
    )
    case_variants = sorted(
        {
            "".join(letters)
            for combinations in case_combinations
            for letters in combinations
        }
    )
    # Cast to binary because slicing by byte takes constant time, unlike slicing by character.
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
    return (
        texts.selectExpr(
            "*", "explode(sequence(1, greatest(1, length(bytes) - 2))) AS at"
        )
        .selectExpr("CAST(substring(bytes, at, 3) AS string) AS trigram", "doc_id")
        .filter(f"trigram IN ({sql_string_list(case_variants) or 'NULL'})")
        .withColumn("trigram", lower("trigram"))
    )


def find_candidate_rules(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each ``doc_id`` that matches a trigram query, with the matching ``rules`` indices."""
    doc_trigrams = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("trigrams")
    )
    rule_indices = [
        when(_matches_trigram_query(col("trigrams"), rule.query), rule_index)
        for rule_index, rule in enumerate(rules)
        if rule.query != MATCH_ALL
    ]
    candidate_rules = array_compact(array(*rule_indices).cast("array<int>"))
    return doc_trigrams.select("doc_id", candidate_rules.alias("rules")).filter(
        "size(rules) > 0"
    )


def _with_candidate_rules(
    docs: DataFrame, rules: Sequence[SecretRule]
) -> tuple[DataFrame, Column]:
    """Join the documents to their candidate rules without shuffling the documents.

    Returns the joined DataFrame and the candidate rules column. If there are too many candidates to
    broadcast, they are bucketed by id hash and each document gets the union of its bucket's rules.
    This adds regex evaluations but does not change the result.
    """
    postings = build_trigram_postings(
        docs, set().union(*(trigrams_in(rule.query) for rule in rules))
    )
    candidates, metrics = materialize_with_metrics(
        find_candidate_rules(postings, rules), "candidates", rows="count(*)"
    )
    if metrics["rows"] <= corpus.MOST_ROWS_TO_BROADCAST:
        return join_lookup(docs, candidates, "rules")
    bucket = pmod(xxhash64("doc_id"), lit(max(corpus.MOST_ROWS_TO_BROADCAST, 1)))
    bucketed = candidates.select(bucket.alias("doc_id"), explode("rules").alias("rule"))
    bucket_rules = bucketed.groupBy("doc_id").agg(collect_set("rule").alias("rules"))
    return join_lookup(
        docs, materialize(bucket_rules, "candidate-pools"), "rules", bucket
    )


def _matches_trigram_query(trigrams: Column, query: Query) -> Column:
    if isinstance(query, str):
        return array_contains(trigrams, query)
    conditions = [_matches_trigram_query(trigrams, part) for part in query.parts]
    return reduce(and_ if isinstance(query, AllOf) else or_, conditions)


def _find_secret_spans(
    rules: Sequence[SecretRule],
    candidate_rules: Column,
    whole_matches: Collection[SecretRule] = (),
) -> Column:
    spans_per_rule = []
    for rule_index, rule in enumerate(rules):
        has_match = text_or_empty().rlike(rule.pattern)
        if rule.query != MATCH_ALL:
            has_match = (
                coalesce(array_contains(candidate_rules, rule_index), lit(False))
                & has_match
            )
        rule_spans = _find_rule_spans(rule, rule_index, rule in whole_matches)
        spans_per_rule.append(
            when(has_match, rule_spans).otherwise(array().cast(_SPANS_TYPE))
        )
    return sort_array(concat(array().cast(_SPANS_TYPE), *spans_per_rule))


def _find_rule_spans(rule: SecretRule, rule_index: int, whole_match: bool) -> Column:
    """Return the spans matched by one rule.

    Spark does not expose match offsets, so they are computed as a running sum of gap and match
    lengths.
    """
    text = text_or_empty()
    pattern = lit(rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    segment_lengths = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    spans = zip_with(
        prefix_scan(array_compact(segment_lengths), add),
        regexp_extract_all(text, pattern, rule.group),
        lambda end, secret: when(
            length(secret) >= rule.min_length,
            struct(
                (end - length(secret)).alias("start"),
                lit(rule_index).alias("rule"),
                end.alias("end"),
                lit(rule.kind).alias("kind"),
            ),
        ),
    )
    if whole_match and rule.group:
        spans = zip_with(spans, matches, _expand_span_to_match)
    return F.filter(spans, lambda span: span.isNotNull())


def _expand_span_to_match(span: Column, match: Column) -> Column:
    return span.withField("start", span["end"] - length(match))


def _mask_spans(spans: Column, mask: str) -> Column:
    """Join the text segments outside all spans, using the mask as the separator."""
    text = make_valid_utf8(text_or_empty())
    gap_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    gap_ends = concat(spans["start"], array(length(text) + 1))

    def extract_segment(utf32: Column, start: Column, end: Column) -> Column:
        # Prepend a space so the decoder does not treat a leading U+FEFF as a byte-order mark.
        segment = concat(
            lit(b"\0\0\0 "), substring(utf32, 4 * start + 1, 4 * (end - start))
        )
        return when(
            (end > start) | (start == 0), substr(decode(segment, "UTF-32"), lit(2))
        )

    # UTF-32 is fixed-width, so a segment can be sliced without scanning the preceding text.
    segments = let(
        encode(text, "UTF-32"),
        lambda utf32: zip_with(
            gap_starts, gap_ends, lambda start, end: extract_segment(utf32, start, end)
        ),
    )
    return array_join(segments, mask)
