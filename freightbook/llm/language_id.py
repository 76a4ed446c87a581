"""Language identification for documents that may contain several languages.

A document is modelled as a mixture: each short segment is written in one language, drawn according
to per-document mixture weights. Byte n-gram models give each segment's likelihood in each language,
and expectation-maximisation estimates the weights. A language is selected only if it improves the
log-likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.pandas.types import from_arrow_type

from freightbook.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    positions_within_rows,
    rows_of,
)
from freightbook.llm.corpus import text_or_empty
from freightbook.llm.runtime import make_arrow_udf, prepare_session
from freightbook.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
# N-grams are hashed to slots. The model stores 8 bytes per observed (language, slot) pair.
SLOT_BITS = 18
MAX_MODEL_BYTES = 64 << 20
SEGMENT_BYTES = 24
# Each additional language must improve the log-likelihood by this much, plus log(n_segments) / 2.
LANGUAGE_PENALTY = 8.0

# Smoothing weight for interpolating each language's n-gram distribution with the average one.
_BACKGROUND_WEIGHT = 0.02
# Overlapping n-grams count the same evidence roughly this many times.
_NGRAM_OVERLAP = 3
# Floor on a segment's likelihood in any language, relative to its most likely language.
_OUTLIER_PROBABILITY = 1e-3
_EM_STEPS, _EM_TOLERANCE = 50, 1e-3
_BATCH_BYTES = 1024 * SEGMENT_BYTES
_MAX_LANGUAGES_IN_MEMORY = 32
_LETTER = regex.compile(r"\p{L}")
_LETTER_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed n-grams, in compressed sparse row (CSR) format.

    The entries for slot s span ``offsets[s]`` to ``offsets[s + 1]``. In each entry, ``column`` is
    an index into ``languages`` and ``gain`` is the log-likelihood ratio against a language that was
    never observed in that slot.
    """

    languages: list[str]
    slot_bits: int
    offsets: np.ndarray
    column: np.ndarray
    gain: np.ndarray

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language, its score, and the selected languages with their weights."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, []
        scores = self._score_stretches(_normalize_text(text))
        selected, weights = select_languages(scores)
        totals = scores.sum(axis=0, dtype=np.float64)
        odds = np.exp(totals - totals.max())
        confidence = odds[selected].sum() / odds.sum()
        mixture = [
            (self.languages[index], float(weight))
            for index, weight in zip(selected, weights)
        ]
        return mixture[0][0], min(1.0, float(confidence * weights[0])), mixture

    def _score_stretches(self, normalized_text: bytes) -> np.ndarray:
        batch_scores = []
        for slots in _iter_ngram_slots(normalized_text, self.slot_bits):
            segment_starts = np.arange(0, len(slots[0]), SEGMENT_BYTES)
            byte_scores = sum(map(self._gains, slots))
            batch_scores.append(np.add.reduceat(byte_scores, segment_starts))
        return np.concatenate(batch_scores) / _NGRAM_OVERLAP

    def _gains(self, slots: np.ndarray) -> np.ndarray:
        """Return gains by slot (row) and language (column). Small models cache a dense matrix."""
        if len(self.languages) > _MAX_LANGUAGES_IN_MEMORY:
            return self._spelled_out(slots)
        return self._all_gains.take(slots, axis=0)

    @cached_property
    def _all_gains(self) -> np.ndarray:
        return self._spelled_out(np.arange(1 << self.slot_bits))

    def _spelled_out(self, slots: np.ndarray) -> np.ndarray:
        counts = self.offsets[slots + 1] - self.offsets[slots]
        entries = np.repeat(self.offsets[slots], counts) + positions_within_rows(counts)
        gains = np.zeros((len(slots), len(self.languages)), np.float32)
        gains[rows_of(counts), self.column[entries]] = self.gain[entries]
        return gains


def fit_language_model(
    labelled_docs: DataFrame, model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Fit an n-gram model on every ``text`` with a non-null ``lang``, for any number of languages.

    Duplicate rows are counted each time, and texts with no letters are skipped. Counts are
    pre-aggregated within each task, so a dominant language does not cause skew. Adjacent slots are
    merged until the model fits in ``model_bytes``; no counts are discarded.
    """
    prepare_session(labelled_docs.sparkSession)
    rows = labelled_docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    counts = rows.where("lang IS NOT NULL").mapInArrow(
        _count_ngrams, "lang string, slot int, seen long"
    )
    for slot_bits in range(SLOT_BITS, 0, -1):
        aggregated = counts.groupBy("lang", "slot").agg(F.sum("seen").alias("seen"))
        totals, metrics = materialize_with_metrics(
            aggregated, "ngram-counts", entries="count(*)"
        )
        if 8 * metrics["entries"] <= model_bytes:
            break
        counts = totals.withColumn("slot", shiftright("slot", 1))
    return _build_smoothed_model(totals.toArrow().sort_by("slot"), slot_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, a ``score`` and the full ``mixture``.

    The score is the primary language's share of the text times the probability that the right
    languages were selected. A text with no letters, or any text if the model is empty, gets ``und``
    with score 0. Ties are broken by language name. Predictions depend only on the text, so
    duplicate rows get the same result and other columns are ignored. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in to_bytes_list(texts))
        return pa.array(
            list(map(broadcast_model.value.identify, decoded)), _PREDICTION_TYPE
        )

    prediction_type = from_arrow_type(_PREDICTION_TYPE).simpleString()
    prediction = make_arrow_udf(docs.sparkSession, identify, prediction_type)(
        text_or_empty()
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def select_languages(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages by penalised likelihood; return indices and weights, largest first.

    ``scores`` holds the log-likelihood of each segment (row) in each language (column). Languages
    are tried in order of weight in the full mixture, whose likelihood is an upper bound for any
    subset.
    """
    likelihoods = (
        np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
        + _OUTLIER_PROBABILITY
    )
    penalty = LANGUAGE_PENALTY + np.log(len(scores)) / 2
    all_weights, upper_bound = _fit_mixture(likelihoods)
    first, *candidates = np.argsort(-all_weights, kind="stable")
    selected = [first]
    weights = np.ones(1)
    loglik = np.log(likelihoods[:, first]).sum()
    for language in candidates:
        if upper_bound - loglik <= penalty:
            break
        candidate_weights, candidate_loglik = _fit_mixture(
            likelihoods[:, [*selected, language]]
        )
        if candidate_loglik - loglik > penalty:
            selected = [*selected, language]
            weights = candidate_weights
            loglik = candidate_loglik
    order = np.argsort(-weights, kind="stable")
    return np.array(selected)[order], weights[order]


def _fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture weights by expectation-maximisation and return them with their log-likelihood."""
    n_segments, n_languages = likelihoods.shape
    weights = np.full(n_languages, 1 / n_languages)
    for _ in range(_EM_STEPS):
        prev_weights = weights
        weights = weights * (1 / (likelihoods @ weights) @ likelihoods) / n_segments
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights, np.log(likelihoods @ weights).sum()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << SLOT_BITS, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, slot_counts = counts.popitem()
            slots = np.flatnonzero(slot_counts).astype(np.int32)
            labels = pa.repeat(language, len(slots))
            yield pa.record_batch(
                {"lang": labels, "slot": slots, "seen": slot_counts[slots]}
            )

    for batch in batches:
        for language, content in zip(
            batch["lang"].to_pylist(), to_bytes_list(batch["text"])
        ):
            if _LETTER.search(text := content.decode(errors="replace")):
                for slots in _iter_ngram_slots(_normalize_text(text), SLOT_BITS):
                    np.add.at(counts[language], np.concatenate(slots), 1)
            if len(counts) > _MAX_LANGUAGES_IN_MEMORY:
                yield from flush()
    yield from flush()


def _build_smoothed_model(totals: pa.Table, slot_bits: int) -> LanguageModel:
    """Build a smoothed model in which unseen n-grams favour no language."""
    languages = pc.unique(totals["lang"]).sort()
    language_index = pc.index_in(totals["lang"], languages).to_numpy()
    slots = totals["slot"].to_numpy()
    counts = totals["seen"].to_numpy()
    frequency = counts / np.bincount(language_index, counts)[language_index]
    mean_frequency = np.bincount(slots, frequency)[slots] / max(1, len(languages))
    background = (mean_frequency + 1 / (1 << slot_bits)) / 2
    gain = np.log1p(
        (1 - _BACKGROUND_WEIGHT) * frequency / (_BACKGROUND_WEIGHT * background)
    ).astype(np.float32)
    offsets = lengths_to_offsets(np.bincount(slots, minlength=1 << slot_bits))
    return LanguageModel(
        languages.to_pylist(), slot_bits, offsets, language_index, gain
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase, replace ASCII non-letters with spaces, collapse whitespace and pad both ends."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTER_NORMALIZATION_TABLE).split()
    )


def _iter_ngram_slots(
    normalized_text: bytes, slot_bits: int
) -> Iterator[list[np.ndarray]]:
    """Yield the hash slot of the n-gram at each byte, in batches of one array per n-gram length."""
    four_grams = np.ndarray(
        len(normalized_text) - 1, "<u4", normalized_text + b"  ", strides=(1,)
    )
    for start in range(0, len(four_grams), _BATCH_BYTES):
        batch = four_grams[start : start + _BATCH_BYTES].copy()
        hashes = (
            (batch & 256**size - 1) * np.uint32(0x9E3779B1) for size in NGRAM_BYTES
        )
        yield [(hashed >> 32 - slot_bits).astype(np.intp) for hashed in hashes]
