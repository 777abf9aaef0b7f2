"""Document quality scoring with ordinal regression on hashed text features.

A single weight vector scores each document, and ordered thresholds convert the score to the probability of reaching
each grade or higher. The model is fitted on a bounded sample of the rated documents, with features computed in Spark,
and is then applied to all documents in a single pass with no shuffle.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    struct,
    when,
    xxhash64,
)

from spokeflow.llm.columns import evaluate_once, with_struct_fields
from spokeflow.llm.ordinal import SparseRows, fit_cumulative_link, log_count_ratios
from spokeflow.llm.texts import (
    Texts,
    lengths_to_bounds,
    map_texts,
    bounds_to_parent_indices,
)
from spokeflow.llm.words import Bags, Words, mix64

_NUM_HASHED_FEATURES = 1 << 18
_NUM_TEXT_STATISTICS = 6
_STEM_BYTES = 5
_PUNCTUATION = bytes(byte if chr(byte) in punctuation else 0 for byte in range(256))
_FEATURES_SCHEMA = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class QualityModel:
    """Fitted ordinal model. `grades` holds the training grades, ascending; `thresholds` separate adjacent grades."""

    weights: np.ndarray
    thresholds: tuple[float, ...]
    grades: tuple[float, ...]


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    sample_rows: int = 8000,
    penalty: float = 0.01,
    key: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
) -> QualityModel:
    """Fit a model on at most `sample_rows` rated documents, sampled by key hash. Higher grades are better.

    Ratings with a null key, a null grade or no matching document are ignored. Documents are deduplicated by key, and
    the lowest grade is used if there are several ratings. If the sample has only one grade, the model always predicts
    it; if the sample is empty, predictions are null.
    """
    valid_ratings = ratings.select(
        col(key).alias("id"), col(grade).cast("double").alias("grade")
    ).dropna()
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    min_grades = valid_ratings.groupBy("id").agg(F.min("grade").alias("grade"))
    matched_grades = min_grades.join(texts.select("id").distinct(), "id", "left_semi")
    sample = matched_grades.orderBy(xxhash64("id"), "id").limit(sample_rows)
    examples = (
        texts.join(broadcast(sample), "id")
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
    )
    featurized = examples.select(
        "id",
        "grade",
        map_texts(_extract_features, _FEATURES_SCHEMA, "text").alias("features"),
    )
    table = featurized.select("id", "grade", "features.*").toArrow().sort_by("id")

    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            np.zeros(_NUM_HASHED_FEATURES + _NUM_TEXT_STATISTICS),
            (),
            tuple(grades.tolist()),
        )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = SparseRows(
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        columns.offsets.to_numpy(),
    )
    relevance = log_count_ratios(
        rows, levels, _NUM_HASHED_FEATURES + _NUM_TEXT_STATISTICS
    )
    # Text statistics are present in every row, so presence-based ratios cannot measure their relevance.
    relevance[_NUM_HASHED_FEATURES:] = max(relevance.max(), 1)
    weights, thresholds = fit_cumulative_link(
        rows, levels, _NUM_HASHED_FEATURES + _NUM_TEXT_STATISTICS, penalty, relevance
    )
    return QualityModel(weights, tuple(thresholds.tolist()), tuple(grades.tolist()))


def with_quality(
    documents: DataFrame, model: QualityModel, min_grade: float, *, text: str = "text"
) -> DataFrame:
    """Add `expected_grade` and `tail_probability`, the probability that the grade is at least `min_grade`.

    Both are null if the model was fitted without ratings. Null text is treated as empty, and long text is never
    truncated. Rows are scored independently, so duplicates are preserved and empty input gives empty output. Existing
    columns with the two output names are overwritten; all others pass through unchanged, including nulls.
    """
    weights = model.weights

    def predict_from_score(score: Column) -> Column:
        tail_probs = [
            lit(1.0),
            *(1 / (1 + exp(threshold - score)) for threshold in model.thresholds),
        ]
        grade_deltas = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            (delta * prob for delta, prob in zip(grade_deltas, tail_probs)), lit(0.0)
        )
        tail_prob = next(
            (
                prob
                for grade, prob in zip(model.grades, tail_probs)
                if grade >= min_grade
            ),
            lit(0.0),
        )
        fields = struct(
            expected_grade.alias("expected_grade"), tail_prob.alias("tail_probability")
        )
        return when(lit(bool(model.grades)), fields)

    return with_struct_fields(
        documents,
        evaluate_once(
            map_texts(lambda texts: features(texts).dot(weights), "double", text),
            predict_from_score,
        ),
    )


def is_selected(min_probability: float = 0.5) -> Column:
    """Return a predicate that is true when `tail_probability` is at least `min_probability` or is null."""
    return coalesce(col("tail_probability") >= min_probability, lit(True))


def features(texts: Texts) -> SparseRows:
    """Return square-root term frequencies of hashed stems and punctuation runs, followed by the text statistics."""
    words = Words.of(texts)
    punct_runs = Words.of(texts, _PUNCTUATION)
    word_hashes = _stem_hashes(words)
    bounds = words.bounds + punct_runs.bounds
    order = np.argsort(np.append(words.starts, punct_runs.starts), kind="stable")
    buckets = (
        np.append(word_hashes, _stem_hashes(punct_runs))[order]
        % np.uint64(_NUM_HASHED_FEATURES)
    ).astype(np.int32)
    bags = Bags.count(buckets, bounds)
    frequencies = bags.counts / np.diff(bounds)[bounds_to_parent_indices(bags.bounds)]

    insert_at = np.repeat(bags.bounds[1:], _NUM_TEXT_STATISTICS)
    columns = np.insert(
        bags.keys,
        insert_at,
        np.tile(np.arange(_NUM_TEXT_STATISTICS) + _NUM_HASHED_FEATURES, len(texts)),
    )
    values = np.insert(
        np.sqrt(frequencies),
        insert_at,
        _compute_text_statistics(texts, words, word_hashes).ravel(),
    )
    return SparseRows(
        columns,
        values.astype(np.float32),
        bags.bounds + np.arange(len(texts) + 1) * _NUM_TEXT_STATISTICS,
    )


def _stem_hashes(words: Words) -> np.ndarray:
    """Hash the first `_STEM_BYTES` bytes of each word, which approximate the stem shared by its inflections."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(words.folded, np.zeros(8, np.uint8)), 8
    )
    unused_bits = 64 - 8 * np.minimum(words.ends - words.starts, _STEM_BYTES)
    return mix64(windows.view("<u8")[words.starts, 0] << unused_bits.astype(np.uint64))


def _compute_text_statistics(
    texts: Texts, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Compute the ratios of uppercase letters, digits, punctuation, long words, consecutive repeats and repeated bigrams.

    These capture signals that a bag of stems misses.
    """

    def compute_ratio(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / np.maximum(
            np.diff(bounds), 1
        )

    def compute_byte_ratio(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return compute_ratio(
            np.frombuffer(texts.data.tobytes().translate(table), bool), texts.bounds
        )

    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[words.bounds] = 0
    bigrams = Bags.count(hashes - (prev_hashes[:-1] >> np.uint64(1)), words.bounds)
    dup_bigram_ratio = np.diff(
        lengths_to_bounds(bigrams.counts - 1)[bigrams.bounds]
    ) / np.maximum(np.diff(words.bounds), 1)
    return np.column_stack(
        [
            *map(compute_byte_ratio, (ascii_uppercase, digits, punctuation)),
            compute_ratio(words.ends - words.starts > 4, words.bounds),
            compute_ratio(hashes == prev_hashes[:-1], words.bounds),
            dup_bigram_ratio,
        ]
    )


def _extract_features(texts: Texts) -> pa.Array:
    rows = features(texts)
    list_arrays = [
        pa.ListArray.from_arrays(rows.bounds, values)
        for values in (rows.columns, rows.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])
