"""Identify languages with a nearest-centroid classifier that uses several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character 1- to 3-grams. Document frequencies are computed over
all labelled texts. Each language's centroids are fitted in a separate Spark group by spherical k-means on a bounded
sample, so that scripts, registers and boilerplate need not share one mean. Prediction is one pass with no shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from spokeflow.llm.columns import text_or_empty, with_struct_fields
from spokeflow.llm.texts import Texts, map_texts, iter_text_blocks

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_ROUNDS = 15
_MIN_CLUSTER_SIZE = 10
# A centroid's rejection threshold is this quantile of its members' distances, plus a margin for unseen texts.
_REACH_QUANTILE, _REACH_MARGIN = 0.99, 0.25


@dataclass(frozen=True)
class Ngrams:
    """Counts n-grams in 2**`bits` hash buckets. `letters` maps letters to lowercase and other characters to 0."""

    bits: int
    letters: np.ndarray

    @classmethod
    def hashed_to(cls, bits: int) -> "Ngrams":
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        letters = np.zeros(len(characters), np.uint32)
        alphabetic = np.flatnonzero(np.char.isalpha(characters))
        letters[alphabetic] = [
            ord(chr(code).lower()[0]) for code in alphabetic.tolist()
        ]
        return cls(bits, letters[: alphabetic[-1] + 2])

    def counts(self, text: str) -> np.ndarray | None:
        """Return counts per bucket, or None if the text has no letters. A run of non-letters is one separator."""
        codes = self.letters.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
        )
        codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)]
        if len(codes) == 1:
            return None
        hashes = [(codes + np.uint32(1)) * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> np.uint32(15)) + codes[offset:])
                * _HASH_MULTIPLIER
            )
        return np.bincount(
            np.concatenate(hashes) >> np.uint32(32 - self.bits),
            minlength=1 << self.bits,
        )

    def vector(
        self, text: str, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the buckets and values of the L2-normalised TF-IDF vector, using log-scaled term frequencies."""
        counts = self.counts(text)
        if counts is None:
            return None
        buckets = np.flatnonzero(counts != 0)
        values = (1 + np.log(counts[buckets], dtype=np.float32)) * idf[buckets]
        return buckets, values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Column `i` of `centroids` belongs to `languages[i]` and accepts texts up to cosine distance `reaches[i]`.
    """

    ngrams: Ngrams
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reaches: list[float]

    def predict(self, text: str) -> tuple[str, float, bool]:
        vector = self.ngrams.vector(text, self.idf)
        if vector is None or not self.languages:
            return UNDETERMINED, 0.0, True
        buckets, values = vector
        cosines = values @ self.centroids.take(buckets, axis=0)
        nearest = int(cosines.argmax())
        cosine = min(float(cosines[nearest]), 1.0)
        return self.languages[nearest], cosine, 1 - cosine > self.reaches[nearest]


def fit_language_model(
    examples: DataFrame,
    *,
    centroids: int = 4,
    sample_rows: int = 1000,
    hash_bits: int = 14,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit up to `centroids` centroids per language, using at most `sample_rows` distinct texts from each language.

    Rows with a null language or no letters are ignored. To bound the model size, more than 1,000 languages raise a
    ValueError. Duplicate texts all count towards document frequencies, but only once towards the centroids.
    """
    labelled = examples.select(
        col(language).cast("string").alias("language"),
        text_or_empty(text).alias("text"),
    )
    labelled = labelled.filter(col("language").isNotNull())
    ngrams = Ngrams.hashed_to(hash_bits)
    idf = _compute_idf(labelled, ngrams)

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"]
        vectors = [
            vector for sample in texts if (vector := ngrams.vector(sample.as_py(), idf))
        ]
        matrix = np.zeros((len(vectors), len(idf)), np.float32)
        for row, (buckets, values) in enumerate(vectors):
            matrix[row, buckets] = values
        means, thresholds = (
            _fit_spherical_kmeans(matrix, centroids) if vectors else ([], [])
        )
        return pa.table(
            {
                "language": group["language"][: len(means)],
                "reach": pa.array(thresholds, pa.float64()),
                "centroid": pa.array([mean.tobytes() for mean in means], pa.binary()),
            }
        )

    by_language = _sample_per_language(labelled, sample_rows).groupBy("language")
    rows = sorted(
        by_language.applyInArrow(
            fit_centroids, "language string, reach double, centroid binary"
        ).collect()
    )
    matrix = np.frombuffer(b"".join(row.centroid for row in rows), np.float32).reshape(
        len(rows), len(idf)
    )
    return LanguageModel(
        ngrams,
        idf,
        matrix.T.copy(),
        [row.language for row in rows],
        [row.reach for row in rows],
    )


def with_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the nearest centroid's language `lang_pred`, the cosine similarity `score` and a `rejected` flag.

    A text is rejected if it exceeds that centroid's distance threshold, as texts in unseen languages do. A text that
    is null or has no letters is labelled `und` with score 0 and rejected, as is every text if the model is empty.
    Ties are broken alphabetically by language, and long texts are never truncated.

    Rows are scored independently, so duplicates are preserved and empty input produces empty output. Other columns
    pass through, including nulls, unless they share a name with one of the three output columns, which replace them.
    """
    schema = "struct<lang_pred: string, score: double, rejected: boolean>"
    return with_struct_fields(
        documents,
        map_texts(
            lambda texts: list(map(model.predict, texts.strings())), schema, text
        ),
    )


def _compute_idf(labelled: DataFrame, ngrams: Ngrams) -> np.ndarray:
    """Compute smoothed IDF weights, pre-aggregating in each task. An extra final bucket holds the document count."""
    n_buckets = 1 << ngrams.bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_buckets + 1, np.int64)
        blocks: Iterator[Texts] = (
            block for batch in batches for _, block in iter_text_blocks(batch["text"])
        )
        for counts in (
            ngrams.counts(text) for block in blocks for text in block.strings()
        ):
            if counts is not None:
                doc_freqs[:n_buckets] += counts != 0
                doc_freqs[n_buckets] += 1
        buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch([buckets, doc_freqs[buckets]], ["bucket", "holders"])

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("holders").toArrow().columns
    doc_freqs = np.bincount(buckets, sums, n_buckets + 1)
    return (
        1 + np.log((1 + doc_freqs[n_buckets]) / (1 + doc_freqs[:n_buckets]))
    ).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """Sample the texts with the smallest hashes per language, prefiltering by language size before the shuffle."""
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1) / 2.0**63
    )
    sizes = (
        hashed.groupBy("language")
        .agg(approx_count_distinct("draw").alias("size"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(sizes) > _MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {_MAX_LANGUAGES} languages")
    size = create_map(*(lit(value) for row in sizes for value in row)).cast(
        "map<string, long>"
    )[col("language")]
    candidates = hashed.filter(col("draw") * size <= 1.5 * sample_rows + 20).distinct()
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= sample_rows)


def _fit_spherical_kmeans(
    vectors: np.ndarray, max_clusters: int
) -> tuple[np.ndarray, list[float]]:
    """Return unit centroids and their distance thresholds, dropping clusters too small to estimate a threshold."""
    n_clusters = max(min(max_clusters, len(vectors) // _MIN_CLUSTER_SIZE), 1)
    labels = np.arange(len(vectors)) % n_clusters
    for _ in range(_CLUSTERING_ROUNDS):
        sizes = np.bincount(labels)
        members = (
            labels
            == np.flatnonzero(sizes >= min(_MIN_CLUSTER_SIZE, sizes.max()))[:, None]
        )
        means = members.astype(np.float32) @ vectors
        means /= np.linalg.norm(means, axis=1, keepdims=True)
        cosines = means @ vectors.T
        labels = cosines.argmax(axis=0)
    radii = [
        float(np.quantile(1 - row[mask], _REACH_QUANTILE))
        for row, mask in zip(cosines, members, strict=True)
    ]
    return means, [radius + _REACH_MARGIN * (1 - radius) for radius in radii]
