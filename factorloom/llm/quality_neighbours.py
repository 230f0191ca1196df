"""A k-nearest-neighbours classifier for document quality.

Documents are compared in a latent semantic space (Deerwester et al., 1990): a truncated singular
value decomposition of the labelled documents' TF-IDF weights. Each word yields three terms: its
lowercase form, its shape, and whether it belongs to a repeated n-gram. Terms are hashed into a
fixed number of columns, so the model's size depends only on its parameters and it can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import from_blobs, to_blobs
from factorloom.llm.arrays import run_indices, run_sums
from factorloom.llm.batches import share, with_text_fields
from factorloom.llm.labelled import collect_labelled_features
from factorloom.llm.words import Words

_TERM_COLUMNS = 4096
# Number of documents per dense block of term weights or cosine similarities.
_BLOCK_ROWS = 128
_REPEAT_WIDTH = 3
# Oversampling and power iterations for the randomised SVD (Halko et al., 2011).
_OVERSAMPLING, _POWER_PASSES = 16, 3
# Similarities within this tolerance count as ties, to allow for rounding error.
_TIE_TOLERANCE = 1e-9
_TERM_DTYPE = np.dtype([("column", "<u2"), ("count", "<u4")])


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled unit vectors and the ``projection`` from square-root term counts to their space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @property
    def prior(self) -> float:
        """Score for texts with no similar example: the mean label, or 0.5 for an empty model."""
        return float(self.labels.mean()) if len(self.labels) else 0.5

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        """Embed each text as a unit vector, or as a zero vector if it has no words."""
        return _normalize_rows(np.sqrt(_term_counts(texts)) @ self.projection)

    def vote(self, texts: pa.StringArray, neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest examples, weighted by cosine similarity."""
        scores = np.full(len(texts), self.prior)
        if not len(self.labels):
            return scores
        cutoff_idx = max(0, len(self.labels) - neighbours)
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = self.embed(texts[block]) @ self.vectors.T
            cutoff = np.partition(similarities, cutoff_idx, axis=1)[:, cutoff_idx, None]
            nearest = np.flatnonzero(
                similarities >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
            )
            (text_idx, example_idx), weights = (
                np.divmod(nearest, len(self.labels)),
                similarities.ravel()[nearest],
            )
            total_weight = np.bincount(text_idx, weights, len(similarities))
            positive_weight = np.bincount(
                text_idx, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores


def train_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    dimensions: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> NeighbourModel:
    """Fit the latent space on documents labelled 0 or 1, and embed those documents in it.

    Null, conflicting and non-binary labels are ignored, and duplicate rows count once. With no
    labelled documents, the model scores everything 0.5.

    Args:
        max_examples: maximum number of labelled documents to train on and store as candidate
            neighbours. The model takes ``8 * dimensions * (max_examples + 4096)`` bytes.
    """
    require_at_least(1, dimensions=dimensions)
    examples = collect_labelled_features(
        docs,
        labels,
        "terms binary",
        _sparse_term_counts,
        max_examples=max_examples,
        id_col=id_col,
        text_col=text_col,
        label_col=label_col,
    )

    def iter_sqrt_counts() -> Iterator[np.ndarray]:
        for start in range(0, len(examples), _BLOCK_ROWS):
            blobs = examples["terms"][start : start + _BLOCK_ROWS]
            terms = from_blobs(blobs, _TERM_DTYPE)
            lengths = pc.binary_length(blobs).to_numpy()
            block = np.zeros((len(blobs), _TERM_COLUMNS), np.float32)
            block[run_indices(lengths // _TERM_DTYPE.itemsize), terms["column"]] = (
                np.sqrt(terms["count"])
            )
            yield block

    doc_freq = np.bincount(
        from_blobs(examples["terms"], _TERM_DTYPE)["column"], minlength=_TERM_COLUMNS
    )
    idf = (1 + np.log((1 + len(examples)) / (1 + doc_freq))).astype(np.float32)
    basis = _top_singular_vectors(
        lambda: (_normalize_rows(block * idf) for block in iter_sqrt_counts()),
        min(dimensions, len(examples)),
    )
    projection = (idf[:, None] * basis).astype(np.float64)
    vector_blocks = [
        _normalize_rows(block @ projection) for block in iter_sqrt_counts()
    ]
    vectors = np.concatenate([np.empty((0, basis.shape[1])), *vector_blocks])
    return NeighbourModel(projection, vectors, examples["label"].to_numpy())


def classify_by_neighbours(
    docs: DataFrame,
    model: NeighbourModel,
    *,
    neighbours: int = 9,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Each full text is compared with every example by exact, blockwise search, without a shuffle.
    All examples tied with the k-th nearest neighbour are included, so their order has no effect.

    All rows are preserved, and identical texts get the same score. A null or empty text gets the
    model's prior. Existing columns with the names above are overwritten; others pass through.
    """
    require_at_least(1, neighbours=neighbours)
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.StringArray) -> dict[str, np.ndarray]:
        return {"score": broadcast_model.value.vote(texts, neighbours).round(9)}

    scored_df = with_text_fields(docs, text_col, "score double", score_batch)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _term_counts(texts: pa.StringArray) -> np.ndarray:
    """Count hashed terms per text. The last two columns count words in/outside repeated n-grams."""
    lowercased = Words.of(pc.ascii_lower(texts))
    hashes = lowercased.hashes()
    row_starts = run_indices(lowercased.counts) * _TERM_COLUMNS
    flat_indices = [
        row_starts + ((term_hashes >> 32) * (_TERM_COLUMNS - 2) >> 32).view(np.int64)
        for term_hashes in (hashes, Words.of(texts).shapes().hashes())
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _TERM_COLUMNS
    )
    counts = counts.reshape(len(texts), _TERM_COLUMNS)
    counts[:, -2] = run_sums(
        lowercased.repeated(hashes, _REPEAT_WIDTH), lowercased.bounds
    )
    counts[:, -1] = lowercased.counts - counts[:, -2]
    return counts


def _sparse_term_counts(texts: pa.StringArray) -> dict[str, pa.Array]:
    counts = _term_counts(texts)
    rows, columns = np.nonzero(counts)
    terms = np.empty(len(rows), _TERM_DTYPE)
    terms["column"], terms["count"] = columns, counts[rows, columns]
    sizes = np.bincount(rows, minlength=len(texts)) * _TERM_DTYPE.itemsize
    return {"terms": to_blobs(terms.view(np.uint8), sizes)}


def _top_singular_vectors(
    iter_blocks: Callable[[], Iterator[np.ndarray]], count: int
) -> np.ndarray:
    """Return the top right singular vectors, as columns, of a matrix streamed in row blocks."""

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        return sum(
            (block.T @ (block @ basis) for block in iter_blocks()), np.zeros_like(basis)
        )

    shape = (_TERM_COLUMNS, count + _OVERSAMPLING)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_PASSES):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    rotation = np.linalg.eigh(basis.T @ multiply_by_gram(basis)).eigenvectors
    return basis @ rotation[:, ::-1][:, :count]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
