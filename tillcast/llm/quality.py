"""Score text quality by weighted k-nearest-neighbour voting in a latent semantic space.

Each text is a weighted bag of terms: hashed words, word shapes and repeated n-gram counts. The latent space is a
truncated singular value decomposition of the labelled texts. Their vectors are broadcast, and every document is
compared with all of them by exact, blockwise matrix multiplication, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tillcast.llm.arrays import HASH_MULTIPLIER, changes, parent_indices, iter_slices
from tillcast.llm.exchange import broadcast_object
from tillcast.llm.memory import limit_arrow_batch_size
from tillcast.llm.texts import (
    NOT_SPACE,
    byte_view,
    iter_row_slices,
    split_batches,
    split_words,
    text_bytes,
)
from tillcast.options import validate_int_range

MAX_LABELLED = 8192
DIMENSIONS = 32
NEIGHBOURS = 9
MIN_SCORE = 0.3

# A word's shape combines the character classes of its first, second and last bytes with its length bucket.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if byte in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_BOUNDS = (2, 25)
_NUM_WORD_SHAPES = (len(_CHAR_CLASSES) + 1) ** 3 * (len(_WORD_LENGTH_BOUNDS) + 1)
_WORD_BUCKETS, _REPEAT_SPANS = 512, (1, 3)
_NUM_TERMS = _WORD_BUCKETS + _NUM_WORD_SHAPES + len(_REPEAT_SPANS)
# Downweight words relative to shape and repetition, or language and topic would dominate the similarity.
_TERM_SCALE_FACTORS = np.repeat(
    [0.25, 1, 2], [_WORD_BUCKETS, _NUM_WORD_SHAPES, len(_REPEAT_SPANS)]
)
# Votes are weighted by cosine similarity raised to this power, so a few close neighbours outweigh many distant ones.
VOTE_WEIGHT_EXPONENT = 16
_BLOCK_ROWS, _TIE_MARGIN = 128, 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the projection from terms to the latent space and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's similarity-weighted fraction of good neighbours, including ties with the k-th nearest."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        for block in iter_slices(len(texts) if len(self.labels) else 0, _BLOCK_ROWS):
            similarities = (
                _l2_normalize(compute_term_weights(texts[block]) @ self.projection)
                @ self.vectors.T
            )
            kth_index = max(0, len(self.labels) - self.neighbours)
            kth_similarity = np.partition(similarities, kth_index, axis=1)[
                :, kth_index, None
            ]
            rows, neighbour_indices = np.nonzero(
                similarities > np.maximum(kth_similarity - _TIE_MARGIN, _TIE_MARGIN)
            )
            votes = similarities[rows, neighbour_indices] ** VOTE_WEIGHT_EXPONENT
            good_votes, total_votes = (
                np.bincount(rows, weights, len(similarities))
                for weights in (votes * self.labels[neighbour_indices], votes)
            )
            np.divide(good_votes, total_votes, out=scores[block], where=total_votes > 0)
        # Round off floating-point differences that depend on the row's position in its block.
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    dimensions: int = DIMENSIONS,
    num_neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0.

    At most ``max_labelled`` documents are sampled by a hash of the id. Each adds 4 KB to the fit and
    ``8 * dimensions`` bytes to the broadcast. Null labels, null ids and labels without a matching document are ignored.
    Duplicate ids are merged, using their mean label and one of their texts.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id")).limit(
        validate_int_range("max_labelled", max_labelled)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = pa.array(
                map(bytes, compute_term_weights(batch["text"])), pa.binary()
            )
            yield batch.drop_columns("text").append_column("terms", terms)

    labelled_df = docs.select("doc_id", text_bytes()).join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = labelled_df.mapInArrow(
        extract_features, labelled_df.drop("text").schema.add("terms", "binary")
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = (
        byte_view(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_TERMS)
    )

    weights = _TERM_SCALE_FACTORS * (
        1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    )
    eigenvectors = np.linalg.eigh(
        (terms.T @ terms) * np.outer(weights, weights)
    ).eigenvectors
    projection = (
        weights[:, None]
        * eigenvectors[:, ::-1][
            :, : min(len(terms), validate_int_range("dimensions", dimensions))
        ]
    )
    vectors = _l2_normalize(terms @ projection)
    return QualityModel(
        projection,
        vectors,
        sample["label"].to_numpy(),
        validate_int_range("neighbours", num_neighbours),
    )


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column scoring each row's full ``text`` from 0 to 1. Identical texts always get the same score.

    Text that is null, has no words or resembles no labelled text gets the mean label, or 0.5 if there are no labels.
    """
    limit_arrow_batch_size(spark)
    broadcast_model = broadcast_object(spark, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        broadcast_model.value.scores(texts[rows])
                        for rows in iter_row_slices(texts)
                    ),
                ]
            )
        )

    return score(text_bytes())


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`quality_score` is at least ``min_score``, keeping all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix, where each entry is the square root of the term count over the word count."""
    data = byte_view(texts)[0]
    words = split_words(texts, NOT_SPACE)
    n_words = np.diff(words.offsets)
    rows = parent_indices(n_words)
    shapes = sum(words.ends - words.starts >= length for length in _WORD_LENGTH_BOUNDS)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = (
            shapes * (len(_CHAR_CLASSES) + 1) + _BYTE_TO_CHAR_CLASS[data[positions]]
        )
    buckets = (words.fingerprints % _WORD_BUCKETS).astype(np.int64)
    flat_indices = np.concatenate(
        [rows * _NUM_TERMS + buckets, rows * _NUM_TERMS + _WORD_BUCKETS + shapes]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )
    for term, ngram_size in enumerate(_REPEAT_SPANS, _WORD_BUCKETS + _NUM_WORD_SHAPES):
        counts[:, term] = np.bincount(
            _find_repeated_ngrams(words.fingerprints, rows, ngram_size),
            minlength=len(texts),
        )
    return np.sqrt(counts / np.maximum(n_words, 1)[:, None], dtype=np.float32)


def _find_repeated_ngrams(
    word_hashes: np.ndarray, rows: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the row index of every n-gram that repeats an earlier one in the same text."""
    num_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * HASH_MULTIPLIER + word_hashes[shift : shift + num_ngrams]
        )
    within_text = rows[:num_ngrams] == rows[ngram_size - 1 :]
    keys = np.sort(
        (rows[:num_ngrams] << 40 | (ngram_hashes >> np.uint64(24)).view(np.int64))[
            within_text
        ]
    )
    return keys[~changes(keys)] >> 40


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
