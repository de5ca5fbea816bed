"""Text quality classification based on which of two Zstandard dictionaries compresses a text better.

One dictionary is trained on good texts and one on bad texts. A text's margin is the difference between
its two compressed sizes per input byte, and Platt scaling converts the margin to a probability. The
entire text is compressed in short chunks, because in a single long frame, back-references into the
text itself would quickly outweigh either dictionary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from quotemill.llm.text import make_scalar_udf, text_or_empty
from quotemill.sources.scratch import Scratch

BAD, GOOD = 0, 1

_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3
_MIN_DICTIONARY_BYTES = 1024

# Clip each chunk's compressed size difference to this fraction of its length. Otherwise a single boilerplate
# line that appears verbatim in a dictionary would outweigh the rest of the text.
_FULL_EVIDENCE = 0.06

# One of this many folds is held out from dictionary training and used for calibration.
_CALIBRATION_FOLDS = 3


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(chunks: list[bytes], dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there are too few chunks."""
    try:
        return zstandard.train_dictionary(
            dict_size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:dict_size]


def _compression_margin(
    compressors: Sequence[zstandard.ZstdCompressor], text: bytes
) -> float:
    total_margin = 0.0
    for chunk in _pieces(text):
        bytes_saved = len(compressors[BAD].compress(chunk)) - len(
            compressors[GOOD].compress(chunk)
        )
        total_margin += max(-len(chunk), min(len(chunk), bytes_saved / _FULL_EVIDENCE))
    return total_margin / max(1, len(text))


def _compression_margin_column(dictionaries: Sequence[bytes]) -> Column:
    """Return the margin of the ``text`` column in [-1, 1]; positive means the good dictionary compresses it better."""

    def compute_margins(texts: pa.Array) -> pa.Array:
        make_compressor = partial(
            zstandard.ZstdCompressor,
            _COMPRESSION_LEVEL,
            write_content_size=False,
            write_dict_id=False,
        )
        compressors = [
            make_compressor(zstandard.ZstdCompressionDict(dict_data))
            for dict_data in dictionaries
        ]
        return pa.array(
            [_compression_margin(compressors, text.as_py()) for text in texts],
            pa.float64(),
        )

    return arrow_udf(compute_margins, "double")(text_or_empty().cast("binary"))


def _platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression using Newton's method with step halving and return (slope, intercept).

    A weak prior favouring a positive slope keeps the coefficients finite on separable or empty data.
    """
    features = np.stack([margins, np.ones_like(margins)], axis=1)
    prior_mean = np.array([10.0, 0.0])
    prior_precision = np.array([1 / 10**2, 1 / 5**2])

    def loss(coef: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coef))
            + prior_precision @ (coef - prior_mean) ** 2 / 2
        )

    coef = prior_mean
    for _ in range(50):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + prior_precision * (
            coef - prior_mean
        )
        step = np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features
            + np.diag(prior_precision),
            gradient,
        )
        while loss(coef - step) > loss(coef):
            step /= 2
        coef = coef - step
    return float(coef[0]), float(coef[1])


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, docs_per_label: int, scratch: Scratch
) -> DataFrame:
    """Sample up to ``docs_per_label`` ids per label, with ``text``, ``label`` and an inverse-probability ``weight``."""
    labelled_df = labels.selectExpr("doc_id", "int(quality) as label").filter(
        col("label").isin(BAD, GOOD)
    )
    labelled_df = scratch.keep(
        labelled_df.join(docs.select("doc_id"), "doc_id", "semi").distinct()
    )
    label_counts = dict(labelled_df.groupBy("label").count().collect())
    bad_df, good_df = (
        labelled_df.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(docs_per_label)
        .withColumn(
            "weight", lit(max(1.0, label_counts.get(label, 0) / docs_per_label))
        )
        for label in (BAD, GOOD)
    )
    sampled_ids_df = broadcast(scratch.keep(bad_df.union(good_df)))
    return scratch.keep(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_ids_df, "doc_id")
        .distinct()
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier holding the (bad, good) dictionaries and the coefficients mapping a margin to log odds of good.

    Null or empty text contributes nothing to training and scores 0. Long texts are never truncated.
    Scores depend only on each row's text, so null ids, duplicate rows and extra columns have no
    effect. Empty input returns an empty DataFrame.
    """

    dictionaries: tuple[bytes, ...]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 3000,
        pieces_per_label: int = 8000,
        dictionary_bytes: int = 1 << 17,
    ) -> "CompressionClassifier":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``); other labels are ignored.

        At most ``docs_per_label`` documents per label are sampled by hash. At most ``pieces_per_label``
        512-byte chunks are collected to train each dictionary. Duplicate texts always fall on the same
        side of the training/calibration split. Without labels, every non-empty text scores 0.5.
        """
        is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
        with Scratch(docs.sparkSession, "quality") as scratch:
            sample_df = _labelled_sample(docs, labels, docs_per_label, scratch)
            chunks_col = make_scalar_udf(_pieces, "array<binary>")(
                col("text").cast("binary")
            )
            chunks_df = scratch.keep(
                sample_df.filter(~is_calibration)
                .select("label", explode(chunks_col).alias("piece"))
                .distinct()
            )
            hash_ordered_df = chunks_df.orderBy(xxhash64("piece"))
            chunks_by_label = [
                [
                    bytes(row.piece)
                    for row in hash_ordered_df.filter(col("label") == label).take(
                        pieces_per_label
                    )
                ]
                for label in (BAD, GOOD)
            ]
            dict_size = min(
                dictionary_bytes,
                *(sum(map(len, chunks)) // 8 for chunks in chunks_by_label)
            )
            dictionaries = tuple(
                _train_dictionary(chunks, max(dict_size, _MIN_DICTIONARY_BYTES))
                for chunks in chunks_by_label
            )
            histogram = (
                sample_df.filter(is_calibration & (col("text") != ""))
                .select(
                    F.round(_compression_margin_column(dictionaries), 3).alias(
                        "margin"
                    ),
                    "label",
                    "weight",
                )
                .groupBy("margin", "label", "weight")
                .count()
                .collect()
            )
        margins, targets, weights, counts = (
            np.array(sorted(histogram), float).reshape(-1, 4).T
        )
        return cls(dictionaries, *_platt_scaling(margins, targets, weights * counts))

    def score(self) -> Column:
        """Return the probability that the ``text`` column is of good quality."""
        log_odds = (
            _compression_margin_column(self.dictionaries) * self.slope + self.intercept
        )
        return when(text_or_empty() != "", 1 / (1 + exp(-log_odds))).otherwise(0.0)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5, else 0) for each row."""
        return docs.select("doc_id", self.score().alias("score")).withColumn(
            "predicted", expr("int(score >= 0.5)")
        )

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self.score() >= min_score)
