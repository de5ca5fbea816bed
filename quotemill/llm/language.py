"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log relative frequency in each language, with a fixed penalty for
languages that lack it. An out-of-vocabulary (OOV) word gets the mean score of its known n-grams, using the
longest n-gram length with a match. The predicted language has the highest total score over all words.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    left,
    lit,
    regexp_extract_all,
    sequence,
    split,
    when,
)

from quotemill.llm.text import text_or_empty, uniform
from quotemill.sources.scratch import Scratch, broadcast_if_small

UNDETERMINED = "und"

# Log relative frequency assigned to a feature that was not observed in a language.
_UNSEEN_FEATURE_PENALTY = -16.0

# Features are keyed by n-gram length; this sentinel length identifies whole words.
_WHOLE_WORD = 0

# Longer words are learned, and therefore scored, only through their n-grams. This bounds feature size.
_MAX_WORD_LENGTH = 64

_TEXT_BATCH_SIZE = 2000

# A word is a letter followed by any number of letters and combining marks.
_WORD_SEPARATOR = r"^\PL+|[^\pL\pM]\PL*"


def _split_words(tokens: pa.Array) -> pa.ListArray:
    """Split each whitespace-delimited token, which may include punctuation, into lowercase words."""
    segments = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(tokens), _WORD_SEPARATOR, " "), " "
    )
    is_word = pc.not_equal(segments.values, "")
    word_offsets = np.append(0, np.cumsum(is_word))[segments.offsets.to_numpy()]
    return pa.ListArray.from_arrays(word_offsets, segments.values.filter(is_word))


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count each ``word`` per ``lang``. Tokens are aggregated first, so each is split only once per language."""

    @arrow_udf("array<string>")
    def split_words_udf(tokens: pa.Array) -> pa.Array:
        return _split_words(tokens)

    tokens = docs.select("lang", explode(split(text_or_empty(), r"\s+")).alias("token"))
    token_counts = (
        tokens.groupBy("lang", "token")
        .count()
        .withColumn("word", explode_outer(split_words_udf("token")))
    )
    return (
        token_counts.filter("word is not null")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )


def _feature_counts(word_counts: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count word and n-gram features from word counts. For n >= 2, words are padded with a space on each side."""
    word_lengths = word_counts.withColumn(
        "length", explode(sequence(lit(_WHOLE_WORD), lit(max_ngram_length)))
    )
    padded = expr("if(length > 1, concat(' ', word, ' '), word)")
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{1,{max_ngram_length}}}))"), 1)
    is_whole_word = col("length") == _WHOLE_WORD
    return (
        word_lengths.withColumn(
            "piece", explode(when(is_whole_word, array("word")).otherwise(ngrams))
        )
        .filter(F.length("piece").between(col("length"), _MAX_WORD_LENGTH))
        .withColumn(
            "feature",
            when(is_whole_word, col("piece")).otherwise(left("piece", "length")),
        )
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _select_top_features(counts: DataFrame, limit: int, scratch: Scratch) -> DataFrame:
    """Return log relative frequencies for at most ``limit`` features per language and length, using a count cutoff."""
    window = Window.partitionBy("lang", "length")
    thresholds = (
        counts.groupBy("lang", "length", "count")
        .agg(count("*").alias("features"))
        .withColumn("total", F.sum(col("count") * col("features")).over(window))
        .withColumn("kept", F.sum("features").over(window.orderBy(desc("count"))))
        .filter(col("kept") <= limit)
        .groupBy("lang", "length", "total")
        .agg(F.min("count").alias("least"))
    )
    top_features = counts.join(
        broadcast_if_small(scratch.keep(thresholds)), ["lang", "length"]
    ).filter("count >= least")
    return top_features.selectExpr(
        "lang", "length", "feature", "ln(count / (total + 1)) as weight"
    )


def _sum_weights_by_group(
    group_ids: np.ndarray, row_indices: np.ndarray, weights: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the selected rows of ``weights`` by group, one language at a time to limit memory use."""
    return np.stack(
        [np.bincount(group_ids, column[row_indices], n_groups) for column in weights.T],
        axis=1,
    )


def _score_words(
    words: list[str], features: dict[int, dict[str, int]], weights: np.ndarray
) -> np.ndarray:
    """Return one row of language scores per word. Unknown features map to row 0 of ``weights``, which is all zeros."""
    row_indices = np.fromiter(
        map(features[_WHOLE_WORD].get, words, repeat(0)), np.int64, len(words)
    )
    scores, oov_indices = weights[row_indices], np.flatnonzero(row_indices == 0)
    for length in range(max(features), 0, -1):
        padded = [f" {words[i]} " if length > 1 else words[i] for i in oov_indices]
        ngrams = (
            word[start : start + length]
            for word in padded
            for start in range(len(word) - length + 1)
        )
        row_indices = np.fromiter(
            map(features.get(length, {}).get, ngrams, repeat(0)), np.int64
        )
        word_indices = np.repeat(
            np.arange(len(padded)), [max(0, len(word) - length + 1) for word in padded]
        )
        n_known = np.bincount(word_indices, row_indices > 0, len(padded))
        scores[oov_indices] = (
            _sum_weights_by_group(word_indices, row_indices, weights, len(padded))
            / np.maximum(n_known, 1)[:, None]
        )
        oov_indices = oov_indices[n_known == 0]
    return scores


def _sum_scores_per_list(
    lists: pa.ListArray, score_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the score vectors of the strings in each list. ``score_fn`` scores each distinct string only once."""
    encoded = lists.flatten().dictionary_encode()
    list_indices = pc.list_parent_indices(lists).to_numpy()
    return _sum_weights_by_group(
        list_indices,
        encoded.indices.to_numpy(),
        score_fn(encoded.dictionary),
        len(lists),
    )


def _predict_languages(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Predict a language and confidence score for each text, summing word scores by token and then by text."""
    languages, features, weights = model.value

    def compute_word_stats(words: pa.Array) -> np.ndarray:
        scores = _score_words(words.to_pylist(), features, weights)
        return np.column_stack([np.ones(len(words)), scores.any(axis=1), scores])

    totals = _sum_scores_per_list(
        pc.ascii_split_whitespace(texts),
        lambda tokens: _sum_scores_per_list(_split_words(tokens), compute_word_stats),
    )
    n_words, log_scores = totals[:, 0], totals[:, 2:]
    coverage = totals[:, 1] / np.maximum(n_words, 1)
    likelihoods = np.exp(
        (log_scores - log_scores.max(axis=1, keepdims=True))
        / np.sqrt(np.maximum(n_words, 1))[:, None]
    )
    predictions = np.where(
        n_words > 0,
        np.array(languages, object)[log_scores.argmax(axis=1)],
        UNDETERMINED,
    )
    confidence = coverage / likelihoods.sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(confidence)],
        ["lang_pred", "score"],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier based on word and n-gram frequencies. Words are lowercased sequences of letters.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model is empty.
    Otherwise the score, from 0 to 1, is the top language's softmax probability (with the square root of the
    word count as temperature) times the fraction of words with at least one known feature. Ties are broken
    by language name, so text in an unknown script gets the first language, with score 0. Text is never
    truncated. Predictions depend only on each row's text, so null ids, duplicate rows and other columns
    have no effect, and empty input yields an empty result.
    """

    tables: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 2000,
        max_features: int = 400_000,
        max_ngram_length: int = 4,
    ) -> "LanguageModel":
        """Train on ``text`` and non-null ``lang``, sampling up to roughly ``docs_per_language`` rows per language.

        The model keeps at most ``max_features`` frequent features of up to 64 characters, split evenly across
        languages and n-gram lengths. This bounds the data collected and broadcast: the features themselves,
        plus four bytes per feature per language.
        """
        labelled = docs.filter("lang is not null").select(
            "doc_id", "text", col("lang").cast("string")
        )
        with Scratch(docs.sparkSession, "language") as scratch:
            sample_rates = scratch.keep(
                labelled.groupBy("lang").agg(
                    (docs_per_language / count("*")).alias("rate")
                )
            )
            sample = labelled.join(broadcast_if_small(sample_rates), "lang").filter(
                uniform("doc_id", "text") < col("rate")
            )
            counts = scratch.keep(
                _feature_counts(_word_counts(sample), max_ngram_length)
            )
            limit = max_features // (
                max(1, sample_rates.count()) * (max_ngram_length + 1)
            )
            top_features = (
                _select_top_features(counts, limit, scratch).toArrow().to_pydict()
            )

        language_index = {
            language: column
            for column, language in enumerate(
                sorted({*top_features["lang"]} or {UNDETERMINED})
            )
        }
        keys = list(zip(top_features["length"], top_features["feature"]))
        feature_index = {key: row for row, key in enumerate(dict.fromkeys(keys), 1)}
        weights = np.full(
            (len(feature_index) + 1, len(language_index)),
            _UNSEEN_FEATURE_PENALTY,
            np.float32,
        )
        weights[0] = 0.0
        weights[
            [feature_index[key] for key in keys],
            [language_index[language] for language in top_features["lang"]],
        ] = top_features["weight"]
        features = defaultdict(dict, {_WHOLE_WORD: {}})
        for (length, feature), row in feature_index.items():
            features[length][feature] = row
        return cls(
            docs.sparkSession.sparkContext.broadcast(
                (list(language_index), dict(features), weights)
            )
        )

    def prediction(self) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` computed from the ``text`` column."""
        predict_batch = partial(_predict_languages, self.tables)

        def predict(texts: pa.Array) -> pa.Array:
            offsets = range(0, max(1, len(texts)), _TEXT_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    predict_batch(texts.slice(offset, _TEXT_BATCH_SIZE))
                    for offset in offsets
                ]
            )

        return arrow_udf(predict, "lang_pred string, score double")(text_or_empty())

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row."""
        return docs.select("doc_id", self.prediction().alias("found")).select(
            "doc_id", "found.*"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.25) -> DataFrame:
        """Filter ``docs`` to rows whose language confidence score exceeds ``min_score``, leaving columns unchanged."""
        return docs.filter(self.prediction()["score"] > min_score)
