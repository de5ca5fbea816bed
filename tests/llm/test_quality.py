import random
from statistics import mean
from zlib import crc32

import pytest

from quotemill.llm import queries
from quotemill.llm.quality import CompressionClassifier
from tests.llm.corpora import (
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import collect_rows, values


def _text(rng: random.Random, is_high_quality: bool, n_words: int = 150) -> str:
    """Generate synthetic prose if `is_high_quality` is true, otherwise synthetic spam."""
    words = prose(rng, n_words).split()
    return " ".join(
        words
        if is_high_quality
        else (word.upper() + rng.choice(["!!", "$$$", "##"]) for word in words)
    )


def _create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(9)
    docs = create_documents_df(
        spark, [(n, _text(rng, n % 4 > 0)) for n in range(400)] + make_edge_case_rows()
    )
    edge_case_labels = [(900, 0), (903, 1), (903, 1), (904, None), (None, 1), (7777, 0)]
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + edge_case_labels
    return CompressionClassifier.fit(
        docs, _create_labels_df(spark, labels), docs_per_label=150, pieces_per_label=80
    )


def test_classifies_unseen_texts_with_high_confidence(spark, classifier):
    rng = random.Random(10)
    predictions = values(
        classifier.classify(
            create_documents_from_texts(
                spark, *(_text(rng, n % 2 == 1) for n in range(60))
            )
        )
    )
    assert all(
        predicted == n % 2 and abs(score - predicted) < 0.1
        for n, score, predicted in predictions
    )


def test_rejects_long_low_quality_text_with_high_quality_prefix(spark, classifier):
    rng = random.Random(11)
    docs = create_documents_from_texts(
        spark,
        f"{_text(rng, True, 3000)} {_text(rng, False, 60_000)}",
        _text(rng, True, 60_000),
    )
    assert values(classifier.keep_good(docs)) == values(docs.filter("doc_id = 1"))


def test_edge_case_rows_are_scored_and_empty_texts_score_zero(spark, classifier):
    predictions = values(
        classifier.classify(create_documents_df(spark, make_edge_case_rows()))
    )
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _ in predictions
    )
    assert predictions[1:3] == [(900, 0, 0), (901, 0, 0)]
    assert values(classifier.classify(create_documents_from_texts(spark))) == []


def test_classifier_fit_without_labels_returns_neutral_score(spark):
    docs = create_documents_from_texts(spark, "some words")
    assert values(
        CompressionClassifier.fit(docs, _create_labels_df(spark, [])).classify(docs)
    ) == [(0, 0.5, 1)]


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, given_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in run_duckdb_query(given_dir, "SELECT * FROM labels")
    }
    predictions = collect_rows(queries.quality_scores(spark, given_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [
        (row, true_labels[row["doc_id"]])
        for row in predictions
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    for label in (0, 1):
        assert (
            mean(
                row["predicted"] == label
                for row, quality in held_out
                if quality == label
            )
            >= 0.85
        )
    assert mean((row["score"] - quality) ** 2 for row, quality in held_out) < 0.03
