import random
from math import exp, log

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.language import LanguageModel, _split_words
from tests.llm.corpora import (
    create_documents_df,
    run_duckdb_query,
    make_edge_case_rows,
    prose,
    create_documents_from_texts,
)
from tests.support import collect_rows, values

LANGUAGES = ("east", "north", "south")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [(n, prose(rng, 30, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(150)]
    return LanguageModel.fit(
        create_documents_df(spark, rows + make_edge_case_rows()),
        docs_per_language=30,
        max_features=1500,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aZéЖ漢\u0301\u00a0\x00-'7😀", max_size=8), max_size=5))
def test_split_words_extracts_runs_of_letters_and_combining_marks(tokens):
    expected = [regex.findall(r"\p{L}[\p{L}\p{M}]*", token.lower()) for token in tokens]
    assert _split_words(pa.array(tokens, pa.string())).to_pylist() == expected


def test_punctuation_delimits_words_like_whitespace(spark, model):
    predictions = values(
        model.identify(
            create_documents_from_texts(
                spark, "kari léou mune", " (Kari),LÉOU\n--\t7mune. "
            )
        ),
        "lang_pred",
        "score",
    )
    assert predictions[0][0] == "north" and predictions[1] == pytest.approx(
        predictions[0]
    )


def test_known_words_take_precedence_and_unseen_words_back_off_to_char_ngrams(spark):
    small_model = LanguageModel.fit(
        create_documents_df(
            spark, [(1, "zz zz zz both", "a"), (2, "zzzzq both both both", "b")]
        )
    )
    predictions = values(
        small_model.identify(
            create_documents_from_texts(
                spark, "ZZ", "both", "zzzzzz", "xqx", "both both both both"
            )
        )
    )
    assert [lang for _, lang, _ in predictions] == ["a", "b", "b", "b", "b"]
    assert predictions[1][2] == pytest.approx(0.75) and predictions[4][
        2
    ] == pytest.approx(1 / (1 + exp(-2 * log(3))))


def test_model_with_feature_limit_identifies_unseen_texts(spark, model):
    rng = random.Random(7)
    rows = [
        (n, prose(rng, 4, LANGUAGES[n % 3]).upper(), "misleading") for n in range(300)
    ]
    assert len(model.tables.value[2]) <= 1501
    assert values(
        model.identify(create_documents_df(spark, rows)), "doc_id", "lang_pred"
    ) == [(n, LANGUAGES[n % 3]) for n in range(300)]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(8)
    text = f"{prose(rng, 20_000, 'north')} {prose(rng, 60_000, 'south')}"
    assert values(
        model.identify(create_documents_from_texts(spark, text)), "lang_pred"
    ) == [("south",)]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = create_documents_from_texts(
        spark, None, "", "12 -- 😀", "漢字 かな", "karito"
    )
    assert values(model.identify(docs))[:4] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "east", 0),
    ]
    assert values(model.keep_identified(docs)) == values(docs.filter("doc_id = 4"))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = collect_rows(
        model.identify(create_documents_df(spark, make_edge_case_rows()))
    )
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert values(model.identify(create_documents_from_texts(spark))) == []


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = create_documents_from_texts(spark, "some words")
    assert values(LanguageModel.fit(docs).identify(docs)) == [(0, "und", 0)]


def test_query_is_accurate_on_held_out_documents(spark, given_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in run_duckdb_query(given_dir, "SELECT doc_id, lang FROM documents")
    }
    predictions = collect_rows(queries.document_languages(spark, given_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(is_correct) > 0.2 * len(predictions)
        and sum(is_correct) >= 0.98 * len(is_correct)
    )


def test_very_long_words_do_not_inflate_model_size(spark):
    rows = [(1, "ab" * 50_000, "first"), (2, "xyz" * 50_000, "second")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = LanguageModel.fit(docs)
    assert len(repr(model.tables.value)) < 5000
    assert values(model.identify(docs), "doc_id", "lang_pred") == [
        (1, "first"),
        (2, "second"),
    ]
