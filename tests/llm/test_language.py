"""Test language identification on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pumphouse.llm import queries
from pumphouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    iter_ngram_windows,
)
from pumphouse.sources.inputs import read_table
from tests.llm.support import DOCUMENT_SCHEMA, make_corpus
from tests.support import collect_column, collect_rows, rows, write_table

# Synthetic languages that use the same letters in different orders.
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "tu", "né"],
    "ak": ["akk", "oll", "imm", "utt", "énn"],
    "kl": ["klai", "mtou", "nlé", "tka", "lmi"],
}


def make_language_text(language, count, seed=0):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model():
    labelled_rows = [
        (n, make_language_text(lang, 5 + n, n), lang)
        for lang in SYLLABLES
        for n in range(1, 90)
    ]
    edge_case_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (None, make_language_text("ka", 9), None),
        *labelled_rows[:5],
    ]
    return fit_language_model(
        make_corpus([], *labelled_rows, *edge_case_rows), per_language=40, landmarks=60
    )


def test_presence_bits_dot_product_counts_shared_ngrams():
    def extract_ngrams(text):
        padded = f"   {text}   "
        return {
            padded[start : start + n]
            for start in range(len(text) + 3)
            for n in range(1, 5)
        }

    ((_, _, bits),) = iter_ngram_windows(pa.array(["Abab, CD", "bab cde"]))
    assert bits[0] @ bits[1] == len(
        extract_ngrams("abab cd") & extract_ngrams("bab cde")
    )


def test_batch_scores_match_individual_scores(model):
    texts = [
        make_language_text("ka", 3),
        "",
        make_language_text("ak", 900),
        "?",
        make_language_text("kl", 40),
    ]
    individual_scores = np.vstack([model.outputs(pa.array([text])) for text in texts])
    assert model.outputs(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-4)


def test_predicts_dominant_language_for_short_uppercase_and_mixed_texts(model):
    texts = [make_language_text(lang, count) for lang in SYLLABLES for count in (1, 30)]
    texts += [make_language_text("ak", 30).upper().replace(" ", "!! ")]
    texts += [make_language_text("ka", 900) + make_language_text("kl", 40_000)]
    predictions_df = identify_languages(make_corpus(texts), model)
    assert model.languages == ("ak", "ka", "kl")
    assert collect_column(predictions_df, "lang_pred", "doc_id") == [
        "ka",
        "ka",
        "ak",
        "ak",
        "kl",
        "kl",
        "ak",
        "kl",
    ]
    assert all(
        0.3 < score <= 1 for score in collect_column(predictions_df, "score", "doc_id")
    )


def test_every_labelled_text_affects_model_weights():
    labelled_rows = [
        (n, make_language_text(lang, 20, n), lang)
        for lang in ("ka", "ak")
        for n in range(300)
    ]
    outlier_rows = [(n, make_language_text("kl", 20, n), "ka") for n in range(2)]
    baseline, with_one_outlier, with_two_outliers = (
        fit_language_model(
            make_corpus([], *labelled_rows, *outlier_rows[:n]),
            per_language=5,
            landmarks=10,
        ).weights
        for n in range(3)
    )
    assert (
        np.abs(with_one_outlier - baseline).max() > 1e-5
        and np.abs(with_two_outliers - with_one_outlier).max() > 1e-5
    )


def test_model_handles_class_imbalance():
    class_sizes = {"ka": 2000, "kl": 10}
    labelled_rows = [
        (n, make_language_text(lang, 20, n), lang)
        for lang in class_sizes
        for n in range(class_sizes[lang])
    ]
    model = fit_language_model(
        make_corpus([], *labelled_rows), per_language=10, landmarks=20
    )
    outputs = model.outputs(
        pa.array([make_language_text(lang, 2, "unseen") for lang in class_sizes])
    )
    assert outputs.diagonal().min() > 0.6


def test_rejects_non_alphabetic_and_unknown_language_texts(model):
    valid_rows = [
        (None, make_language_text("ka", 20)),
        (9, make_language_text("ak", 2)),
        (9, make_language_text("ak", 2)),
    ]
    documents_df = make_corpus(
        [None, "", "12 + 3 = 😀", "съешь ещё этих мягких булок " * 9], *valid_rows
    )
    assert rows(identify_languages(documents_df, model))[1:4] == [
        (n, "und", 0) for n in range(3)
    ]
    assert rows(drop_unidentified(documents_df, model)) == rows(
        make_corpus([], *valid_rows)
    )


def test_untrained_model_predicts_null_and_keeps_alphabetic_texts(model):
    untrained_model = fit_language_model(make_corpus([]))
    documents_df = make_corpus(["text", "42"])
    assert rows(identify_languages(documents_df, untrained_model)) == [
        (0, None, 0),
        (1, "und", 0),
    ]
    assert rows(drop_unidentified(documents_df, untrained_model), "doc_id") == [(0,)]
    assert rows(identify_languages(make_corpus([]), model)) == []


def test_query_is_accurate_with_held_out_labels_masked(spark, data_dir, tmp_path):
    input_rows = rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text", "lang"
    )
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in input_rows
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_rows = [
        (doc_id, text, "leak" if doc_id in true_labels else lang)
        for doc_id, text, lang in input_rows
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, masked_rows)
    held_out_rows = collect_rows(
        queries.languages(spark, str(tmp_path)).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out_rows} == set(true_labels)
    assert (
        np.mean(
            [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        > 0.95
    )
