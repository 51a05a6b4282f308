"""Test leak detection on injected benchmark items, and its steps against reference results."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from pumphouse.llm import latent_space
from pumphouse.llm.batches import sum_arrays, select_texts
from pumphouse.llm.decontamination import (
    LeakSearchConfig,
    compute_weighted_lcs,
    drop_leaks,
    find_leaks,
)
from pumphouse.llm.latent_space import (
    Passages,
    TermSpace,
    fit_svd_basis,
    get_term_indices,
    compute_idf_weights,
)
from pumphouse.llm.term_index import TermIndex, TermPositions
from pumphouse.llm.words import split_terms
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    with_colliding_columns,
    words,
)
from tests.support import make_df, rows

VOCABULARY = words(5000, "vocabulary")


def zipf(count, seed):
    """Sample words from a Zipf distribution to mimic natural language."""
    weights = 1 / np.arange(1, len(VOCABULARY) + 1)
    return random.Random(str(seed)).choices(VOCABULARY, weights, k=count)


def make_contaminated_text(passage, seed):
    return " ".join(
        [*zipf(100 + seed, ("before", seed)), *passage, *zipf(100, ("after", seed))]
    )


def make_benchmark(*items):
    return with_colliding_columns(
        make_df("item_id bigint, text string, answer string", items)
    )


def test_weighted_lcs_finds_max_weight_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        item, text, weights = (
            rng.integers(0, 6, 9),
            rng.integers(0, 6, 14),
            rng.random(9) + 1,
        )

        @cache
        def reference_lcs(
            i, j, item=tuple(item), text=tuple(text), weights=tuple(weights)
        ):
            if i == len(item) or j == len(text):
                return 0
            match_score = weights[i] * (item[i] == text[j]) + reference_lcs(
                i + 1, j + 1
            )
            return max(match_score, reference_lcs(i + 1, j), reference_lcs(i, j + 1))

        full_match = compute_weighted_lcs(item, weights, text)
        span_match = compute_weighted_lcs(
            item, weights, text[full_match.start : full_match.end]
        )
        assert (
            full_match.share
            == span_match.share
            == pytest.approx(reference_lcs(0, 0) / weights.sum())
        )


def test_randomised_svd_approximates_exact_svd():
    texts = [" ".join(zipf(200, n)) for n in range(40)]
    documents_df = select_texts(make_corpus(texts))
    queries = Passages(pa.array([" ".join(zipf(30, -n)) for n in range(1, 40)]))
    idf, n_passages = compute_idf_weights(documents_df)
    space = TermSpace.around(queries, idf)
    blocks = [
        np.vstack([*space.dense(passages)])
        for passages in (Passages(pa.array(texts)), queries)
    ]
    matrix = np.vstack([block / np.sqrt(len(block)) for block in blocks])
    basis = fit_svd_basis(documents_df, 1, queries, space, rank=10, passes=3)
    assert n_passages == len(blocks[0]) == 40 * 12
    assert basis.T @ basis == pytest.approx(np.eye(10), abs=1e-4)
    assert np.sum((matrix @ basis) ** 2) > 0.95 * np.sum(
        np.linalg.svdvals(matrix)[:10] ** 2
    )


def test_gram_product_matches_dense_computation():
    passages = Passages(
        pa.array([*(" ".join(zipf(70 * n, n)) for n in range(20)), "", "short"])
    )
    rng = np.random.default_rng(0)
    idf = np.append(1 + rng.random(1 << 20), 0).astype(np.float32)
    space = TermSpace.around(Passages(pa.array([" ".join(zipf(300, "queries"))])), idf)
    matrix = np.vstack([*space.dense(passages)])
    factor = rng.standard_normal((matrix.shape[1], 5), np.float32)
    space.add_gram_product(
        total := np.zeros(factor.shape), passages, space.weighted(factor)
    )
    assert space.weighted(total) == pytest.approx(
        matrix.T @ (matrix @ factor), abs=1e-3
    )


@pytest.mark.parametrize(("search", "n_rows"), [(find_leaks, 0), (drop_leaks, 200)])
def test_fits_basis_on_all_passages_of_large_corpus(spark, monkeypatch, search, n_rows):
    passage_counts = []

    def spy_sum_arrays(*args):
        total = sum_arrays(*args)
        passage_counts.extend([total[0, 0]] if total.ndim == 2 else [])
        return total

    monkeypatch.setattr(latent_space, "sum_arrays", spy_sum_arrays)
    text_expr = "repeat(concat('w', id, ' '), 16 * 301) AS text"
    documents_df = spark.range(200).selectExpr("id AS doc_id", text_expr)
    assert (
        search(documents_df, make_benchmark((1, " ".join(words(20, "item"))))).count()
        == n_rows
    )
    assert passage_counts == [200 * 300] * LeakSearchConfig().svd_passes


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 16])
def test_detects_verbatim_and_reworded_items_without_false_positives(block_bytes):
    items = [zipf(16 + n % 50, ("item", n)) for n in range(400)]

    def make_variant(n):
        item = items[n]
        return [
            item,
            [f"“{word.upper()}”," for word in item],
            replace_random_words(item, len(item) // 5, n),
            [
                f"{word} indeed" if i % 4 == 0 else word
                for i, word in enumerate(item)
                if i % 7
            ],
        ][n % 4]

    texts = [
        make_contaminated_text(make_variant(n) if n < 120 else [], n)
        for n in range(300)
    ]
    benchmark_df = make_benchmark(
        *[(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks_df = find_leaks(
        make_corpus(texts), benchmark_df, LeakSearchConfig(block_bytes=block_bytes)
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(120)]
    verbatim_df = leaks_df.filter("doc_id = 4").drop("cosine")
    assert rows(verbatim_df) == [(4, 4, 1.0, True, 104, 124)]


def test_detects_item_next_to_repeated_word():
    item = zipf(14, "short item")
    texts = [" ".join(["spam"] * n + item + ["spam"] * 40) for n in range(16)]
    clean_texts = [make_contaminated_text([], n) for n in range(300)]
    leaks_df = find_leaks(
        make_corpus(texts + clean_texts), make_benchmark((1, " ".join(item)))
    )
    assert rows(leaks_df, "doc_id", "start_term") == [(n, n) for n in range(16)]


def test_weak_match_is_flagged_only_when_answer_is_present():
    question = words(40, "question")
    answer = ["forty", "two"]
    paraphrase = replace_random_words(question, 19, 1)
    texts = [
        make_contaminated_text([*paraphrase, *answer], 0),
        make_contaminated_text(paraphrase, 1),
        make_contaminated_text(answer, 2),
    ]
    leaks_df = find_leaks(
        make_corpus(texts), make_benchmark((7, " ".join(question), "Forty-two"))
    )
    assert rows(leaks_df, "doc_id", "item_id", "answer_found") == [(0, 7, True)]


def test_answer_lookup_uses_rarest_term(monkeypatch):
    question = " ".join(words(20, "question"))
    answer = "the square of nine"
    texts = [f"{question} {answer}", answer, "the of " * 5000 + f"{question} {answer}"]
    item, answer, text = split_terms(pa.array(texts)).per_text()
    idf = np.full((1 << 20) + 1, 9, np.float32)
    idf[get_term_indices(text[:2])] = 1
    scanned_counts = []
    original_listed = TermPositions.listed

    def spy_listed(term_positions, starts, counts):
        scanned_counts.append(counts.sum())
        return original_listed(term_positions, starts, counts)

    monkeypatch.setattr(TermPositions, "listed", spy_listed)
    ((_, positions),) = TermIndex([item], [answer], idf, 0.2, 64).matches(
        text, 0.5, 0.35
    )
    assert positions.min() >= 10_000 and sum(scanned_counts) <= len(item)


def test_detects_loose_paraphrases_below_cosine_threshold():
    items = [words(22, f"item {n}") for n in range(40)]

    def make_paraphrase(n):
        retained_terms, answer = (
            (items[n][:5], items[n][-4:]) if n % 2 else (items[n][:12], [])
        )
        gap = 8 if n % 2 else 4
        return [
            word
            for term in retained_terms
            for word in (term, *words(gap, f"{term} {n}"))
        ] + answer

    texts = [
        make_contaminated_text(make_paraphrase(n) if n < 40 else [], n)
        for n in range(100)
    ]
    # Scatter every item term across other documents so that all terms get similar IDF weights.
    texts += [
        make_contaminated_text([item[i] for item in items], i) for i in range(22)
    ] * 3
    benchmark_df = make_benchmark(
        *[(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks_df = find_leaks(make_corpus(texts), benchmark_df)
    assert rows(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(40)]
    assert min(rows(leaks_df, "cosine"))[0] < LeakSearchConfig().min_cosine


def test_drop_leaks_filters_edge_case_rows_independently_and_preserves_columns():
    item = words(20, "item")
    long_item = words(3000, "long item")
    benchmark_df = make_benchmark(
        *[(1, " ".join(item))] * 2, (None, " ".join(long_item)), (2, None), (3, "?!")
    )
    clean_rows = [
        (None, make_contaminated_text([], 1)),
        (50, make_contaminated_text([], 2)),
        (50, make_contaminated_text([], 2)),
    ]
    contaminated_rows = [
        (None, make_contaminated_text(item, 3)),
        (50, make_contaminated_text(item, 30_000)),
    ]
    contaminated_rows += [(51, make_contaminated_text(long_item[900:999], 4))]
    result_df = drop_leaks(
        make_corpus(EDGE_CASE_TEXTS, *clean_rows, *contaminated_rows), benchmark_df
    )
    assert rows(result_df) == rows(make_corpus(EDGE_CASE_TEXTS, *clean_rows))


def test_empty_input_returns_no_rows():
    assert rows(find_leaks(make_corpus([]), make_benchmark((1, "an item")))) == []
    assert (
        rows(find_leaks(make_corpus([None, "..."]), make_benchmark((1, "an item"))))
        == []
    )
    assert rows(find_leaks(make_corpus(["a text"]), make_benchmark())) == []
