"""Tests for base PII spans against reference regexes, and for spans added by bootstrapping.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re

import pytest

from pumphouse.llm import queries
from pumphouse.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, make_corpus
from tests.support import get_final_plan, make_df, collect_rows, rows, write_table

SEEDS_ONLY = BootstrapConfig(iterations=0)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    digit_sums = [
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(value)))
    ]
    return 12 <= len(digit_sums) <= 19 and sum(digit_sums) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spans_df, is_base):
    def filter_spans(spans):
        return [
            (s["kind"], s["start"], s["end"]) for s in spans if s["is_base"] == is_base
        ]

    return {row["doc_id"]: filter_spans(row["spans"]) for row in collect_rows(spans_df)}


def test_base_spans_match_reference_regexes():
    fragments = [*"a_.@- +()😀\n", "1", "25", "256", "007", ".1"]
    fragments += ["4111 1111 ", "b@c.d", "+1 555", "9.9"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=150)) for seed in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "4111 1111 1111 1111",
        "1.2.3.4 é " * 700,
    ]
    expected = {doc_id: reference_base_spans(text) for doc_id, text in enumerate(texts)}
    assert {kind for spans in expected.values() for kind, _, _ in spans} == set(FORMATS)
    spans_df = find_personal_data(make_corpus(texts), settings=SEEDS_ONLY)
    assert collect_spans(spans_df, is_base=True) == expected
    assert not re.search("Python|Pandas|Arrow", get_final_plan(spans_df))


def test_long_repetitive_text_does_not_hang_or_overflow_stack():
    texts = [
        "a" * 300_000 + " 1",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 150_000,
    ]
    spans_df = find_personal_data(
        make_corpus([*texts, "é x@y.z " * 30_000]), settings=SEEDS_ONLY
    )
    counts = {
        doc_id: len(spans)
        for doc_id, spans in collect_spans(spans_df, is_base=True).items()
    }
    assert counts == {0: 0, 1: 0, 2: 0, 3: 1, 4: 30_000}


@pytest.mark.parametrize("iterations", [1, 3])
def test_bootstrap_learns_patterns_iteratively_from_seeds(iterations):
    local_numbers = [f"555-01{n:02d}" for n in range(40)]
    texts = [
        "Please call me on 555-9001 today",
        "The fax is 555-9002.",
        "It sold 555-9003 units",
        "Just 555-9001 again",
        *[f"Please call me on +44 20 7946 {n:04d} today" for n in range(200)],
        *[f"Or call me on {number}. The fax is {number}." for number in local_numbers],
        *["It sold +44 20 7946 0001 units"] * 50,
    ]
    spans = collect_spans(
        find_personal_data(make_corpus(texts), None, BootstrapConfig(iterations)),
        is_base=False,
    )
    later_iteration_spans = [("phone", 11, 19)] if iterations > 1 else []
    expected = [[("phone", 18, 26)], later_iteration_spans, [], [("phone", 5, 13)], []]
    assert [spans[n] for n in range(5)] == expected


def test_redaction_covers_seeded_kinds_and_preserves_rows_and_columns():
    badge_texts = [f"Staff badge AB{n:05d} was seen" for n in range(21)]
    seeds_df = make_df(
        "value string, kind string", [(f"AB{n:05d}", "badge") for n in range(20)]
    )
    redactions = {
        "😀 a@b.org, then 10.0.0.1": "😀 [EMAIL], then [IP]",
        "+1.2.3.4 5678 90@c.de ok": "[PHONE] ok",
        'token = "0a1b2c3d4e"\n': 'token = "[SECRET]"\n',
        "\ufeffa@b.org\ufeff" * 20_000: "\ufeff[EMAIL]\ufeff" * 20_000,
        "Version 2.0 of 1999": "Version 2.0 of 1999",
        "": "",
        None: None,
    } | dict.fromkeys(badge_texts, "Staff badge [BADGE] was seen")
    extra_rows = [(None, badge_texts[20]), (0, badge_texts[20]), (0, badge_texts[20])]
    redacted_df = redact_personal_data(make_corpus(redactions, *extra_rows), seeds_df)
    expected_df = make_corpus(
        redactions.values(), *[(n, redactions[text]) for n, text in extra_rows]
    )
    assert redacted_df.columns == expected_df.columns and rows(redacted_df) == rows(
        expected_df
    )


def test_long_identifiers_are_redacted_only_on_exact_match():
    # Synthetic test data: neither value is a real credential.
    token = "eyJ0." + "a1B2" * 70 + "." + "c3" * 7
    badge = "B7" * 50_000
    redactions = {
        f'token = "{token}"': 'token = "[SECRET]"',
        f"Sent {token} again": "Sent [SECRET] again",
        f"Built {token}x today": f"Built {token}x today",
        f"Badge {badge} was seen": "Badge [BADGE] was seen",
    }
    seeds_df = make_df("value string, kind string", [(badge, "badge")])
    redacted_df = redact_personal_data(make_corpus(redactions), seeds_df)
    assert rows(redacted_df) == rows(make_corpus(redactions.values()))


def test_query_returns_span_counts_digest_and_list(spark, tmp_path):
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        [(1, "é 1.2.3.4@a.b"), (2, None)],
    )
    serialized_spans = "email:2:13,ip:2:9"
    assert rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_empty_input_returns_no_rows():
    assert rows(find_personal_data(make_corpus([]))) == []
