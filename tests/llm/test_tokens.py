"""Tests for token counts, chunked BPE and token files against reference tokenizer libraries."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pumphouse.llm import queries
from pumphouse.llm.chunked_bpe import (
    decode_documents,
    encode_documents,
    merge_chunk_tokens,
    split_chunks,
)
from pumphouse.llm.token_counts import count_tokens, token_count
from pumphouse.llm.token_files import SequenceFile, read_token_files, write_token_files
from pumphouse.llm.tokenizer import load_tokenizer, get_tokenizer_path, unpack_ids
from pumphouse.sources.inputs import read_table
from tests.llm.support import EDGE_CASE_TEXTS, bpe_file, make_corpus, random_text
from tests.support import collect_column, get_final_plan, make_df, collect_rows, rows

LONG_TEXTS = [random_text(12_000, "long"), "x" * 140_000, " " * 140_000 + "y"]
FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "語",
    " ",
    "\n",
    "\u00a0",
    "<|endoftext|>",
]
RARE_SPACES = "\t\r\x1c\x85\u1680\u2003\u2028\u202f\u205f\u3000"


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(bpe_file())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_batching_preserve_token_counts(spark, name):
    path = get_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, random_text(300, 1)]
    if name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(path).encode(
            [t or "" for t in texts]
        )
    else:
        reference_tokenizer = tokenizers.Tokenizer.from_file(path)
        encoded = reference_tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    count_col = token_count(
        "text", load_tokenizer(spark, path), batch_bytes=100, piece_chars=3
    )
    assert collect_column(
        make_corpus(texts).withColumn("n", count_col), "n", "doc_id"
    ) == list(map(len, encoded))


def test_token_counts_handle_long_null_and_duplicate_rows(expected_ids):
    texts = [None, " a" * 1024, " a" * 1025, "é", *LONG_TEXTS]
    counts_df = count_tokens(make_corpus(texts, (3, "é"), (None, "no id")), bpe_file())
    records = [(None, "no id"), *sorted([*enumerate(texts), (3, "é")])]
    sizes = [
        (n, len((text or "").encode()), len(expected_ids(text))) for n, text in records
    ]
    assert rows(counts_df) == [(*size, size[2] > 1024) for size in sizes]
    assert [size[2] for size in sizes[2:4]] == [1024, 1025]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join),
    st.sets(st.integers(1, 60)),
)
def test_merged_chunk_tokens_match_reference_for_any_split(
    spark, expected_ids, text, split_offsets
):
    tokenizer = load_tokenizer(spark, bpe_file())
    boundaries = [
        0,
        *sorted(offset for offset in split_offsets if offset < len(text)),
        len(text),
    ]
    chunk_tokens = [
        tokenizer.encode(text[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert merge_chunk_tokens(chunk_tokens, tokenizer).tolist() == expected_ids(text)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([*FRAGMENTS, *RARE_SPACES])).map("".join)))
def test_word_deduplication_preserves_token_ids(spark, expected_ids, texts):
    batch = pa.array(["before", *texts, *texts], pa.string())[1:]
    encoded = load_tokenizer(spark, bpe_file()).encode_texts(batch)
    assert [ids.tolist() for ids in encoded] == [
        expected_ids(text) for text in texts
    ] * 2


def test_chunk_boundaries_are_content_defined():
    shared_text = random_text(2000, "shared") + " 語é" * 50
    texts = [shared_text, "", random_text(33, 1) + shared_text]
    original, empty, shifted = split_chunks(pa.array(texts), 128)
    assert [
        "".join(chunk.decode() for chunk in chunks)
        for chunks in (original, empty, shifted)
    ] == texts
    assert len(original) > 50 and len(set(original) - set(shifted)) <= 2


@pytest.mark.usefixtures("as_if_large")
def test_chunk_reuse_matches_full_text_encoding_and_round_trips(expected_ids):
    shared_text = "".join(random.Random(1).choices(FRAGMENTS, k=3000))
    overlapping_texts = [
        random_text(n, n) + shared_text + random_text(n, -n) for n in range(20)
    ]
    texts = [
        *overlapping_texts,
        random_text(500, "own"),
        *EDGE_CASE_TEXTS * 2,
        *LONG_TEXTS,
    ]
    encoded_df = encode_documents(
        make_corpus(texts, (0, texts[0]), (None, shared_text)), bpe_file(), 64
    )
    decoded_df = decode_documents(encoded_df, bpe_file())
    records = [(None, shared_text), (0, texts[0]), *enumerate(texts)]
    assert rows(decoded_df, "doc_id", unpack_ids("token_ids"), "text") == [
        (doc_id, expected_ids(text), text or "") for doc_id, text in records
    ]
    chunk_stats = {
        row["doc_id"]: row for row in collect_rows(encoded_df.drop("token_ids"))
    }
    assert chunk_stats[5]["n_shared_chunks"] >= chunk_stats[5]["n_chunks"] - 4 > 20
    assert chunk_stats[20]["n_shared_chunks"] == 0
    assert "ReusedExchange" in get_final_plan(encoded_df)


def test_query_checksums_match_reference_tokenizer(spark, data_dir, expected_ids):
    digests, checksums, start = [], [], 0
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*expected_ids(text), 2], "<u4")
        hashes = [
            hashlib.sha256(content).hexdigest() for content in (ids[:-1], text.encode())
        ]
        digests.append((doc_id, len(ids) - 1, *hashes))
        checksums.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [row[:4] for row in rows(queries.bpe_round_trip(spark, data_dir))] == digests
    assert rows(queries.token_files(spark, data_dir)) == checksums


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8():
    ids = [50256, 47249, 99_999, 64]
    packed_df = make_df(
        "token_ids binary", [(np.array(ids, "<u4").tobytes(),), (None,)]
    )
    expected = tokenizers.Tokenizer.from_file(bpe_file()).decode(
        ids, skip_special_tokens=False
    )
    assert rows(decode_documents(packed_df, bpe_file()), "text") == [("",), (expected,)]


def test_chunk_reuse_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(make_corpus(["a"]), get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("end_id", "id_type"), [(2, np.uint16), (70_000, np.uint32)])
def test_token_files_store_corpus_in_order(
    spark, tmp_path, mounted, expected_ids, end_id, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        "# is id 2",
        *[random_text(40, n) for n in range(30)],
        LONG_TEXTS[0],
    ]
    docs_df = make_corpus(texts, (None, "no id"), (2, "same id"))
    index_df = write_token_files(
        docs_df, f"{mounted}/tokens", bpe_file(), end_id, 16, 500
    )

    records = [
        (None, "no id"),
        *sorted([*enumerate(texts), (2, "same id")], key=lambda row: row[0]),
    ]
    encoded = [[*expected_ids(text), end_id] for _, text in records]
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    stored_df = read_token_files(spark, f"{mounted}/tokens")
    assert rows(stored_df, "start", "doc_id", unpack_ids("token_ids")) == [
        (start, doc_id, ids)
        for start, (doc_id, _), ids in zip(offsets, records, encoded)
    ]

    tokens, sequence_count = [], 0
    for start, first_sequence, file_name in rows(
        index_df, "start", "first_sequence", "file_name"
    ):
        assert (start, first_sequence) == (len(tokens), sequence_count)
        sequence_file = SequenceFile(
            pa.memory_map(str(tmp_path / "tokens" / "sequences" / file_name))
        )
        for ids, mask in sequence_file:
            assert (len(ids), len(mask), ids.dtype, ids.flags.owndata) == (
                16,
                16,
                id_type,
                False,
            )
            tokens += ids[mask.to_pylist()].tolist()
        sequence_count += len(sequence_file)
    assert (
        tokens == [token for ids in encoded for token in ids] and index_df.count() > 4
    )


def test_document_can_span_record_batches(spark, tmp_path, expected_ids):
    texts = [random_text(700, n) for n in range(12)]
    path = str(tmp_path / "tokens")
    index_df = write_token_files(
        make_corpus(texts), path, bpe_file(), 2, sequence_length=3
    )
    file_name = index_df.orderBy("n_tokens").tail(1)[0].file_name
    assert pa.ipc.open_file(f"{path}/sequences/{file_name}").num_record_batches > 1
    assert rows(read_token_files(spark, path), "doc_id", unpack_ids("token_ids")) == [
        (n, [*expected_ids(text), 2]) for n, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(count_tokens(make_corpus([]), bpe_file())) == []
    assert (
        rows(
            decode_documents(encode_documents(make_corpus([]), bpe_file()), bpe_file())
        )
        == []
    )
    assert (
        rows(write_token_files(make_corpus([]), str(tmp_path / "none"), bpe_file(), 2))
        == []
    )
    assert rows(read_token_files(spark, str(tmp_path / "none"))) == []
