"""Test finding the first occurrence of each hash against a dictionary-based reference."""

import numpy as np
import pytest

from pumphouse.llm import earliest
from pumphouse.llm.words import mix64
from tests.support import make_df, rows


def hashes(values):
    return mix64(np.asarray(values, np.uint64), 1).view(np.int64)


@pytest.mark.parametrize("chunk", [50, 1 << 19])
@pytest.mark.parametrize("corpus_bytes", [0, 1 << 70])
def test_finds_first_occurrence_of_rare_and_frequent_hashes(
    monkeypatch, chunk, corpus_bytes
):
    monkeypatch.setattr(earliest, "_CHUNK_STRETCHES", chunk)
    rng = np.random.default_rng(0)
    documents = [(n, hashes(rng.zipf(1.3, 20)).tolist()) for n in range(-50, 150)]
    documents += [(150, [7] * 400), (151, [8] * 400), (152, [8]), (153, [])]

    def iter_spans(batches):
        for batch in batches:
            for doc_id, doc_hashes in zip(*batch.to_pydict().values()):
                yield [doc_id] * len(doc_hashes), doc_hashes, np.arange(
                    len(doc_hashes)
                ), np.arange(len(doc_hashes)) + 1

    occurrences_by_hash = {}
    for doc_id, doc_hashes in documents:
        for start, hash_value in enumerate(doc_hashes):
            occurrences_by_hash.setdefault(hash_value, []).append((doc_id, start))
    expected = [
        (doc_id, hash_value, start, start + 1, *occurrences[0])
        for hash_value, occurrences in occurrences_by_hash.items()
        for doc_id, start in occurrences
        if occurrences[0][0] < occurrences[-1][0]
    ]
    documents_df = make_df("doc_id long, hashes array<long>", documents).repartition(3)
    assert sorted(
        rows(earliest.find_shared_spans(documents_df, iter_spans, corpus_bytes))
    ) == sorted(expected)


def test_skewed_hash_is_spread_across_buckets():
    bucket_sizes = np.zeros(1 << 11, int)
    spans = [
        (np.arange(100) + first_doc_id, 7, 0, 1)
        for first_doc_id in range(0, 10_000, 100)
    ]
    for chunk in earliest._iter_record_chunks(spans, 100):
        for bucket, payload in zip(*earliest._pack_buckets(chunk, 11, 2)):
            bucket_sizes[bucket] += len(payload.as_py()) // chunk.itemsize
    assert bucket_sizes.sum() == 10_000 and bucket_sizes.max() < 400
