"""Find and remove exact and near-duplicate passages across documents.

Each compact window is paired with the earliest document that has the same signature, so a passage
costs one comparison per document containing it. Where enough of a document's windows with the same
source overlap, that span is verified against the source.

The earliest document with a signature may share only part of a passage, masking the true source.
Signatures that may be affected are resolved by exact comparison of all their minimum-length
passages, so exact repeats are never missed.

The remaining spans with enough shared windows are compared with all other candidate sources, in
batches of increasing size, until they are verified or no candidates remain. A prefix filter prunes
sources that cannot be similar, such as those sharing only a boilerplate line. Copies are grouped
into families that share one source lookup, and are compared with their sources in tiles of bounded
size, so candidate pairs are never materialised as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import CUMULATIVE_FRAME
from pumphouse.llm.batches import get_bytes_and_offsets, map_batches, select_texts
from pumphouse.llm.compact_windows import FUNCTION_BITS, CompactWindows
from pumphouse.llm.earliest import find_shared_spans
from pumphouse.llm.intervals import sweep_window, find_overlaps, sweep_intervals
from pumphouse.llm.tiles import map_tiles
from pumphouse.llm.words import split_words
from pumphouse.operators.joins import union_all
from pumphouse.sources.scratch import materialise
from pumphouse.sources.sizes import estimated_bytes

_PAIR_KEYS = ["doc_id", "source_id"]
_PASSAGE_SCHEMA = (
    "doc_id long, start_word long, end_word long, "
    "source_doc_id long, source_start_word long, source_end_word long, similarity double"
)
_EXCERPT_KEYS = ["doc_id", "start"]
_SOURCE_EXCERPT_KEYS = ["source_id", "source_start"]
# Size ratio between successive batches of a shingle's candidate sources.
_GROWTH_FACTOR = 16
# Approximate number of shingles on each side of a tile (copies and sources).
_BLOCK_SHINGLES = 1 << 18


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep ``max(text)`` for each ``doc_id``. Texts are only shuffled if there are duplicate ids."""
    texts = select_texts(documents).dropna(subset="doc_id")
    if texts.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return texts
    return materialise(
        texts.groupBy("doc_id").agg(F.max("text").alias("text")), "texts"
    )


def _find_shared_windows(texts: DataFrame, method: CompactWindows) -> DataFrame:
    """Find windows whose signature occurs in several documents, with the earliest as ``source_id``."""
    windows = find_shared_spans(texts, method.windows, estimated_bytes(texts))
    return windows.select(*_PAIR_KEYS, "start", "end", F.col("hash").alias("signature"))


def _join_spans_to_texts(spans: DataFrame, texts: DataFrame, *fields: str) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("stretches")
    )
    return texts.join(spans_by_doc, "doc_id")


def _find_candidate_spans(
    windows: DataFrame, keys: list[str], method: CompactWindows
) -> DataFrame:
    """Find word spans, padded by a margin, where enough windows with the same keys overlap."""
    margin = method.min_words // 2
    padded_spans = find_overlaps(windows, keys, method.agreeing).withColumns(
        {
            "start": F.greatest(F.col("start") - margin, F.lit(0)),
            "end": F.col("end") + method.min_words + margin,
        }
    )
    return find_overlaps(padded_spans, keys)


def _verify_candidates(
    candidate_windows: DataFrame, texts: DataFrame, method: CompactWindows
) -> DataFrame:
    """Merge the windows of each document-source pair and verify the spans where enough overlap."""
    excerpts = map_batches(
        _join_spans_to_texts(
            _find_candidate_spans(candidate_windows, _PAIR_KEYS, method),
            texts,
            "source_id",
            "start",
            "end",
        ),
        method.excerpts,
        "doc_id long, source_id long, start int, excerpt binary",
    )
    sources = texts.alias("sources")
    pairs = excerpts.join(sources, F.col("source_id") == F.col("sources.doc_id"))
    return map_batches(
        pairs.drop(F.col("sources.doc_id")), method.verify, _PASSAGE_SCHEMA
    )


def _filter_uncovered_windows(
    windows: DataFrame, verified: DataFrame, method: CompactWindows
) -> DataFrame:
    """Drop windows whose minimum-length passages all lie within a single verified passage."""
    is_covered = F.expr(
        "own.doc_id = other.doc_id AND own.start >= other.start_word"
        f" AND own.end <= other.end_word - {method.min_words - 1}"
    )
    return windows.alias("own").join(verified.alias("other"), is_covered, "left_anti")


def _sweep_unverified(
    start_ranges: DataFrame, verified: DataFrame, min_depth: int, method: CompactWindows
) -> DataFrame:
    """Sweep the start ranges, flagging unverified segments at least ``min_depth`` deep as ``is_open``."""
    verified_ranges = verified.select(
        "doc_id",
        F.col("start_word").alias("start"),
        (F.col("end_word") - method.min_words + 1).alias("end"),
        F.lit(1).alias("explains"),
    )
    intervals = start_ranges.drop("source_id").unionByName(
        verified_ranges, allowMissingColumns=True
    )
    window_spec = sweep_window(["doc_id"])
    cumulative_spec = window_spec.rowsBetween(*CUMULATIVE_FRAME)
    is_unverified = (
        (F.col("depth") >= min_depth)
        & (F.lead("at").over(window_spec) > F.col("at"))
        & (
            F.sum(F.col("step") * F.coalesce("explains", F.lit(0))).over(
                cumulative_spec
            )
            == 0
        )
    )
    events = sweep_intervals(intervals.repartition("doc_id"), ["doc_id"])
    return events.withColumns(
        {"is_open": is_unverified, "end": F.lead("at").over(window_spec)}
    )


def _is_first_hash_function() -> Column:
    return F.col("signature") % (1 << FUNCTION_BITS) == 0


def _find_unresolved_signatures(
    candidate_windows: DataFrame, verified: DataFrame, method: CompactWindows
) -> DataFrame:
    """Return a signature for each unverified passage whose min-hashes all occur in earlier documents."""
    start_signature = F.when(
        (F.col("step") == 1) & _is_first_hash_function(), F.col("signature")
    )
    last_signature = F.last(start_signature, ignorenulls=True).over(
        sweep_window(["doc_id"]).rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        _sweep_unverified(candidate_windows, verified, method.hashes, method)
        .select(F.when(F.col("is_open"), last_signature).alias("signature"))
        .dropna()
        .distinct()
    )


def _find_unverified_starts(
    start_ranges: DataFrame, verified: DataFrame, min_depth: int, method: CompactWindows
) -> DataFrame:
    """Find unverified starts of minimum-length passages covered by at least ``min_depth`` ranges."""
    events = _sweep_unverified(
        start_ranges.select("doc_id", "start", "end"), verified, min_depth, method
    )
    segments = events.filter("is_open").withColumnRenamed("at", "start")
    return materialise(find_overlaps(segments, ["doc_id"]), "unverified")


def _find_exact_repeats(
    windows: DataFrame, texts: DataFrame, method: CompactWindows
) -> DataFrame:
    """Find exact repeats among the minimum-length passages of the given windows."""
    texts_with_spans = _join_spans_to_texts(windows, texts, "start", "end")
    repeats = (
        find_shared_spans(texts_with_spans, method.fingerprints, estimated_bytes(texts))
        .filter(F.col("source_id") < F.col("doc_id"))
        .withColumn("shift", F.col("source_start") - F.col("start"))
        .withColumns({name: F.col(name).cast("long") for name in ("start", "end")})
    )
    return find_overlaps(repeats, [*_PAIR_KEYS, "shift"]).select(
        "doc_id",
        F.col("start").alias("start_word"),
        F.col("end").alias("end_word"),
        F.col("source_id").alias("source_doc_id"),
        (F.col("start") + F.col("shift")).alias("source_start_word"),
        (F.col("end") + F.col("shift")).alias("source_end_word"),
        F.lit(1.0).alias("similarity"),
    )


def _extract_candidate_excerpts(
    shared_windows: DataFrame,
    candidate_windows: DataFrame,
    unverified: DataFrame,
    texts: DataFrame,
    method: CompactWindows,
) -> DataFrame:
    """Extract the ``shingles`` of excerpts that share enough signatures with unverified spans."""
    overlaps = F.expr(
        "own.doc_id = other.doc_id AND own.start < other.end AND other.start < own.end"
    )
    unverified_windows = candidate_windows.alias("own").join(
        unverified.alias("other"), overlaps, "left_semi"
    )
    signatures = materialise(
        unverified_windows.select("signature").distinct(), "signatures"
    )
    candidate_spans = _find_candidate_spans(
        shared_windows.join(signatures, "signature"), ["doc_id"], method
    )
    return map_batches(
        _join_spans_to_texts(candidate_spans, texts, "start", "end"),
        method.hashed_excerpts,
        "doc_id long, start int, shingles array<long>",
    )


def _with_source_counts(excerpts: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``held``: the position, source count and source-set hash of each shingle seen earlier."""
    source_counts = postings.groupBy("shingle").agg(
        F.min("source_id").alias("source_id"),
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64(*_SOURCE_EXCERPT_KEYS)).alias("holder_set"),
    )
    shared_shingles = (
        excerpts.select(
            *_EXCERPT_KEYS, F.posexplode("shingles").alias("place", "shingle")
        )
        .join(
            materialise(source_counts.filter(F.col("holders") > 1), "holder-counts"),
            "shingle",
        )
        .filter(F.col("source_id") < F.col("doc_id"))
        .groupBy(*_EXCERPT_KEYS)
        .agg(F.collect_list(F.struct("place", "holders", "holder_set")).alias("held"))
    )
    return excerpts.join(shared_shingles, _EXCERPT_KEYS)


def _filter_new_passages(
    passages: DataFrame, unverified: DataFrame, method: CompactWindows
) -> DataFrame:
    """Keep passages that cover an unverified start and are not contained in another passage."""
    covers_unverified_start = F.expr(
        "own.doc_id = other.doc_id AND own.start_word < other.end"
        f" AND other.start <= own.end_word - {method.min_words}"
    )
    window_spec = Window.partitionBy("doc_id").orderBy(
        "start_word",
        F.desc("end_word"),
        "source_doc_id",
        "source_start_word",
        "source_end_word",
    )
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.alias("own")
        .join(unverified.alias("other"), covers_unverified_start, "left_semi")
        .withColumn("reached", F.zeroifnull(prev_max_end))
        .filter(F.col("end_word") > F.col("reached"))
        .drop("reached")
    )


def _source_sampling_key() -> Column:
    """Hash ``source_id`` to [0, 1). Its shingles share the key, so a batch spans few documents."""
    return F.pmod(F.xxhash64("source_id"), 1 << 32) / (1 << 32)


def _build_family_tiles(
    pending: DataFrame, batch_postings: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build tiles pairing each block of a family's copies with each block of its candidate sources."""
    family_probes = (
        pending.select("family", "doc_id", F.explode("probes.shingle").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.max("doc_id").alias("latest"))
    )
    family_sources = materialise(
        family_probes.join(batch_postings, "shingle")
        .filter(F.col("source_id") < F.col("latest"))
        .select("family", *_SOURCE_EXCERPT_KEYS, "weight")
        .distinct(),
        "family-holders",
    )
    shingle_counts = union_all(
        [family_sources, pending.select("family", F.size("shingles").alias("own"))]
    )
    block_counts = shingle_counts.groupBy("family").agg(
        F.ceil(F.sum("own") / _BLOCK_SHINGLES).alias("copy_blocks"),
        F.ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("holder_blocks"),
    )
    block_overrides = block_counts.filter(
        F.col("copy_blocks") * F.zeroifnull("holder_blocks") != 1
    )
    source_rows = family_sources.join(sources, _SOURCE_EXCERPT_KEYS).select(
        "family", *_SOURCE_EXCERPT_KEYS, "source", _source_sampling_key(), F.lit(-1)
    )
    tile_rows = union_all(
        [
            pending.drop("held").withColumn("side", F.lit(1)),
            source_rows.toDF("family", *_EXCERPT_KEYS, "shingles", "draw", "side"),
        ]
    )

    def explode_block_ids(side: int, count_col: str) -> Column:
        n_blocks = F.coalesce(count_col, F.lit(1))
        hashed_block = F.array(F.pmod(F.xxhash64(*_EXCERPT_KEYS), n_blocks))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        return F.explode(
            F.when(F.col("side") == side, hashed_block).otherwise(all_blocks)
        )

    return (
        tile_rows.join(materialise(block_overrides, "family-blocks"), "family", "left")
        .filter(F.isnull("copy_blocks") | F.isnotnull("holder_blocks"))
        .withColumn("copy_block", explode_block_ids(1, "copy_blocks"))
        .withColumn("holder_block", explode_block_ids(-1, "holder_blocks"))
        .select(
            F.xxhash64("family", "copy_block", "holder_block").alias("tile"),
            *tile_rows.columns,
        )
    )


def _iter_near_duplicate_repeats(
    excerpts: DataFrame, unverified: DataFrame, method: CompactWindows
) -> Iterator[DataFrame]:
    """Yield the repeats found in unverified spans, one batch of candidate sources at a time.

    The first batch resolves most of a large near-duplicate family, so only excerpts that match no
    source are compared with all of them. Identical source excerpts are deduplicated to the earliest.
    """
    distinct_excerpts = excerpts.groupBy("shingles").agg(
        F.min(F.struct(*_EXCERPT_KEYS)).alias("first")
    )
    sources = materialise(
        distinct_excerpts.select("first.*", "shingles").toDF(
            *_SOURCE_EXCERPT_KEYS, "source"
        ),
        "distinct-excerpts",
    )
    shingle = F.explode(F.array_distinct("source")).alias("shingle")
    postings = sources.withColumn("weight", F.size("source")).select(
        *_SOURCE_EXCERPT_KEYS, "weight", shingle
    )

    def with_probes(copies: DataFrame, spans: DataFrame) -> DataFrame:
        return map_batches(
            _join_spans_to_texts(
                spans, copies.select(*_EXCERPT_KEYS, "shingles", "held"), "start", "end"
            ),
            method.probes,
            "doc_id long, start int, shingles array<long>, "
            "held array<struct<place int, holders long, holder_set long>>, "
            "probes array<struct<shingle long, holders long>>, starts array<int>, family long",
        )

    has_unverified_start = F.expr(
        "own.doc_id = other.doc_id AND own.start < other.end"
        f" AND other.start <= own.start + size(own.shingles) - {method.min_shingles}"
    )
    query_excerpts = excerpts.alias("own").join(
        unverified.alias("other"), has_unverified_start, "left_semi"
    )
    pending = materialise(
        with_probes(_with_source_counts(query_excerpts, postings), unverified), "probes"
    )
    if pending.isEmpty():
        return
    approx_rank = _source_sampling_key() * F.col("holders")
    probe_shingles = materialise(
        pending.select(F.inline("probes")).distinct(), "probed-shingles"
    )
    ranked_postings = (
        postings.join(probe_shingles, "shingle")
        .withColumn("turn", approx_rank)
        .drop("holders")
    )
    ranked_postings = materialise(ranked_postings, "holders")
    low = 0
    high = _GROWTH_FACTOR
    while not pending.isEmpty():
        batch_postings = ranked_postings.filter(
            (F.col("turn") >= low) & (F.col("turn") < high)
        )
        verify = partial(method.verify_tiles, turns=(low, high))
        passages = map_tiles(
            _build_family_tiles(pending, batch_postings, sources),
            verify,
            _PASSAGE_SCHEMA,
        )
        new_passages = materialise(
            _filter_new_passages(passages, unverified, method), "passages"
        )
        yield new_passages
        low, high = high, high * _GROWTH_FACTOR
        has_more_sources = F.array_max("probes.holders") > low
        if (pending := pending.filter(has_more_sources)).isEmpty():
            return
        unverified = _find_unverified_starts(
            unverified.join(pending, "doc_id", "left_semi"), new_passages, 1, method
        )
        pending = materialise(
            with_probes(pending, unverified).filter(has_more_sources), "probes"
        )


def find_repeats(
    documents: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Return one row for each passage that repeats a passage in a document with a lower id.

    ``doc_id``, ``start_word`` and ``end_word`` locate the passage, as zero-based, end-exclusive
    offsets in whitespace-delimited words. The same columns prefixed with ``source_`` locate the
    earlier passage, and ``similarity`` is the Jaccard similarity of their shingles. A document's
    passages may overlap. Repeats within a single document are not detected, and documents without
    repeats produce no rows.

    Null, empty and short texts have no passages. Rows with the same id are deduplicated by keeping
    ``max(text)``, and rows with a null id are dropped. Empty input returns no rows.
    """
    texts = _deduplicate_by_doc_id(documents)
    shared_windows = _find_shared_windows(texts, method)
    candidate_windows = shared_windows.filter(F.col("source_id") < F.col("doc_id"))
    verified = materialise(
        _verify_candidates(candidate_windows.drop("signature"), texts, method),
        "passages",
    )
    candidate_windows = materialise(
        _filter_uncovered_windows(candidate_windows, verified, method), "windows"
    )
    unresolved_signatures = materialise(
        _find_unresolved_signatures(candidate_windows, verified, method), "unsettled"
    )
    unresolved_windows = shared_windows.filter(_is_first_hash_function()).join(
        unresolved_signatures, "signature"
    )
    exact_repeats = _find_exact_repeats(unresolved_windows, texts, method)
    is_contained = F.expr(
        "own.doc_id = other.doc_id"
        " AND own.start_word >= other.start_word AND own.end_word <= other.end_word"
    )
    new_exact_repeats = exact_repeats.alias("own").join(
        verified.alias("other"), is_contained, "left_anti"
    )
    repeats = verified.union(materialise(new_exact_repeats, "passages"))
    unverified = _find_unverified_starts(
        candidate_windows, repeats, method.agreeing, method
    )
    excerpts = materialise(
        _extract_candidate_excerpts(
            shared_windows, candidate_windows, unverified, texts, method
        ),
        "excerpts",
    )
    return union_all(
        [repeats, *_iter_near_duplicate_repeats(excerpts, unverified, method)]
    )


def with_originals(repeats: DataFrame) -> DataFrame:
    """Append each source passage as a self-referencing row, flagged with ``is_repeat`` false."""
    passage_cols = ["doc_id", "start_word", "end_word"]
    originals = (
        repeats.select(*(f"source_{name}" for name in passage_cols))
        .distinct()
        .withColumns({name: F.col(f"source_{name}") for name in passage_cols})
        .withColumns({"similarity": F.lit(1.0), "is_repeat": F.lit(False)})
    )
    return repeats.withColumn("is_repeat", F.lit(True)).unionByName(originals)


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove non-overlapping word spans from the text, including the whitespace inside each span."""

    def remove_spans(text_array: pa.Array, row_spans: list[dict] | None) -> str | None:
        if not row_spans or text_array.null_count:
            return text_array[0].as_py()
        words, (data, _) = split_words(text_array), get_bytes_and_offsets(text_array)
        keep_mask = np.ones(len(data), bool)
        for span in row_spans:
            if len(ends := words.ends[span["start"] : span["end"]]):
                keep_mask[words.starts[span["start"]] : ends[-1]] = False
        return data[keep_mask].tobytes().decode(errors="replace")

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = enumerate(span_lists.to_pylist())
        return pa.array(
            [remove_spans(texts[i : i + 1], row_spans) for i, row_spans in rows],
            pa.string(),
        )

    return remove_spans_udf(text, spans)


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the passages found by :func:`find_repeats`, preserving all rows and columns.

    The earliest occurrence of each passage is kept, and texts without repeats are unchanged.
    """
    passages = repeats.select("doc_id", "start_word", "end_word").toDF(
        "doc_id", "start", "end"
    )
    spans_by_doc = (
        find_overlaps(passages, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    )
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    cleaned_text = _remove_word_spans(F.col("row.text"), F.col("stretches"))
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
