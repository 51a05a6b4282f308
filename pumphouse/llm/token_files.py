"""Store a tokenised training corpus as memory-mappable Arrow files of fixed-length sequences.

::

    <path>/sequences/   Arrow IPC files: a stream of record batches and a footer for random access
    <path>/index/       Parquet, one row per file: its name, size and offset in the corpus

Documents are sorted by ``doc_id``, terminated with an end id, concatenated and split into rows:

=================  =========================================================================
``input_ids``      fixed-size list of uint16, or of uint32 for a vocabulary that needs it
``attention_mask`` fixed-size list of bool; false on the padding of a file's last row
``doc_ids``        the documents that begin in this row
``doc_starts``     the positions in this row at which they begin
=================  =========================================================================

The files are written with Spark's text writer, hence the ``.txt`` extension. This supports any
Hadoop file system and uses its commit protocol, so retried tasks leave no partial output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import CUMULATIVE_FRAME
from pumphouse.llm.batches import (
    BATCH_BYTES,
    Batches,
    rows_to_columns,
    balanced_ranges,
    map_batches,
    sizes_to_offsets,
    rebatch_by_bytes,
    select_texts,
)
from pumphouse.llm.tokenizer import ID_TYPE, load_tokenizer, narrowest_id_type
from pumphouse.session import session_defaults
from pumphouse.sources.files import write_folder
from pumphouse.sources.scratch import materialise

# Every Arrow file ends with these magic bytes. The text writer appends them as its line separator.
_MAGIC = "ARROW1"
_ROWS_PER_BATCH = 1024
# Larger batches have a higher proportion of duplicate words, which need encoding only once.
_TEXT_BYTES_PER_BATCH = 1 << 21
# The schema follows the padded leading magic bytes and has a fixed size well below this bound.
_SCHEMA_AT, _SCHEMA_BYTES = 8, 4096

# By default Spark sends 64 MB batches to Python workers and holds several copies during transfer.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _serialize_token_file(
    doc_ids: list[int | None],
    encoded: list[np.ndarray],
    length: int,
    metadata: dict[str, int],
) -> bytes:
    """Serialise complete documents as one Arrow file, omitting the trailing magic bytes."""
    offsets = sizes_to_offsets([len(ids) for ids in encoded])
    starts, n_tokens = offsets[:-1], int(offsets[-1])
    tokens = np.concatenate([*encoded, np.zeros(-n_tokens % length, encoded[0].dtype)])
    mask = np.ones(len(tokens), bool)
    mask[n_tokens:] = False
    doc_offsets = np.searchsorted(starts, np.arange(0, len(tokens) + 1, length))
    table = pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(tokens, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(
                doc_offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_starts": pa.ListArray.from_arrays(
                doc_offsets, (starts % length).astype(np.int32)
            ),
        },
        metadata={
            name: str(value)
            for name, value in (metadata | {"n_tokens": n_tokens}).items()
        },
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, _ROWS_PER_BATCH)
    return sink.getvalue()[: -len(_MAGIC)].to_pybytes()


def _parse_file_metadata(schema: pa.Schema) -> tuple[int, int, int, int]:
    """Return a file's partition id, token offset in that partition, token count and row count."""
    part, offset, total = (
        int(schema.metadata[name]) for name in (b"part", b"offset", b"n_tokens")
    )
    return part, offset, total, -(-total // schema.field("input_ids").type.list_size)


class SequenceFile:
    """Random-access reader for the sequences in one file, such as ``pa.memory_map(path)``."""

    def __init__(self, source: pa.NativeFile | pa.Buffer):
        self._reader = pa.ipc.open_file(source)
        self.part, self.offset, self.n_tokens, self._n_sequences = _parse_file_metadata(
            self._reader.schema
        )
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_idx, row = divmod(range(len(self))[index], _ROWS_PER_BATCH)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document ids, the unpadded tokens and the document boundary offsets."""
        table = self._reader.read_all()
        padded = np.concatenate(
            [ids.flatten().to_numpy() for ids in table["input_ids"].chunks]
        )
        tokens = padded[
            : sum(mask.flatten().true_count for mask in table["attention_mask"].chunks)
        ]
        rows = table.select(["doc_ids", "doc_starts"]).combine_chunks().to_batches()[0]
        row_starts = (
            rows["doc_starts"].value_parent_indices().to_numpy() * self.sequence_length
        )
        starts = row_starts + rows["doc_starts"].flatten().to_numpy()
        return rows["doc_ids"].flatten(), tokens, np.append(starts, len(tokens))


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    contents = spark.read.format("binaryFile").load(f"{path}/sequences")
    return contents.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )


def _iter_file_contents(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            yield name, content.as_buffer()


def _write_index(spark: SparkSession, path: str) -> DataFrame:
    """Write each file's global offsets, computed from local offsets and per-partition totals."""

    def read_metadata(batches: Batches):
        yield rows_to_columns(
            (name, *_parse_file_metadata(pa.ipc.read_schema(header)))
            for name, header in _iter_file_contents(batches)
        )

    def sum_preceding(name: str, window):
        return F.sum(name).over(window.rowsBetween(*CUMULATIVE_FRAME)) - F.col(name)

    schema = "file_name string, part int, offset long, n_tokens long, n_sequences long"
    headers = _read_binary_files(spark, path).withColumn(
        "content", F.substring("content", _SCHEMA_AT + 1, _SCHEMA_BYTES)
    )
    files = materialise(map_batches(headers, read_metadata, schema), "token-index")
    part_offsets = (
        files.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"), F.sum("n_sequences").alias("sequences"))
        .select(
            "part",
            sum_preceding("tokens", Window.orderBy("part")).alias("tokens"),
            sum_preceding("sequences", Window.orderBy("part")).alias("sequences"),
        )
    )
    part_window = Window.partitionBy("part").orderBy("offset")
    index = files.join(part_offsets, "part").select(
        "file_name",
        "part",
        (F.col("tokens") + F.col("offset")).alias("start"),
        "n_tokens",
        (F.col("sequences") + sum_preceding("n_sequences", part_window)).alias(
            "first_sequence"
        ),
        "n_sequences",
    )
    return write_folder(index, f"{path}/index")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 24,
) -> DataFrame:
    """Tokenise the documents, write them to a new directory and return its index.

    A file is closed after the document that brings it to ``tokens_per_file``, which bounds task
    memory. A null or empty text is stored as just the end id. Every row is written: null ids sort
    first, and duplicate ids are ordered by text. Empty input produces an empty index.
    """
    spark = documents.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path)
    id_type = narrowest_id_type(max(tokenizer.vocabulary_size - 1, end_id))

    def iter_shards(batches: Batches):
        doc_ids, encoded, n_tokens = [], [], 0
        for batch in rebatch_by_bytes(batches, budget=_TEXT_BYTES_PER_BATCH):
            ids_per_text = tokenizer.encode_texts(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_per_text):
                doc_ids.append(doc_id)
                encoded.append(np.append(ids, end_id).astype(id_type))
                n_tokens += len(encoded[-1])
                if n_tokens >= tokens_per_file:
                    yield doc_ids, encoded, n_tokens
                    doc_ids, encoded, n_tokens = [], [], 0
        if n_tokens:
            yield doc_ids, encoded, n_tokens

    def serialize_shards(batches: Batches):
        metadata = {"part": TaskContext.get().partitionId(), "offset": 0}
        for doc_ids, encoded, n_tokens in iter_shards(batches):
            yield [[_serialize_token_file(doc_ids, encoded, sequence_length, metadata)]]
            metadata["offset"] += n_tokens

    partitioned_df = select_texts(documents).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    contents = map_batches(sorted_df, serialize_shards, "content binary").select(
        F.col("content").cast("string")
    )
    with session_defaults(spark, SMALL_ARROW_BATCH_CONF):
        contents.write.option("maxRecordsPerFile", 1).text(
            f"{path}/sequences", compression="none", lineSep=_MAGIC
        )
    return _write_index(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus and packed ``token_ids``.

    With ``SMALL_ARROW_BATCH_CONF`` applied, a task holds about one file in memory at a time.
    """
    # Collect one offset per writer partition to avoid joining the token data to the index.
    part_starts = dict(
        spark.read.parquet(f"{path}/index").groupBy("part").min("start").collect()
    )

    def read_documents(batches: Batches):
        for _, content in _iter_file_contents(batches):
            file = SequenceFile(content)
            doc_ids, tokens, offsets = file.documents()
            starts = part_starts[file.part] + file.offset + offsets
            for low, high in balanced_ranges(np.diff(offsets), BATCH_BYTES):
                ids_per_doc = [
                    tokens[offsets[i] : offsets[i + 1]] for i in range(low, high)
                ]
                packed = [ids.astype(ID_TYPE).tobytes() for ids in ids_per_doc]
                yield doc_ids[low:high], starts[low:high], packed

    schema = "doc_id long, start long, token_ids binary"
    return map_batches(_read_binary_files(spark, path), read_documents, schema)
