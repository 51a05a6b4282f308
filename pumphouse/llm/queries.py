"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.llm.chunked_bpe import encode_documents
from pumphouse.llm.decontamination import find_leaks
from pumphouse.llm.embedding_duplicates import group_duplicate_embeddings
from pumphouse.llm.language import fit_language_model, identify_languages
from pumphouse.llm.near_duplicates import OddSketches, group_near_duplicates
from pumphouse.llm.personal_data import BASE_KINDS, find_personal_data
from pumphouse.llm.repeated_passages import find_repeats, with_originals
from pumphouse.llm.token_counts import count_tokens
from pumphouse.llm.token_files import (
    SMALL_ARROW_BATCH_CONF,
    read_token_files,
    write_token_files,
)
from pumphouse.llm.tokenizer import id_count, get_tokenizer_path
from pumphouse.llm.url_filter import apply_url_rules
from pumphouse.session import session_defaults
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import materialise, new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
) AS rules(host, path, verdict)
"""

# DuckDB equivalent of url_verdicts, written as a plain join.
URL_VERDICTS_SQL = f"""
WITH rules AS ({URL_RULES_SQL}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the rule that matched."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 1,024-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, get_tokenizer_path(TOKENIZER), decode=True
    ).select(
        "doc_id",
        id_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as Arrow token files and read back each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksums = read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        id_count("token_ids").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
    with session_defaults(spark, SMALL_ARROW_BATCH_CONF):
        return materialise(checksums, "token-checksums")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a digest of the base spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(kind_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words repeated across documents, along with their sources."""
    repeats = find_repeats(read_table(spark, data_dir, "documents"))
    return with_originals(materialise(repeats, "repeats"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate links and group within its label (cosine similarity >= 0.93)."""
    return group_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 85% similarity threshold on three-word shingles."""
    method = OddSketches(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), method)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a verbatim or paraphrased benchmark item, with match evidence."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark"))
