"""From raw documents to token ids: identify, de-duplicate, decontaminate, redact and encode.

Every stage takes all that the one before kept. The stages that drop documents come first, so that
the later ones have less to do, and redaction follows them, so that they compare the original texts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.llm.chunked_bpe import encode_documents
from pumphouse.llm.decontamination import drop_leaks
from pumphouse.llm.language import drop_unidentified, fit_language_model
from pumphouse.llm.near_duplicates import drop_near_duplicates
from pumphouse.llm.personal_data import redact_personal_data
from pumphouse.llm.queries import TOKENIZER
from pumphouse.llm.tokenizer import id_count, get_tokenizer_path
from pumphouse.session import build_session
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import materialise


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (packed little-endian uint32) and decoded text."""
    encoded = encode_documents(docs, get_tokenizer_path(TOKENIZER), decode=True)
    return encoded.select(
        "doc_id", id_count("token_ids").alias("n_tokens"), "token_ids", "text"
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("personal_data", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a Parquet folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
