"""Test corpus builders and pure-Python reference implementations of the operators."""

import random
import re

from pyspark.sql import functions as F

from pumphouse.llm.tokenizer import get_tokenizer_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "id key row spans start end host path rule score tile bucket group digest weight n_tokens "
    "token_ids component_id kept stretches draw rank winner"
).split()

# Synthetic edge cases for splitting, encoding and offset calculation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n  x  \n",
    "it's  they'll 'tis don't\u00a0 \u00a0\n\nstop\u3000 here \x1c\x85 now",
    "<|endoftext|> a<|endoftext|>b <|endoftext <|endoftext|>\n",
    "😀 naïve 日本語のテキスト。\n" * 40,
    "\x00\ufeff\ufffd e\u0301 ▁ a▁ b",
    "ab" * 3000,
]


def bpe_file():
    return get_tokenizer_path("byte_bpe_50k.json")


def with_colliding_columns(df):
    """Add extra columns that the operators must ignore or pass through."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*COLLIDING_COLUMN_NAMES, "a.b c"]}
    )


def make_corpus(texts, *extra_rows):
    """Build a corpus from texts (IDs from 0) and explicit extra rows, adding colliding columns."""
    return with_colliding_columns(
        make_df(DOCUMENT_SCHEMA, [*enumerate(texts), *extra_rows]).repartition(3)
    )


def words(count, seed):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 11))) for _ in range(count)
    ]


def random_text(count, seed):
    return " ".join(words(count, seed))


def replace_random_words(sequence, num_edits, seed):
    """Return a copy of the sequence with ``num_edits`` randomly chosen words replaced."""
    edited = list(sequence)
    positions = random.Random(seed).sample(range(len(edited)), num_edits)
    for position, word in zip(positions, words(num_edits, f"edit {seed}")):
        edited[position] = word
    return edited


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(sequence, width):
    starts = range(max(len(sequence) - width + 1, min(len(sequence), 1)))
    return {tuple(sequence[start : start + width]) for start in starts}


def reference_connected_components(node_ids, edges):
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
