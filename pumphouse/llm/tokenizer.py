"""Load tokenizers once and broadcast them. Their size depends on the vocabulary, not the data.

Every tokenizer encodes text with its library's defaults, but without BOS or EOS tokens,
truncation or padding.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pumphouse.llm.batches import get_bytes_and_offsets, sizes_to_offsets

# Operators exchange token ids as one packed binary value of this dtype per text.
ID_TYPE = np.dtype("<u4")
PIECE_CHARS = 1 << 15

# The pre-tokenizer pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PROBE_TEXT = "It is one of the 12 words, à la carte.\n\nAnd so  on to the end"

_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
# A safe boundary in UTF-8: a byte that cannot end a whitespace character, then a space or newline.
_BEFORE_BOUNDARY = ~np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Base class for the tokenizers used by the operators."""

    # Matches where a text can be split without changing its tokens. The matched text is dropped.
    safe_boundary: re.Pattern | None
    vocabulary_size: int

    def encode_batch(self, pieces: list[str]) -> list[Sequence[int]]:
        """Return the token ids of each piece."""
        raise NotImplementedError

    def pieces(self, text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
        """Split a text at the first safe boundary after every ``piece_chars`` characters."""
        start = 0
        while self.safe_boundary and (
            match := self.safe_boundary.search(text, start + piece_chars)
        ):
            yield text[start : match.start()]
            start = match.end()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """Encode a text of any length as token ids."""
        parts = [
            np.asarray(self.encode_batch([piece])[0], ID_TYPE)
            for piece in self.pieces(text)
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Apply :meth:`encode` to each text. Texts must not be null."""
        return [self.encode(text) for text in texts.to_pylist()]

    def survives_cuts(self) -> bool:
        """Return whether splitting a sample text at every safe boundary preserves its tokens."""
        split_ids = chain.from_iterable(
            self.encode_batch(list(self.pieces(_PROBE_TEXT, 1)))
        )
        return list(split_ids) == list(self.encode_batch([_PROBE_TEXT])[0])


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer backed by a ``sentencepiece`` model, which restores spaces dropped at splits."""

    safe_boundary = re.compile(r"(?<=\w) (?=\w)")

    def __init__(self, spark: SparkSession, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.vocabulary_size = model.vocab_size()
        self._model = spark.sparkContext.broadcast(model)

    def encode_batch(self, pieces: list[str]) -> list[Sequence[int]]:
        return self._model.value.encode(pieces, num_threads=1)


class JsonTokenizer(Tokenizer):
    """Tokenizer backed by a Hugging Face ``tokenizers`` JSON file."""

    safe_boundary = re.compile(r"(?<=\w)(?= \w)")

    def __init__(self, spark: SparkSession, hf_tokenizer: tokenizers.Tokenizer):
        self.vocabulary_size = hf_tokenizer.get_vocab_size()
        self._library = spark.sparkContext.broadcast(hf_tokenizer)

    def encode_batch(self, pieces: list[str]) -> list[Sequence[int]]:
        encodings = self._library.value.encode_batch_fast(
            pieces, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe byte-level BPE split positions in UTF-8 data, plus an end entry."""
    is_safe = np.zeros(len(data) + 1, bool)
    is_separator = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    is_safe[1:-1] = is_separator & _BEFORE_BOUNDARY[data[:-1]]
    return is_safe


class ByteBpe(JsonTokenizer):
    """Standard byte-level BPE, for which ``tiktoken`` produces the same ids seven times as fast."""

    # The pre-tokenizer pattern never attaches whitespace to preceding text and has no lookbehind.
    safe_boundary = re.compile(r"(?<=\S)(?=[ \n])")

    def __init__(
        self,
        spark: SparkSession,
        hf_tokenizer: tokenizers.Tokenizer,
        encoding: tiktoken.Encoding,
    ):
        super().__init__(spark, hf_tokenizer)
        self._fast = spark.sparkContext.broadcast(encoding)
        texts = [encoding.decode([token]) for token in range(self.vocabulary_size)]
        self._opens_word = np.array([text[0] in " \n" for text in texts])
        self._closes_word = np.array(
            [not re.match(r"[\s�]", text[-1]) for text in texts]
        )
        byte_strings = encoding.decode_tokens_bytes(range(self.vocabulary_size))
        self._token_bytes = np.array(
            [len(byte_string) for byte_string in byte_strings], np.uint16
        )

    def encode_batch(self, pieces: list[str]) -> list[Sequence[int]]:
        encoding = self._fast.value
        # A very long run without a boundary would overflow the stack of tiktoken's regex engine.
        return [
            (
                encoding.encode_to_numpy(
                    piece, allowed_special="all", disallowed_special=()
                )
                if len(piece) <= 4 * PIECE_CHARS
                else JsonTokenizer.encode_batch(self, [piece])[0]
            )
            for piece in pieces
        ]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids, encoding words joined by safe boundaries in one call."""
        data, offsets = get_bytes_and_offsets(words)
        runs = pairwise(offsets[~_safe_boundaries(data)[offsets]].tolist())
        parts = [self.encode(data[start:end].tobytes().decode()) for start, end in runs]
        ids = np.concatenate([np.empty(0, ID_TYPE), *parts])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode the texts, tokenising each distinct word only once since most words recur."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = _safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        distinct = words.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        ids = encoded.values.to_numpy()
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return [ids[start:end] for start, end in pairwise(token_offsets.tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids, keeping special tokens. Unknown ids are skipped; bad UTF-8 becomes U+FFFD."""
        return self._fast.value.decode(ids[ids < self.vocabulary_size].tolist())

    def word_edges(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions in ``ids`` that are safe text boundaries, including both ends."""
        inner = (
            np.flatnonzero(self._closes_word[ids[:-1]] & self._opens_word[ids[1:]]) + 1
        )
        return np.concatenate([[0], inner, [len(ids)]])


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    shifted = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | shifted


def _to_tiktoken_encoding(
    hf_tokenizer: tokenizers.Tokenizer,
) -> tiktoken.Encoding | None:
    """Convert a tokenizer to a ``tiktoken`` encoding, or return None if the ids could differ.

    Merging by the resulting token's rank is equivalent to merging by the pair's rank if ids
    increase in merge order and every token's text encodes back to that single token.
    """
    spec = json.loads(hf_tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        spec["normalizer"]
        or model["type"] != "BPE"
        or model["dropout"]
        or not expected_pre_tokenizer.items() <= pre_tokenizer.items()
        or any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
        or not all(re.fullmatch(r"<[^\s<>]+>", token["content"]) for token in added)
    ):
        return None
    special = {token["content"]: token["id"] for token in added}
    vocab = {
        text: token_id
        for text, token_id in model["vocab"].items()
        if text not in special
    }
    merged_ids = [vocab[left + right] for left, right in model["merges"]]
    alphabet = _byte_alphabet()
    if (
        not alphabet.keys() <= vocab.keys()
        or any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids))
        or any(len(hf_tokenizer.model.tokenize(text)) != 1 for text in vocab)
    ):
        return None
    ranks = {
        bytes(map(alphabet.get, text)): token_id for text, token_id in vocab.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


@cache
def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``.model`` or ``.json`` tokenizer file, which only needs to exist on the driver."""
    if path.endswith(".model"):
        tokenizer = SentencePieceTokenizer(spark, path)
    else:
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        encoding = _to_tiktoken_encoding(hf_tokenizer)
        tokenizer = (
            ByteBpe(spark, hf_tokenizer, encoding)
            if encoding
            else JsonTokenizer(spark, hf_tokenizer)
        )
    if not tokenizer.survives_cuts():
        tokenizer.safe_boundary = None
    return tokenizer


def narrowest_id_type(max_id: int) -> np.dtype:
    """Return uint16 if it can hold ``max_id``, otherwise uint32."""
    return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE


def id_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.length(token_ids) / ID_TYPE.itemsize).cast("long")


def unpack_ids(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed)
        return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))

    return unpack(token_ids)
