"""Byte-level BPE encoding and decoding with tiktoken, from a local vocabulary file."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.columns import column
from rooftree.llm.corpus import Corpus, with_columns_evaluated_once
from rooftree.llm.tasks import apply_per_row

# Pre-tokenization pattern for GPT-2 style vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# Safe chunk boundaries: the start of whitespace, and punctuation after a letter or digit.
# No match of the split pattern crosses them or depends on the text beyond them.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!\"(),./:;?、。，]")
# It is also safe to split before a space followed by one of these bytes (none starts whitespace).
_WORD_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_WORD_START = re.compile(b" [%s]" % re.escape(_WORD_BYTES))
_STARTS_WORD = np.isin(np.arange(256), list(_WORD_BYTES))
# Whitespace runs matched by the split pattern that are too long for tiktoken's regex engine.
_LONG_SPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{4096,})(?!\P{White_Space})"
)


class BytePairCodec:
    """A BPE codec for Spark tasks. The vocabulary has a fixed size and is read once and broadcast.

    Special tokens are not supported: their strings are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: dict[bytes, int],
        chunk_chars: int = CHUNK_CHARS,
    ) -> None:
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._chunk_chars = chunk_chars

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, **options: int
    ) -> BytePairCodec:
        """Load a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            **options,
        )

    @classmethod
    def from_tokenizer_file(
        cls, spark: SparkSession, path: str, **options: int
    ) -> BytePairCodec:
        """Load a plain byte-level BPE in the JSON format of the `tokenizers` library."""
        spec = json.loads(Path(path).read_bytes())
        pre_tokenizer = spec["pre_tokenizer"] or {}
        vocab = spec["model"]["vocab"]
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_plain or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merge_ids = [
            vocab["".join(pair).replace(" ", "")] for pair in spec["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        # The format stores printable Latin-1 bytes as is, and maps the others to U+0100 and up.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_map = dict(enumerate(unprintable, start=0x100))
        bpe_tokens = vocab.keys() - {token["content"] for token in spec["added_tokens"]}
        ranks = {
            token.translate(byte_map).encode("latin-1"): vocab[token]
            for token in bpe_tokens
        }
        return cls(spark, ranks, **options)

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_chunk_chars": self._chunk_chars}

    def encode(self, text: str) -> np.ndarray:
        """Encode a text in chunks, producing the same token ids as encoding it whole."""
        id_arrays = [np.zeros(0, np.uint32)]
        for chunk in self._chunks(text):
            is_long = len(chunk) > 2 * self._chunk_chars
            for index, part in enumerate(
                _LONG_SPACE.split(chunk) if is_long else [chunk]
            ):
                encoding = self._unsplit if index % 2 else self._encoding
                id_arrays.append(encoding.encode_to_numpy(part, disallowed_special=()))
        return np.concatenate(id_arrays).view(np.int32)

    def encode_many(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Encode a batch of UTF-8 texts like `encode`, tokenizing each distinct word only once."""
        splits = [
            match.start() if (match := _WORD_START.search(t)) else len(t) for t in texts
        ]
        body = np.frombuffer(
            b"".join(text[pos:] for text, pos in zip(texts, splits)), np.uint8
        )
        spaces = np.flatnonzero(body[:-1] == ord(" "))
        offsets = np.append(spaces[_STARTS_WORD[body[1:][spaces]]], len(body))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(body)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        words = words.dictionary_encode()
        word_token_ids = self._encode_words(words.dictionary)

        ends = np.searchsorted(
            offsets, np.cumsum([len(t) - pos for t, pos in zip(texts, splits)])
        )
        for text, pos, start, end in zip(texts, splits, [0, *ends], ends):
            body_ids = word_token_ids.take(words.indices[start:end]).values.to_numpy()
            yield np.concatenate([self.encode(text[:pos].decode()), body_ids])

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to raw bytes, which may contain incomplete UTF-8 characters."""
        return self._encoding.decode_bytes(ids)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Encode all words in one call, then split the ids per word using token byte lengths."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        ids = self.encode(words.buffers()[2][: offsets[-1]].to_pybytes().decode())
        token_offsets = np.searchsorted(
            np.cumsum(self._token_sizes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _CHUNK_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._build(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._build("(?s).+")

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        ranks = self._ranks.value
        sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        sizes[list(ranks.values())] = list(map(len, ranks))
        return sizes

    def _build(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks.value
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `token_ids` column. With `decode`, also add the round-tripped bytes as `decoded`.

    Long texts are encoded in chunks aligned with the split pattern's boundaries. Null and empty
    texts have no tokens. Rows are encoded independently, so null ids, duplicate ids and duplicate
    rows have no effect. Empty tables and extra columns follow the package conventions.
    """

    def encode_row(text: str) -> tuple[np.ndarray, bytes | None]:
        ids = codec.encode(text)
        return ids, codec.decode(ids.tolist()) if decode else None

    corpus = Corpus.of(docs, id_col, text_col)
    tokens = apply_per_row(
        encode_row, "token_ids array<int>, decoded binary", F.make_valid_utf8("text")
    )
    output_cols = ["token_ids", "decoded"] if decode else ["token_ids"]
    return corpus.restore(
        with_columns_evaluated_once(corpus.rows, tokens=tokens),
        {c: F.col("tokens")[c] for c in output_cols},
    )


def decode_tokens(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode an array of token ids to raw bytes and add them as `decoded`.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_row(ids: list[int] | None) -> bytes | None:
        try:
            return None if ids is None or None in ids else codec.decode(ids)
        except (KeyError, OverflowError):
            return None

    return df.withColumn(
        "decoded", apply_per_row(decode_row, "binary", column(ids_col))
    )
