"""Apply pretrained tokenizers once per distinct pre-token instead of once per occurrence.

A *pre-token* is a word with its leading whitespace, or the punctuation that follows a word. Common tokenizers never
merge across pre-token boundaries, so a text's token ids are its pre-tokens' ids concatenated. ``Encoder`` verifies this
for its vocabulary, and falls back to coarser splits or none. In every case the ids match the library's exactly.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carstrata.llm.buffers import Texts, as_bytes
from carstrata.storage.location import Location

# Sentinel byte (invalid in UTF-8) that marks a text's first pre-token, since some tokenizers prepend a space to it.
_TEXT_START = b"\xff"
# Characters a tokenizer may merge with the following whitespace: Unicode spaces and SentencePiece's space symbol.
_SPACE_LIKE = [
    space.encode()
    for space in [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
]
_PROBE_TEXT = (
    " It's  a\ttest,\n\n of 12 345 wörds.\r\n    Ünïcode 字 \n x"
    + "s the".join(string.punctuation)
    + "\n"
)
_CALL_SIZE = 8192


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    It is serialized with the tasks, so executors don't need access to the file.
    """

    suffix: str
    content: bytes

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a tokenizer file from a local path or any URL that Spark can read."""
        suffix = Path(path).suffix
        if suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(
            suffix,
            (
                Location(spark, path).read_bytes()
                if ":/" in path
                else Path(path).read_bytes()
            ),
        )


def get_tokenizer_path(file_name: str) -> str:
    """Return the path to a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


class Encoder:
    """A tokenizer loaded from a vocabulary. It adds no BOS, EOS or other special tokens and never truncates or pads."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.suffix == ".model":
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self.n_ids = processor.vocab_size()
            pieces = [
                processor.id_to_piece(i).replace("▁", " ") for i in range(self.n_ids)
            ]
        else:
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [
                e.ids
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self.n_ids = max(tokenizer.get_vocab().values()) + 1
            pieces = tokenizer.decode_batch(
                [[i] for i in range(self.n_ids)], skip_special_tokens=False
            )
            pieces += [
                f"{token.content} "
                for token in tokenizer.get_added_tokens_decoder().values()
                if token.rstrip
            ]
        self._marks, self._lead = self._safe_cuts(pieces)

    def split(self, texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens and the per-text offsets into them. Every text has at least one pre-token."""
        pre_tokens, offsets = _pre_tokenize(texts, self._marks)
        return pre_tokens.dictionary_encode(), offsets

    def encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Return the token ids of each pre-token."""
        return self._encode_after(self._lead, pre_tokens)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of pieces in each pre-token."""
        return np.fromiter(
            map(len, self.encode(as_bytes(pre_tokens))), np.int64, len(pre_tokens)
        )

    def _encode_after(
        self, prefix: str, pre_tokens: Sequence[bytes]
    ) -> Iterator[list[int]]:
        """Encode pre-tokens, temporarily adding ``prefix`` to mid-text ones so they aren't treated as a text start."""
        n_prefix_ids = len(self._encode([prefix])[0])
        prefix_bytes = prefix.encode()
        for start in range(0, len(pre_tokens), _CALL_SIZE):
            batch = pre_tokens[start : start + _CALL_SIZE]
            texts = [
                (t[1:] if t[:1] == _TEXT_START else prefix_bytes + t).decode(
                    errors="replace"
                )
                for t in batch
            ]
            for pre_token, ids in zip(batch, self._encode(texts), strict=True):
                yield (
                    ids[n_prefix_ids:]
                    if n_prefix_ids and pre_token[:1] != _TEXT_START
                    else ids
                )

    def _safe_cuts(self, pieces: Sequence[str]) -> tuple[bytes | None, str]:
        """Return delimiters and a prefix for the finest split that no piece spans and that keeps the probe's ids."""
        all_pieces = "\0".join(pieces)
        if not regex.search(r"[^\s\0][ \n]", all_pieces):
            merged_chars = set(regex.findall(r"(?<=[A-Za-z])[^A-Za-z]", all_pieces))
            safe_punctuation = "".join(
                char for char in string.punctuation if char not in merged_chars
            ).encode()
            for delimiters, prefix in product((safe_punctuation, b""), ("", "a")):
                pre_tokens, _ = _pre_tokenize(
                    Texts.of(pa.array([_PROBE_TEXT])), delimiters
                )
                if (
                    list(chain(*self._encode_after(prefix, as_bytes(pre_tokens))))
                    == self._encode([_PROBE_TEXT])[0]
                ):
                    return delimiters, prefix
        return None, ""


@lru_cache(maxsize=2)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the encoder for a vocabulary, cached per Python worker."""
    # Spark already runs one worker per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _pre_tokenize(
    texts: Texts, delimiters: bytes | None
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline that ends a word, and between an ASCII letter and any of the ``delimiters``.

    If ``delimiters`` is None, the texts are not split.
    """
    sentinel, separator = (
        pa.scalar(value, pa.large_binary()) for value in (_TEXT_START, b"")
    )
    prefixed = Texts.of(
        pc.binary_join_element_wise(sentinel, texts.to_arrow(), separator)
    )
    data = prefixed.data
    is_boundary = np.zeros(len(data) + 1, bool)
    if delimiters is not None:
        prev, curr = data[:-1], data[1:]
        is_boundary[1:-1] = (
            ((curr == ord(" ")) | (curr == ord("\n")))
            & (prev > ord(" "))
            & (prev != _TEXT_START[0])
        )
        after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        for n_bytes in (2, 3):
            suffix = sum(
                data.take(after_non_ascii - 1 - i, mode="clip").astype(np.int32)
                << 8 * i
                for i in range(n_bytes)
            )
            spaces = [
                int.from_bytes(space) for space in _SPACE_LIKE if len(space) == n_bytes
            ]
            is_boundary[after_non_ascii[np.isin(suffix, spaces)]] = False
        is_letter = (data | 0x20) - ord("a") < len(string.ascii_lowercase)
        after_letters = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (curr > ord(" "))) + 1
        )
        is_boundary[after_letters[np.isin(data[after_letters], list(delimiters))]] = (
            True
        )
    is_boundary[prefixed.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(data, boundaries).to_arrow(), np.searchsorted(
        boundaries, prefixed.offsets
    )
