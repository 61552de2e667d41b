"""Byte-level BPE vocabularies in the file format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.batches import get_string_buffers, get_list_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

_WORDS_PER_CALL = 256

# ASCII punctuation, but for the characters that special tokens are written with.
_PUNCTUATION = '!"#$%&()*+,.:;=?@{}~-'
_MAY_START_WORD = np.array([chr(byte) in f" \n{_PUNCTUATION}" for byte in range(256)])
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_IS_VISIBLE = np.array(["!" <= chr(byte) <= "~" for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer whose ids for a text are those of its words, each encoded alone.

    It is carried as the content of its file, which only the submitting machine needs to have.
    """

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a tokenizer file, by default from ``$TOKENIZER_DIR``. Truncation and padding are unset."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec = json.loads(file.read_text(encoding="utf-8"))
        if not _supports_per_word_encoding(spec):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        return cls(json.dumps({**spec, "truncation": None, "padding": None}))

    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        spec = json.loads(self.definition)
        # Printable bytes are written as themselves, and the others as the characters from 256 on.
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        hidden = [byte for byte in range(256) if byte not in printable]
        to_byte = {256 + rank: byte for rank, byte in enumerate(hidden)}
        pieces = {
            number: piece.translate(to_byte).encode("latin-1", "replace")
            for piece, number in spec["model"]["vocab"].items()
        }
        return pieces | {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }


class WordEncoder:
    """Encodes inside a task, and remembers the ids of up to ``max_words`` words."""

    def __init__(self, definition: str, max_words: int = 1 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        # Callers send distinct words, so the library's cache saves nothing, and its memory is never freed.
        self._tokenizer.model._resize_cache(0)
        pieces = Vocabulary(definition).pieces()
        self._piece_bytes = np.array(
            [len(pieces.get(number, b"")) for number in range(max(pieces) + 1)]
        )
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. Words go in as one sequence, whose ids are parted again by their bytes."""
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            sequence = [words.slice(start, _WORDS_PER_CALL).to_pylist()]
            (encoding,) = self._tokenizer.encode_batch_fast(
                sequence, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
        flat = np.array(ids, np.int32)
        bounds = np.searchsorted(
            np.cumsum(self._piece_bytes[flat]),
            get_string_buffers(words)[1],
            side="right",
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. Only words that were not seen before reach the tokenizer."""
        split = split_batch(texts)
        known = len(self._words)
        coded = pa.concat_arrays([self._words, split.values]).dictionary_encode()
        table = pa.concat_arrays(
            [self._ids, self.encode_words(coded.dictionary[known:])]
        )
        ids = table.take(coded.indices[known:])
        self._words, self._ids = (
            coded.dictionary[: self._max_words],
            table[: self._max_words],
        )
        text_starts = get_list_offsets(ids)[get_list_offsets(split)[1:-1]]
        return np.split(ids.flatten().to_numpy(), text_starts)


def split_words(text: Column | str) -> Column:
    """The words of a text, which add up to the whole text. No token ever spans two of them.

    A word ends at a space or newline after a visible character of one or two bytes, and at
    punctuation after an ASCII letter.
    """
    return F.split(
        text,
        rf"(?=[ \n{_PUNCTUATION}])(?:(?<=[A-Za-z])|(?=[ \n])(?<=[!-~\xC0-\u07FF]))",
    )


def split_batch(texts: pa.Array) -> pa.LargeListArray:
    """The same words as ``split_words`` gives, inside a task and without copying the texts."""
    data, text_bounds = get_string_buffers(texts)
    at = np.flatnonzero(_MAY_START_WORD[data])
    before = data.take(at - 1, mode="clip")
    two_before = data.take(at - 2, mode="clip")
    follows_visible = _IS_VISIBLE[before] | (two_before >= 0xC3)
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = _IS_LETTER[before] | (follows_visible & ~_IS_VISIBLE[data[at]])
    cut[text_bounds] = True
    bounds = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(bounds, text_bounds), words)


def _supports_per_word_encoding(spec: dict) -> bool:
    splitter = spec.get("pre_tokenizer") or {}
    crosses_words = (
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
        for token in spec["added_tokens"]
    )
    return (
        spec["model"].get("type") == "BPE"
        and not any(
            map(
                spec["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and spec["model"]["vocab"].keys()
        >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not spec.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(crosses_words)
    )
