"""Vectorized byte-level BPE encoding that produces the same token IDs as the `tokenizers` package.

Tokenization dominates packing time, and encoding whole batches is about ten times faster than one call per text.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strandloom.llm.merges import MergeTable
from strandloom.llm.ragged import TOKEN_ID_DTYPE, Ragged, encode_chunks

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Words are runs of one character class. The examples cover letters, digits and symbols; anything else is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else the next one from U+0100."""
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    ]


def _classify_code_point(point: int) -> int:
    """Classify a code point using the `tokenizers` pre-tokenizer, so that both follow the same Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            i
            for i, example in enumerate(_CLASS_EXAMPLES)
            if len(split(example + chr(point))) == 1
        ),
        _WHITESPACE_CLASS,
    )


class BytePairModel:
    """A byte-level BPE tokenizer without normalization. The tokenizer file is read on the driver."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        ) != ("BPE", "ByteLevel", True) or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = MergeTable(
            (vocab[a], vocab[b], vocab[a + b], rank)
            for rank, (a, b) in enumerate(pairs)
        )
        self.byte_ids = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each UTF-8 byte."""
        classes = np.frombuffer(bytearray(data).translate(self.ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = pa.array(
            np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
        ).dictionary_encode()
        char_classes = np.array(
            list(map(_classify_code_point, code_points.dictionary.to_pylist())),
            np.uint8,
        )[code_points.indices.to_numpy()]
        classes[non_ascii] = char_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
        return classes

    def _word_starts(self, texts: Ragged) -> np.ndarray:
        data = np.pad(texts.values, (0, 3))
        classes = self._classes(texts.values)
        is_text_start = np.zeros(len(data), bool)
        is_text_start[texts.offsets] = True
        is_word_start = is_text_start.copy()
        is_word_start[1 : len(classes)] |= classes[1:] != classes[:-1]

        # The last whitespace character before a word is split off, but a plain space becomes that word's prefix.
        last_whitespace = np.flatnonzero(
            (classes == _WHITESPACE_CLASS) & (is_word_start > is_text_start)[1:-2]
        )
        is_word_start[last_whitespace + 1] = data[last_whitespace] != 0x20
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_word_start[last_whitespace] = True

        apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == byte) & ~is_text_start[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:-3]

    def _encode_words(self, words: pa.Array) -> Ragged:
        words = Ragged.of(words)
        merged = self.merges.merge(Ragged(self.byte_ids[words.values], words.offsets))
        return Ragged(merged.values.astype(TOKEN_ID_DTYPE), merged.offsets)

    @cached_property
    def _package(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts without adding special tokens. The rare texts that contain one fall back to `tokenizers`."""
        text_bytes = Ragged.of(texts)
        token_ids = encode_chunks(
            text_bytes, self._word_starts(text_bytes), self._encode_words
        )
        all_bytes = text_bytes.values.tobytes()
        for token in self.added_tokens:
            if token.encode() in all_bytes:
                has_token = pc.match_substring(texts, token).fill_null(False)
                fallback_texts = texts.filter(has_token).to_pylist()
                reencoded = (
                    self._package.encode(text, add_special_tokens=False)
                    for text in fallback_texts
                )
                reencoded = pa.array(
                    (
                        np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                        for encoding in reencoded
                    ),
                    pa.binary(),
                )
                token_ids = Ragged.of(
                    pc.replace_with_mask(token_ids.binary(), has_token, reencoded),
                    TOKEN_ID_DTYPE,
                )
        return token_ids
