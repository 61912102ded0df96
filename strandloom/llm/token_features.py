"""Tokenize a batch of texts and extract tagger features: token shape, context words and document-level statistics."""

import string
from collections.abc import Iterator

import numpy as np

from strandloom.functions.vectorized import prefix_sums, concat_ranges
from strandloom.llm.crf import BEGIN, INSIDE, OUTSIDE
from strandloom.llm.ragged import Ragged, hash_spans

# Maximum feature lookback, in tokens. Also the number of padding tokens between consecutive texts.
CONTEXT_RADIUS = 4

# Each token has one feature per template, and each template has `TEMPLATE_SIZE` possible features.
N_TEMPLATES = 18
TEMPLATE_SIZE = 1 << 16

# Character class bit flags for word bytes. Every other visible byte is a single-character token.
_BYTE_CLASSES = np.zeros(256, np.uint8)
_DIGIT, _LOWER_HEX, _LOWER, _UPPER_HEX, _UPPER, _FOREIGN = (
    1 << bit for bit in range(6)
)
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = [_LOWER_HEX] * 6 + [_LOWER] * 20
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = [_UPPER_HEX] * 6 + [_UPPER] * 20
_BYTE_CLASSES[128:] = _FOREIGN

# Random strings switch between digits, uppercase and other letters far more often than natural words do.
_CASE_CLASSES = (
    (_BYTE_CLASSES == _DIGIT) + 2 * (_BYTE_CLASSES & (_UPPER | _UPPER_HEX) > 0)
).astype(np.uint8)

_LENGTH_CLASSES = np.searchsorted(
    [2, 3, 4, 6, 8, 12, 16, 20, 28, 40], np.arange(41), "right"
).astype(np.uint16)
_RATIO_BOUNDS = [0.01, 0.05, 0.2]
_FIRST_PUNCTUATION_SHAPE = 3 << 10


def _encode_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, n_transitions: np.ndarray
) -> np.ndarray:
    """Pack each span's byte classes, length and case transition count into a code below `_FIRST_PUNCTUATION_SHAPE`."""
    transition_bins = (
        (n_transitions > 1).astype(np.uint16)
        + (n_transitions > 3)
        + (n_transitions > 8)
    )
    return (
        _LENGTH_CLASSES.take(lengths, mode="clip") << 8
        | transition_bins << 6
        | class_masks
    )


class Tokens:
    """Alphanumeric runs and single punctuation characters from a batch of texts.

    `places` holds each token's index in one concatenated sequence that has padding around each text.
    """

    def __init__(self, texts: Ragged):
        self.texts = texts
        self.kinds = _BYTE_CLASSES.take(texts.values)
        is_visible = np.concatenate([[False], texts.values > 0x20, [False]])
        self.continues = np.zeros(len(texts.values) + 1, bool)
        self.continues[1:-1] = (self.kinds[:-1] > 0) & (self.kinds[1:] > 0)
        self.continues[texts.offsets] = False
        self.starts = np.flatnonzero(is_visible[1:] > self.continues)
        self.ends = np.flatnonzero(is_visible[:-1] > self.continues)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.owners = Ragged(self.starts, self.offsets).owners()
        self.places = np.arange(len(self.starts)) + CONTEXT_RADIUS * (self.owners + 1)
        self.line_length = len(self.starts) + CONTEXT_RADIUS * len(self.offsets)

    def on_line(self, values: np.ndarray) -> np.ndarray:
        """Scatter per-token values into the padded sequence, with zeros at padding positions."""
        padded = np.zeros(self.line_length, values.dtype)
        padded[self.places] = values
        return padded

    def _file_class(self, token_mask: np.ndarray) -> np.ndarray:
        """Return, for each token, the fraction of its text's tokens selected by `token_mask`, binned from 0 to 3."""
        ratios = np.diff(prefix_sums(token_mask)[self.offsets]) / np.maximum(
            np.diff(self.offsets), 1
        )
        return np.searchsorted(_RATIO_BOUNDS, ratios).astype(np.uint16)[self.owners]

    def _codes(self) -> Iterator[np.ndarray]:
        data = self.texts.values
        starts = self.starts
        lengths = self.ends - self.starts
        case_classes = _CASE_CLASSES.take(data)
        first_bytes = data[starts].astype(np.uint16)
        transitions = np.flatnonzero(
            (case_classes[1:] != case_classes[:-1]) & self.continues[1:-1]
        )
        n_transitions = np.bincount(
            np.searchsorted(starts, transitions, "right") - 1, minlength=len(starts)
        )
        class_masks = np.bitwise_or.reduceat(self.kinds, starts)
        is_word = class_masks > 0
        has_digit = class_masks & _DIGIT > 0
        shapes = np.where(
            is_word,
            _encode_shapes(class_masks, lengths, n_transitions),
            _FIRST_PUNCTUATION_SHAPE + first_bytes,
        )
        # Words containing digits rarely repeat, so use their shape instead of their hash.
        lowercased = data | (case_classes & 2) << 4
        words = np.where(
            has_digit,
            shapes,
            hash_spans(lowercased, starts, self.ends).astype(np.uint16),
        )

        # A chunk is a whitespace-delimited run of tokens, such as a whole URL.
        is_chunk_start = (starts != np.roll(self.ends, 1)) | (
            np.diff(self.places, prepend=0) > 1
        )
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_ids = np.cumsum(is_chunk_start) - 1
        chunk_totals = (
            np.add.reduceat(values, chunk_starts) for values in (lengths, n_transitions)
        )
        chunk_shapes = _encode_shapes(
            np.bitwise_or.reduceat(class_masks, chunk_starts), *chunk_totals
        )
        # An assignment's key is the last word before its value, ignoring any punctuation in between.
        padded_words = self.on_line(words)
        padded_shapes = self.on_line(shapes)
        word_positions = self.places * is_word
        prev_word_pos = np.roll(np.maximum.accumulate(word_positions), 1)
        keys = (
            padded_words[prev_word_pos]
            * (np.abs(self.places - prev_word_pos) <= CONTEXT_RADIUS)
            * (prev_word_pos < self.places)
        )
        prev_punctuation = np.roll(self.on_line(first_bytes * ~is_word), 1)[self.places]
        prefix_hashes = sum(
            data.take(starts + n, mode="clip") * np.uint16(37**n) for n in range(3)
        ) * (lengths > 12)

        token_codes = [
            shapes << 2 | is_chunk_start * np.uint16(2) | np.roll(is_chunk_start, -1),
            chunk_shapes[chunk_ids] << 1 | is_word,
            words[chunk_starts][chunk_ids] * ~is_chunk_start,
            prefix_hashes,
            keys + prev_punctuation * np.uint16(257),
            self._file_class(np.isin(first_bytes, list(b"=:"))) << 6 | class_masks,
            self._file_class(has_digit) << 6 | class_masks,
        ]
        yield from map(self.on_line, token_codes)
        yield from (
            np.roll(padded_words, shift) for shift in range(-2, CONTEXT_RADIUS + 1)
        )
        yield from (np.roll(padded_shapes, shift) for shift in (-2, -1, 1))
        yield np.zeros(self.line_length, np.uint16)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per template, holding the feature ID at every position in the padded sequence."""
        for template, codes in zip(range(N_TEMPLATES), self._codes(), strict=True):
            yield codes + np.intp(template * TEMPLATE_SIZE)

    def tags(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return BIO tags for the padded sequence, marking the tokens that overlap the given byte spans."""
        start_tokens = np.searchsorted(self.ends, starts, "right")
        end_tokens = np.searchsorted(self.starts, ends)
        start_tokens, end_tokens = (
            start_tokens[start_tokens < end_tokens],
            end_tokens[start_tokens < end_tokens],
        )
        tags = np.full(len(self.starts), OUTSIDE, np.uint8)
        tags[start_tokens] = BEGIN
        tags[concat_ranges(start_tokens + 1, end_tokens - start_tokens - 1)] = INSIDE
        return self.on_line(tags)

    def spans(self, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Decode the padded sequence's BIO tags into (text index, start, end) spans, with offsets in code points."""
        in_span = tags != OUTSIDE
        continues_span = (tags == INSIDE) & np.roll(in_span, 1)
        first_tokens = np.searchsorted(
            self.places, np.flatnonzero(in_span & ~continues_span)
        )
        last_tokens = np.searchsorted(
            self.places, np.flatnonzero(in_span & ~np.roll(continues_span, -1))
        )
        continuation_bytes = np.flatnonzero(self.texts.values & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self.texts.offsets[self.owners[first_tokens]],
                self.starts[first_tokens],
                self.ends[last_tokens],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return zip(
            self.owners[first_tokens].tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
            strict=True,
        )
