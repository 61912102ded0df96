"""Encode and decode batches of texts with a SentencePiece BPE model (Kudo and Richardson 2018).

The `sentencepiece` package is only used to load the model file on the driver. Executors need neither the package nor
the file.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom.functions.vectorized import prefix_sums, concat_ranges
from strandloom.llm.merges import MergeTable
from strandloom.llm.ragged import (
    TOKEN_ID_DTYPE,
    Ragged,
    broadcast_model,
    apply_arrow_kernel,
    encode_chunks,
)

# The character that represents a space in pieces.
SPACE_MARK = "\u2581"

# Bytes of text per batch. The distinct words of a batch are encoded together.
BATCH_BYTES = 4 << 20

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


class SentencePieceModel:
    """A BPE model with byte fallback that prepends a space to each text and applies no other normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = model.id_to_piece(list(range(len(model))))
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        vocab = {
            piece: id_
            for id_, piece in enumerate(pieces)
            if not any(check(id_) for check in reserved_checks)
        }
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        probe = " A  \ufb01\n "
        if (
            not all(map(model.is_byte, self.byte_ids.tolist()))
            or model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or any(
                SPACE_MARK in piece.lstrip(SPACE_MARK) or model.is_unused(id_)
                for piece, id_ in vocab.items()
            )
            or not set("".join(vocab)) <= vocab.keys()
        ):
            raise ValueError(
                f"{path} needs byte fallback, no normalisation, and only pieces that lie within a word"
            )

        self.size = len(pieces)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        _, ranks = np.unique(
            [-model.get_score(id_) for id_ in range(self.size)], return_inverse=True
        )
        self.merges = MergeTable(
            (vocab[piece[:split]], vocab[piece[split:]], id_, ranks[id_])
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        code_point_to_id = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        } | {0x20: vocab[SPACE_MARK]}
        self.character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        # Text can be split between two characters if the byte pair at their boundary never occurs inside a piece.
        self.cuts_between = np.ones((256, 256), bool)
        self.cuts_between[:, 0x80:0xC0] = False
        piece_bytes = Ragged.of(
            pa.array([piece.replace(SPACE_MARK, " ") for piece in vocab])
        )
        pair_starts = concat_ranges(piece_bytes.offsets[:-1], piece_bytes.lengths - 1)
        self.cuts_between[
            piece_bytes.values[pair_starts], piece_bytes.values[pair_starts + 1]
        ] = False

        surfaces = [
            piece.replace(SPACE_MARK, " ").encode() if piece in vocab else b""
            for piece in pieces
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        # The second half holds each piece's surface form at the start of a text, with the prepended space stripped.
        initial_surfaces = [
            text[piece.startswith(SPACE_MARK) :]
            for piece, text in zip(pieces, surfaces, strict=True)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self.is_silent = np.array([not text for text in surfaces])

        sample = "".join(list(vocab)[:: max(len(vocab) // 500, 1)])
        if self.encode(
            pa.array([sample]), False, False
        ).values.tolist() != model.encode(sample):
            raise ValueError(f"{path} is not a plain BPE model")

    def _encode_words(self, words: pa.Array) -> Ragged:
        code_points = _to_code_points(Ragged.of(words).values.tobytes().decode())
        symbols = self.character_ids.take(code_points, mode="clip")
        # Out-of-vocabulary characters get a placeholder that matches no merge rule, then fall back to byte tokens.
        symbols = np.where(symbols < 0, self.size + code_points, symbols)
        merged = self.merges.merge(
            Ragged(
                symbols, prefix_sums(pc.utf8_length(words.view(pa.string())).to_numpy())
            )
        )
        oov_indices = np.flatnonzero(merged.values >= self.size)
        code_points = merged.values[oov_indices] - self.size
        widths = np.ones(len(merged.values), np.int64)
        widths[oov_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(merged.values, widths)
        offsets = prefix_sums(widths)
        fallback_bytes = (
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[concat_ranges(offsets[oov_indices], widths[oov_indices])] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return Ragged(ids.astype(TOKEN_ID_DTYPE), offsets[merged.offsets])

    def encode(
        self, texts: pa.Array, add_begin: bool = True, add_end: bool = True
    ) -> Ragged:
        """Encode each text as token ids."""
        if SPACE_MARK.encode() in Ragged.of(texts).values.tobytes():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        texts = Ragged.of(texts)
        data = np.insert(texts.values, texts.offsets[:-1][texts.lengths > 0], 0x20)
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = self.cuts_between.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        prefixed_texts = Ragged(data, texts.offsets + prefix_sums(texts.lengths > 0))
        ids, offsets = encode_chunks(prefixed_texts, is_word_start, self._encode_words)
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return Ragged(ids, offsets)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to text. Each invalid UTF-8 byte is replaced with U+FFFD."""
        if ids.values.max(initial=0) >= self.size:
            raise ValueError(f"the model has no id {ids.values.max()}")
        nonempty_indices = np.append(
            np.flatnonzero(~self.is_silent[ids.values]), len(ids.values)
        )
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, ids.offsets[:-1])
        ]
        surface_ids = ids.values.copy()
        surface_ids[first_indices[first_indices < ids.offsets[1:]]] += self.size
        pieces = Ragged.of(self.surfaces.take(surface_ids))
        texts = Ragged(pieces.values, pieces.offsets[ids.offsets]).binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_UNDECODED_BYTE.sub("\ufffd", text) for text in escaped])


def encode_pieces(
    documents: DataFrame,
    model: SentencePieceModel,
    add_begin: bool = True,
    add_end: bool = True,
) -> DataFrame:
    """Add `token_ids`: the exact SentencePiece encoding of `text`, packed as little-endian 32-bit integers.

    A null or empty text yields only the BOS and EOS ids. Special-token strings such as `<s>` are encoded as ordinary
    text. No shuffle is needed.
    """
    model_broadcast = broadcast_model(documents, model)

    def encode(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.encode(texts, add_begin, add_end).binary()

    return documents.withColumn(
        "token_ids",
        apply_arrow_kernel(encode, "binary", "text", slice_bytes=BATCH_BYTES),
    )


def decode_pieces(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add `decoded_text`, decoded from `token_ids`. Null ids yield empty text; an out-of-vocabulary id is an error.

    Encoded text round-trips exactly, except that U+2581 in the original is decoded as a space.
    """
    model_broadcast = broadcast_model(encoded_df, model)

    def decode(ids: pa.Array) -> pa.Array:
        return model_broadcast.value.decode(Ragged.of(ids, TOKEN_ID_DTYPE))

    return encoded_df.withColumn(
        "decoded_text", apply_arrow_kernel(decode, "string", "token_ids")
    )
