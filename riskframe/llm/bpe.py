"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank file.

SentencePiece merges characters in descending score order. Mapping each byte to a unique character,
scoring each token by its negative rank and disabling normalisation makes this equivalent to
byte-level BPE. No training or shuffle is required.
"""

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from riskframe.errors import InputError
from riskframe.functions.columns import column
from riskframe.llm.texts import (
    as_bytes,
    iter_text_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used to build the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b, a range with no special meaning in SentencePiece.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}
_PRE_TOKEN_CACHE_SIZE = 250_000
_MAX_CACHED_LENGTH = 64

# Field numbers and enum values from SentencePiece's ModelProto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _UNKNOWN = 1, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model and its split pattern. Piece IDs equal token ranks."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_tokens(
        cls, tokens: list[bytes], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer from unique tokens in rank order, which must include all 256 bytes."""
        vocab = set(tokens) - {b""}
        if len(vocab) < len(tokens) or sum(len(token) == 1 for token in vocab) < 256:
            raise InputError(
                "A vocabulary needs distinct, non-empty tokens and all 256 bytes."
            )
        return cls(_serialise_model(tokens), pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file of base64 token and rank pairs (default: ``RANK_FILE`` in TOKENIZER_DIR)."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise InputError(f"The ranks in {path} must count up from 0 without gaps.")
        tokens = [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
        # Some files end in an empty token that only pads the vocabulary.
        return cls.from_tokens(tokens[:-1] if tokens[-1:] == [b""] else tokens, pattern)


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    input_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Encode ``input_col`` to token IDs without truncation, adding or replacing ``output_col``.

    Null or empty text produces no tokens. Special token strings and invalid UTF-8 bytes are
    encoded as ordinary text. All input rows are preserved, including duplicates.
    """
    model = tokenizer.model
    pattern = tokenizer.pattern

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenize = regex.compile(pattern).findall
        cache = _PreTokenCache(model)
        for texts in iter_text_chunks(batches):
            packed_rows = [
                b"".join(
                    map(
                        cache.__getitem__,
                        pre_tokenize(raw.decode(errors="surrogateescape")),
                    )
                )
                for raw in as_bytes(texts)
            ]
            flat_ids = np.frombuffer(b"".join(packed_rows), "<i4")
            offsets = lengths_to_offsets(
                [len(row) // flat_ids.itemsize for row in packed_rows]
            )
            yield pa.ListArray.from_arrays(offsets, flat_ids)

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not rerun it for each expression using the IDs.
    return df.withColumn(
        output_col, encode_texts.asNondeterministic()(column(input_col))
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    input_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token IDs in ``input_col`` to bytes, adding or replacing ``output_col``.

    The result is null if the array is null, or contains a null or an out-of-vocabulary ID.
    """
    model = tokenizer.model

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        vocab = pa.array(
            [piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for piece in pieces]
        )
        for id_lists in batches:
            flat_ids = id_lists.values
            in_vocab = pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab))
            )
            tokens = vocab.take(pc.if_else(in_vocab, flat_ids, None))
            token_lists = pa.ListArray.from_arrays(
                id_lists.offsets, tokens, mask=id_lists.is_null()
            )
            yield pc.binary_join(token_lists, b"")

    return df.withColumn(output_col, decode_ids(column(input_col)))


class _PreTokenCache(dict):
    """Bounded cache mapping each pre-token to its token IDs, packed as 32-bit integers."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode(errors="surrogateescape"))
        # Encode an in-vocabulary pre-token as one token, even if no merge sequence produces it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed_ids = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _serialise_model(tokens: list[bytes]) -> bytes:
    def serialise_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = {
            _PIECE_TEXT: text.encode(),
            _PIECE_SCORE: score,
            _PIECE_TYPE: piece_type,
        }
        return _encode_protobuf_message({_PIECES: _encode_protobuf_message(fields)})

    pieces = [
        serialise_piece(_token_to_piece(token), -float(rank), _NORMAL)
        for rank, token in enumerate(tokens)
    ]
    normalizer_spec = {
        _NAME: b"identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_WHITESPACES: False,
        _ESCAPE_WHITESPACES: False,
    }
    specs = {
        _TRAINER_SPEC: _encode_protobuf_message({_MODEL_TYPE: _BPE}),
        _NORMALIZER_SPEC: _encode_protobuf_message(normalizer_spec),
    }
    # Append the required <unk> piece last so it does not shift any IDs. No input can produce it.
    return b"".join(
        [
            *pieces,
            serialise_piece("<unk>", 0.0, _UNKNOWN),
            _encode_protobuf_message(specs),
        ]
    )


def _encode_protobuf_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
