"""Column functions for BPE encoding and decoding that match the tokenizers library's output.

Text is normalized and pre-tokenized as configured in the tokenizer file, then encoded by the
backtracking encoder. Decoding looks up each token's bytes in an offset table.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from vaultmart.llm.backtracking import BacktrackingEncoder
from vaultmart.llm.columns import to_utf8_bytes
from vaultmart.llm.part_memo import CachedPartEncoder, items, with_word_cache
from vaultmart.llm.runtime import prepare_workers
from vaultmart.llm.tokenizing import (
    ID_BYTES,
    load_tokenizer,
    packed,
    read_tokenizer_json,
)

# The two caches together use about 40 MB per Python worker.
WORD_CACHE_SIZE = 400_000
PIECE_CACHE_SIZE = 400_000

_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}
# Prefix that distinguishes special tokens from regular pieces, which never contain a space.
_SPECIAL_TOKEN_MARKER = " "


class BytePairCodec:
    """Encodes and decodes columns with byte-level BPE, with or without an end-of-word suffix.

    Each row is processed whole and independently, without a shuffle, so duplicate rows, extra
    columns and empty tables need no special handling. Null is treated as an empty string and yields
    no ids. Special tokens found in the text are encoded as such, but none are added automatically.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        prepare_workers(spark)
        self._definition = spark.sparkContext.broadcast(
            read_tokenizer_json(tokenizer_path)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        definition = self._definition

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _get_tokenizer_tables(definition.value).encode(texts)

        return encode(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null or unknown ids. A null array yields an empty string."""
        definition = self._definition

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return _get_tokenizer_tables(definition.value).decode(id_lists)

        return decode(coalesce(ids, array()).cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode text, returning a struct of ``token_ids`` and ``decoded``."""
        definition = self._definition

        @arrow_udf("struct<token_ids: array<int>, decoded: string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            tables = _get_tokenizer_tables(definition.value)
            ids = tables.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, tables.decode(ids)], ["token_ids", "decoded"]
            )

        return round_trip(to_utf8_bytes(text))


class _TokenizerTables:
    """Lookup tables for a tokenizer, built once per Python worker."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model.get("type", "BPE") != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain byte-level BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")

        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        suffix = model["end_of_word_suffix"] or ""
        self._encoder = BacktrackingEncoder(model["vocab"], merges, suffix)
        # The library only normalizes and pre-tokenizes, so skip loading the vocabulary.
        tokenizer = load_tokenizer(
            json.dumps(config | {"model": _EMPTY_BPE_MODEL, "added_tokens": []})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_at_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._piece_by_piece = CachedPartEncoder(self._encode_pieces, PIECE_CACHE_SIZE)
        self._encode_texts = with_word_cache(self._encode_stretches, WORD_CACHE_SIZE)

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        # Without a decoder, the library joins the token strings with spaces.
        self._separator = b"" if decoder else b" "
        self._spellings = _build_offset_table(
            list(map(_token_to_bytes if decoder else str.encode, tokens))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._encode_texts(texts).to_pylist()
        ids = np.frombuffer(b"".join(encoded), "<i4")
        return pa.ListArray.from_arrays(_offsets(encoded) // ID_BYTES, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        offsets = (offsets - np.searchsorted(unknown, offsets)).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(np.delete(ids, unknown))
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_stretches(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        pieces = map(self._pieces_of, items(segments))
        return self._piece_by_piece(pa.array(pieces, pa.list_(pa.binary())))

    def _pieces_of(self, text: bytes) -> list[str]:
        pieces = []
        for part in self._split_at_special(text.decode(errors="replace")):
            if part in self._special:
                pieces.append(_SPECIAL_TOKEN_MARKER + part)
            elif part:
                pieces += [piece for piece, _ in self._cut(self._normalise(part))]
        return pieces

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        def encode_piece(piece: str) -> list[int]:
            if piece.startswith(_SPECIAL_TOKEN_MARKER):
                return [self._special[piece.removeprefix(_SPECIAL_TOKEN_MARKER)]]
            return self._encoder.encode(piece)

        return pa.array(
            [packed(encode_piece(piece.decode())) for piece in items(pieces)],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def _get_tokenizer_tables(definition: str) -> _TokenizerTables:
    return _TokenizerTables(definition)


def _offsets(chunks: list[bytes]) -> np.ndarray:
    return np.cumsum([0, *map(len, chunks)]).astype(np.int32)


def _build_offset_table(token_bytes: list[bytes]) -> pa.BinaryArray:
    """Pack all token bytes into one buffer, with token id i between offsets i and i + 1."""
    buffers = [
        None,
        pa.py_buffer(_offsets(token_bytes)),
        pa.py_buffer(b"".join(token_bytes)),
    ]
    return pa.BinaryArray.from_buffers(pa.binary(), len(token_bytes), buffers)


# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = dict(enumerate(_UNPRINTABLE, start=0x100))


def _token_to_bytes(name: str) -> bytes:
    """Convert a token to raw bytes. Added tokens outside the byte-level alphabet use UTF-8."""
    chars = name.translate(_CODE_POINT_TO_BYTE)
    return (
        chars.encode("latin-1") if max(chars, default="") <= "\xff" else name.encode()
    )
