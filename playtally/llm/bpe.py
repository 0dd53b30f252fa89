"""Encode texts as byte-level BPE token ids, and decode ids as a stream."""

from __future__ import annotations

import base64
import codecs
import gc
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType

from playtally.llm.batches import BatchTransform, apply_batch_transforms, iter_strings
from playtally.llm.transducer import MergeTransducer

# Pre-tokenization regex of the public 50k byte-level vocabularies. Merges never cross its pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_CHUNK = 4096


def read_ranks(
    filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> dict[bytes, int]:
    """Read the token-to-id mapping from a rank file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with U+FFFD in gaps and after the last id."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [id_to_token.get(rank, unknown_token) for rank in range(max(id_to_token) + 2)],
        pa.binary(),
    )


def decode_stream(
    chunks: Iterable[Sequence[int]], decode_table: pa.Array
) -> Iterator[str]:
    """Decode each chunk of ids as it arrives, using a table from :func:`build_decode_table`.

    A token may end mid-character, so an incremental UTF-8 decoder buffers those bytes until the
    character is complete. Unknown ids and invalid byte sequences become U+FFFD.
    """
    utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in chunks:
        tokens = decode_table.take(
            np.minimum(np.asarray(ids).astype(np.uint32), len(decode_table) - 1)
        )
        _, offsets, data = tokens.buffers()
        yield utf8_decoder.decode(
            data[: np.frombuffer(offsets, np.int32)[len(tokens)]].to_pybytes()
        )
    yield utf8_decoder.decode(b"", final=True)


class Tokenizer:
    """A BPE tokenizer with a broadcast vocabulary. Neither encoding nor decoding needs a shuffle.

    Rows are processed independently and without truncation, so duplicate rows get identical results
    and empty input gives empty output. Null is treated as an empty string or id list, and invalid
    UTF-8 as U+FFFD. Other columns pass through, and the output replaces any column of the same
    name. There are no special tokens. Letter and digit classes follow the ``regex`` package's
    Unicode version.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        # Workers cache broadcast values across tasks, so a transducer stored here is reused too.
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(ranks=dict(ranks), pieces=None)
        )
        self._pattern = pattern

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Encode ``text_col`` and add the token ids as ``ids_col``."""
        return apply_batch_transforms(docs, [self.encoding(text_col, ids_col)])

    def decode(
        self, docs: DataFrame, ids_col: str = "token_ids", text_col: str = "text"
    ) -> DataFrame:
        """Decode ``ids_col`` and add the text as ``text_col``."""
        return apply_batch_transforms(docs, [self.decoding(ids_col, text_col)])

    def encoding(self, text_col: str, ids_col: str) -> BatchTransform:
        """Return :meth:`encode` as a transform that can share a Python worker with others."""
        broadcast_vocab = self._shared
        pattern = self._pattern

        def init_encoder() -> Callable[[pa.Array], pa.Array]:
            if broadcast_vocab.value.pieces is None:
                # Transducer states form reference cycles, so only a full GC frees an earlier job's.
                gc.collect()
                broadcast_vocab.value.pieces = _TokenIdCache(
                    broadcast_vocab.value.ranks
                )
            return partial(
                _encode_texts, regex.compile(pattern), broadcast_vocab.value.pieces
            )

        return BatchTransform(text_col, ids_col, ArrayType(IntegerType()), init_encoder)

    def decoding(self, ids_col: str, text_col: str) -> BatchTransform:
        """Return :meth:`decode` as a transform that can share a Python worker with others."""
        broadcast_vocab = self._shared

        def init_decoder() -> Callable[[pa.Array], pa.Array]:
            return partial(
                _decode_lists, build_decode_table(broadcast_vocab.value.ranks)
            )

        return BatchTransform(ids_col, text_col, StringType(), init_decoder)


def to_id_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    """Convert each id list to a NumPy array. Null lists become empty and null ids become -1."""
    end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]


class _TokenIdCache(dict):
    """Cache of each piece's token ids, packed as int32, to avoid re-encoding common pieces."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._transducer = MergeTransducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        ids = self._transducer.encode(piece.encode())
        packed = struct.pack(f"={len(ids)}i", *ids)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def _encode_texts(
    split_pattern: regex.Pattern, pieces: _TokenIdCache, texts: pa.Array
) -> pa.Array:
    packed = [
        b"".join(map(pieces.__getitem__, split_pattern.findall(text)))
        for text in iter_strings(texts)
    ]
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    ids = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode_lists(decode_table: pa.Array, id_lists: pa.Array) -> pa.Array:
    def decode_ids(ids: np.ndarray) -> str:
        chunks = (
            ids[i : i + _IDS_PER_CHUNK].tolist()
            for i in range(0, len(ids), _IDS_PER_CHUNK)
        )
        return "".join(decode_stream(chunks, decode_table))

    return pa.array(map(decode_ids, to_id_arrays(id_lists)), pa.string())
