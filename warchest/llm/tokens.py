"""Count tokens with a public tokenizer, using Arrow UDFs that return only the counts.

Texts are split at safe boundaries that no vocabulary token crosses, so the counts of the pieces sum to the count of the
full text. Pieces are sent to the tokenizer in batches balanced by bytes, and each task caches their counts to avoid
re-encoding them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from warchest.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    get_string_buffers,
    build_string_array,
)
from warchest.llm.expressions import valid_text_or_empty

BATCH_BYTES = 256 << 10
SLICE_BYTES = 2 << 20

# Limits for the per-task token count cache: number of entries and bytes per piece.
REMEMBERED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 48

# Prepended to a mid-text piece so that the tokenizer does not treat it as the start of a text.
_DUMMY_PREFIX = "a"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    folder: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each document's full text, using the vocabulary file ``tokenizer``.

    The file is a ``.json`` for the tokenizers library or a ``.model`` for SentencePiece. A relative path is resolved
    against ``folder`` (default ``$TOKENIZER_DIR``); executors do not need access to it. No BOS or EOS token is added,
    nothing is truncated or padded, and special tokens inside a text get the library's default handling.

    A null or empty text has zero tokens, and a segment with no safe boundary is encoded whole regardless of length.
    Duplicate rows each get a count, empty input returns no rows, and an existing ``n_tokens`` column is overwritten.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / tokenizer
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    encoder_cls = _ENCODERS[path.suffix]
    content = path.read_bytes()
    separators = find_safe_separators(encoder_cls(content).token_texts())

    @arrow_udf("long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(encoder_cls(content), separators, batch_bytes)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(chunk)
                        for chunk in slice_by_bytes(texts, SLICE_BYTES)
                    ]
                )
            )

    return docs.withColumn("n_tokens", token_counts(valid_text_or_empty()))


def find_safe_separators(token_texts: list[str]) -> bytes:
    """Return the separators (space, line feed) that never follow a visible character within a token."""
    data = np.frombuffer("\0\0\0".join(token_texts).encode(), np.uint8)
    return bytes(
        separator
        for separator in b" \n"
        if not len(_find_split_positions(data, bytes([separator])))
    )


def _find_split_positions(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return the positions of ``separators`` that follow a visible character, so whitespace runs are never split."""
    positions = (
        np.flatnonzero(
            np.isin(data[1:], np.frombuffer(separators, np.uint8), kind="sort")
        )
        + 1
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    maybe_multibyte_space = (data[positions - 2] == 0xC2) | (
        (data[positions - 3] >= 0xE1) & (data[positions - 3] <= 0xE3)
    )
    return positions[(data[positions - 1] > ord(" ")) & ~maybe_multibyte_space]


class _JsonEncoder:
    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def token_texts(self) -> list[str]:
        """Return each token's decoded text, plus whitespace-suffixed variants of added tokens that set ``rstrip``."""
        texts = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self._tokenizer.get_vocab_size())], False
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return texts + [
            token.content + separator
            for token in added_tokens
            if token.rstrip
            for separator in " \n"
        ]


class _SentencePieceEncoder:
    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def token_texts(self) -> list[str]:
        return [
            self._processor.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(self._processor))
        ]


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


class _TokenCounter:
    def __init__(
        self,
        encoder: _JsonEncoder | _SentencePieceEncoder,
        separators: bytes,
        batch_bytes: int,
    ) -> None:
        self._encoder = encoder
        self._separators = separators
        self._batch_bytes = batch_bytes
        self._remembered: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            _find_split_positions(data, self._separators)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = build_string_array(data, boundaries)
        first_piece_indices = np.searchsorted(boundaries, offsets)
        is_first_piece = np.isin(np.arange(len(pieces)), first_piece_indices)
        lengths = np.empty(len(pieces), np.int64)
        lengths[is_first_piece] = self._encode(pieces.filter(is_first_piece), "")
        inner_pieces = pieces.filter(~is_first_piece).dictionary_encode()
        lengths[~is_first_piece] = self._recall_or_encode(inner_pieces.dictionary)[
            inner_pieces.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(lengths)[first_piece_indices])

    def _recall_or_encode(self, pieces: pa.Array) -> np.ndarray:
        keys = pieces.to_numpy(zero_copy_only=False)
        lengths = np.array([self._remembered.get(key, -1) for key in keys], np.int64)
        is_cache_miss = lengths < 0
        lengths[is_cache_miss] = self._encode(
            pieces.filter(is_cache_miss), _DUMMY_PREFIX
        )
        is_cache_miss &= pc.binary_length(pieces).to_numpy() <= MAX_CACHED_PIECE_BYTES
        if len(self._remembered) + is_cache_miss.sum() > REMEMBERED_PIECES:
            self._remembered.clear()
        self._remembered.update(
            zip(keys[is_cache_miss], lengths[is_cache_miss].tolist())
        )
        return lengths

    def _encode(self, pieces: pa.Array, prefix: str) -> np.ndarray:
        lengths = []
        for batch in slice_by_bytes(pieces, self._batch_bytes):
            lengths += self._encoder.lengths(
                [prefix + piece for piece in batch.to_numpy(zero_copy_only=False)]
            )
        return np.array(lengths, np.int64) - self._encoder.lengths([prefix])[0]
