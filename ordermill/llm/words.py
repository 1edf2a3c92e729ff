"""Vectorised tokenization of text batches that avoids creating a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = NOT_ALPHANUMERIC + b"0123456789"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def split_words(texts: pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on the ASCII characters in ``separators``."""
    data, text_offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    in_token = np.frombuffer(
        lowercased.translate(bytes(code not in separators for code in range(256))), bool
    )
    follows_boundary = np.append(True, ~in_token)
    follows_boundary[text_offsets] = True
    is_token_start = in_token & follows_boundary[:-1]
    token_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    tokens = to_arrow_bytes(
        token_bytes,
        np.append(np.flatnonzero(is_token_start[in_token]), len(token_bytes)),
    ).dictionary_encode()
    return TokenizedTexts(
        tokens.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_token_start), text_offsets),
        tokens.dictionary,
    )


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. The column must not contain nulls."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
