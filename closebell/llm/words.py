"""Split batches of text into words, for operators that count or hash words within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_SLICE = 2 << 20

# Matches one character of a script written without spaces: Thai, Lao, Burmese, Khmer, kana or Han.
UNSPACED_SCRIPT_PATTERN = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"

# ASCII separator sets for three different definitions of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, in order. ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    n_words: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> EncodedWords:
    """Lowercase ASCII letters and split on ``separators``. A null text yields no words.

    Multi-byte UTF-8 characters contain no ASCII bytes, so this operates on raw bytes without decoding.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = (
        data[offsets[0] : offsets[-1]].to_pybytes().translate(translation_table)
    )

    token_lists = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalized)
        )
    )
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    text_indices = token_lists.value_parent_indices().to_numpy()[is_word]
    n_words = np.bincount(text_indices, minlength=len(texts))
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy().astype(np.int64),
        text_indices,
        n_words,
    )


def iter_slices(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield slices with about ``BYTES_PER_SLICE`` bytes of ``text`` each, to bound memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // BYTES_PER_SLICE, prepend=-1))
    for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
