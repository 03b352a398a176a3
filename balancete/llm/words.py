"""Cutting texts into words on their UTF-8 bytes, a whole Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; it bounds the memory of a task whatever the length of its texts.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offset of each text, n + 1 long; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    raw = texts.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in consecutive parts of about `most` bytes; a longer text is a part of its own."""
    offsets = text_bytes(texts)[1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which a word begins, with every text's start and the end of the data.

    A word is a run of letters with the blank or punctuation before it. Words end where letters end and where
    white space follows a visible ASCII character; a single line end between a visible character and a letter
    stands alone. White space and letters beyond these rules stay inside a longer word, never the reverse.
    """
    n = len(data)
    if not n:
        return np.zeros(1, np.int64)
    letter = _LETTER[data]
    after_letter = np.zeros(n, bool)
    after_letter[1:] = letter[:-1]
    if n > 2:  # two-byte Latin letters; 0x97 and 0xB7 are the signs for times and division
        second = data[1:-1]
        after_letter[2:] |= (data[:-2] == 0xC3) & (second != 0x97) & (second != 0xB7)
    space = _SPACE[data]
    cut = after_letter & (data < 128) & ~letter
    cut[1:] |= space[1:] & _VISIBLE[data[:-1]]
    if n > 2:
        cut[2:] |= letter[2:] & (data[1:-1] == 10) & _VISIBLE[data[:-2]]
    cut = np.append(cut, True)
    cut[offsets] = True
    return np.flatnonzero(cut)


def as_binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """An Arrow array over `data` with a value between each two neighbouring offsets; nothing is copied."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(data)])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
