"""Pre-tokenization: split texts into words that a word-level tokenizer encodes independently."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: Sequence[bytes]) -> pa.ListArray:
    """Split each text into words without allocating a Python object per word.

    Splits on ASCII whitespace, and between an ASCII letter and a following full stop or comma.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    in_word = (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    is_letter = _in_char_range(data, "A", "Z") | _in_char_range(data, "a", "z")
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~in_word[:-1] | (is_letter[:-1] & is_punctuation[1:])
    is_boundary[text_offsets] = True
    is_start = is_boundary[:-1] & in_word

    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_start), text_offsets), words
    )


def replace_words(words: pa.ListArray, replacements: pa.BinaryArray) -> list[bytes]:
    """Concatenate the ``replacements`` for each text's ``words``, in order."""
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, replacements), b""
    ).to_pylist()


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
