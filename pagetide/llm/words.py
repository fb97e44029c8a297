"""Words and runs of words, inside tasks.

A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
That is just where ``bytes.split`` cuts UTF-8 text.
"""

import re
from collections.abc import Iterator

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_windows(words: list[bytes], size: int, starts: np.ndarray) -> Iterator[bytes]:
    """The ``size`` words from each of ``starts`` on, joined by single spaces."""
    joined = b" ".join([b"", *words, b""])
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    spans = map(slice, (spaces[starts] + 1).tolist(), spaces[starts + size].tolist())
    return map(joined.__getitem__, spans)


def word_offsets(text: bytes) -> list[int]:
    """The offset at which each word starts, and last the length of the text."""
    return [
        *(word.start() for word in re.finditer(WORD_PATTERN.encode(), text)),
        len(text),
    ]
