"""Counts over a whole text that tell prose from junk."""

from __future__ import annotations

import numpy as np

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], window: int) -> int:
    """How many of ``words`` lie in a run of ``window`` words that is found twice or more.

    Runs are compared by a 64-bit polynomial over the words' own 64-bit hashes.
    """
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    ordered = np.sort(runs)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    steps = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(steps)))


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines of ``text`` that hold a word, and how many of those equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(text: str | None, window: int = 8) -> tuple[int, int, int, int, int, int]:
    """``(n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)`` of a text.

    Words are separated by ASCII white space; ``word_chars`` counts their code points, and
    ``n_lines`` the lines that hold a word. A null text has no words.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n_lines, n_dup = repeated_lines(raw)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        n_lines,
        n_dup,
        repeated_words(words, window),
    )
