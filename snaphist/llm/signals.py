"""Counts that tell ordinary prose from junk, for every text of a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snaphist.llm import words as W

WINDOW = 5
#: Words among which different ones are counted.
STRETCH = 200
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
STOPS = np.isin(np.arange(256), list(b".?"))
SHOUTS = np.isin(np.arange(256), list(b"!"))
#: ASCII characters in words that are neither letters nor digits.
MARKS = (np.arange(256) < 0x80) & ~(UPPER | LOWER | DIGITS | W.SPACE)
#: Continuation bytes of UTF-8 don't start a character.
STARTS = (np.arange(256) & 0xC0) != 0x80
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_lower", "n_digits", "n_stops", "n_shouts", "n_marks")
BLANK = " \t\n\x0b\x0c\r"


def repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(BLANK)]
    return len(lines), len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, the words that lie in a five-word window found twice or more in the row."""
    windows, at = W.shingles(hashes, rows, WINDOW)
    windows = W.mix(windows + rows[at].astype(np.uint64) * W.FACTORS[WINDOW])
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    step = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(step, at[twice], 1)
    np.add.at(step, at[twice] + WINDOW, -1)
    return np.bincount(rows[np.cumsum(step[:-1]) > 0], minlength=n)


def distinct_words(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, the different words in each run of STRETCH words, added up.

    Any text repeats more of its words the longer it gets; within runs of one size, long and
    short texts compare.
    """
    first = np.searchsorted(rows, np.arange(n + 1))
    stretch = (np.arange(len(rows)) - first[rows]) // STRETCH
    order = np.lexsort((hashes, stretch, rows))
    h, s, r = hashes[order], stretch[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (s[1:] != s[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=n)


def signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in NAMES, one value per text; a null text counts as empty."""
    data, offsets = W.text_bytes(texts)
    n = len(texts)
    hashes, rows, _, _ = W.words(data, offsets, fold=False)
    lines = np.array([repeated_lines(x) for x in texts.to_pylist()], np.int64).reshape(n, 2)
    count = lambda table: W.per_row(table[data], offsets)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": count(STARTS & ~W.SPACE),
        "n_symbols": count(SYMBOLS),
        "n_lines": lines[:, 0],
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeated_words(hashes, rows, n),
        "n_distinct": distinct_words(hashes, rows, n),
        "n_upper": count(UPPER),
        "n_lower": count(LOWER),
        "n_digits": count(DIGITS),
        "n_stops": count(STOPS),
        "n_shouts": count(SHOUTS),
        "n_marks": count(MARKS),
    }
