"""Anchors: places in a sequence that any two equal windows have in common.

A window's anchor is its least gram hash, the leftmost of equals. Equal windows
have equal anchors at equal offsets, wherever they stand, so it is enough to
compare windows that share an anchor. Neighbouring windows mostly share one, so
a run of windows is one row.
"""

from __future__ import annotations

import numpy as np

from breathline.llm.arrow_text import mix

_PLACE_BITS = np.uint64(28)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive entries."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchor_runs(grams: np.ndarray, gram: int, window: int, first: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: (text, start of the first, start of the last, anchor).

    grams: hash of each `gram` consecutive entries of all texts laid end to end;
    first: index of each text's first entry, and the end. Windows lie within a text.
    """
    whole = np.flatnonzero(np.diff(first) >= window)
    if not len(whole):
        return (np.zeros(0, dtype=np.int64),) * 4
    places = np.arange(len(grams), dtype=np.uint64)
    packed = (mix(grams) >> _PLACE_BITS << _PLACE_BITS) | places
    anchor = (sliding_minimum(packed, window - gram + 1)
              & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, dtype=np.int8)
    inside[first[whole]] += 1
    np.add.at(inside, first[whole + 1] - window + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    end = np.flatnonzero(last)
    return np.searchsorted(first, start, side="right") - 1, start, end, anchor[start]
