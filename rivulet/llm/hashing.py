"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` count as lower case.  Everything is computed
on the column's UTF-8 buffer with numpy, a bounded stretch of text at a time,
so one very long text needs no more working memory than many short ones
(eight bytes a word remain).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time, few enough for the working arrays to stay in the processor's cache.
STRETCH = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(STRETCH, _BASE)]))
_INVERSES = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(STRETCH, _INVERSE)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a text's end also ends its last word.

    ``gaps`` tells for each byte value whether it separates words.
    """
    gap = np.ones(len(raw) + 1, dtype=bool)
    gap[:-1] = gaps[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(~gap[:-1] & (np.concatenate([[True], gap[:-2]]) | first[:-1])) if len(raw) else np.zeros(0, np.int64)
    ends = np.flatnonzero(~gap[:-1] & (gap[1:] | first[1:])) + 1 if len(raw) else np.zeros(0, np.int64)
    return starts, ends


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span ``[start, end)`` of ``raw``, letters in lower case.

    The hash of a span is a polynomial in its bytes, read off running sums over
    a stretch of text.  A span longer than a stretch is hashed piece by piece.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = int(np.searchsorted(ends, low + STRETCH, "right"))
        if upto <= done:
            out[done] = _long_span(raw[low : ends[done]])
            done += 1
            continue
        part = _LOWER[raw[low : ends[upto - 1]]].astype(np.uint64)
        part += np.uint64(1)
        part *= _POWERS[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[b] - sums[a]) * _INVERSES[a]
        done = upto
    return mix(out)


def _long_span(part: np.ndarray) -> np.uint64:
    total, power = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for k in range(0, len(part), STRETCH):
        piece = _LOWER[part[k : k + STRETCH]].astype(np.uint64) + np.uint64(1)
        total += (piece * _POWERS[: len(piece)]).sum(dtype=np.uint64) * power
        power *= _POWERS[STRETCH]
    return total[0]


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each text's words begin (n + 1 positions)."""
    raw, offsets = text_buffer(texts)
    starts, ends = word_spans(raw, offsets)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles of each text, with repeats, and where each text's begin.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, at = words_of(texts)
    counts = np.diff(at)
    total = np.full(len(words), size, np.uint64)
    for k in range(size):
        total *= _BASE
        total[: max(len(words) - k, 0)] += words[k:]
    keep = np.ones(len(words), bool)
    ends = np.repeat(at[1:], counts)
    np.less_equal(np.arange(len(words)) + size, ends, out=keep)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.full(1, counts[i], np.uint64)
        for w in words[at[i] : at[i + 1]]:
            short = short * _BASE + w
        total[at[i]] = short[0]
        keep[at[i]] = True
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(lengths)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles."""
    shingles, at = shingles_of(texts, size)
    for a, b in zip(at[:-1], at[1:], strict=True):
        yield distinct(shingles[a:b])
