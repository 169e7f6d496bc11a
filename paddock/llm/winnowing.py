"""Document fingerprints by winnowing.

Every run of ``k`` characters is hashed, and every window of neighbouring runs
gives its smallest hash to the fingerprint, the rightmost one if several are
equal. Two texts that share a passage of ``k + window - 1`` characters
therefore share a hash of it, and no match is shorter than ``k``. Positions are
kept, so a shared hash shows where the passage lies in both texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.wordhash import list_column, mix, text_buffers

#: Characters in a hashed run, and runs in a window: shared passages of 64 characters are always found.
RUN = 20
WINDOW = 45

#: Windows worked on at once, which bounds memory for texts of any length.
STRETCH = 1 << 16

FINGERPRINT = "hashes array<long>, positions array<long>"


def characters(data: np.ndarray) -> np.ndarray:
    """One number for each character of some UTF-8 bytes."""
    follows = (data & 0xC0) == 0x80
    if not follows.any():
        return data.astype(np.uint64)
    starts = np.flatnonzero(~follows)
    codes = data[starts].astype(np.uint64)
    for i in range(1, 4):
        place = np.minimum(starts + i, len(data) - 1)
        more = follows[place] & (np.append(starts[1:], len(data)) > starts + i)
        codes[more] = codes[more] << np.uint64(8) | data[place[more]]
    return codes


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def rolling_hashes(codes: np.ndarray, k: int, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """Hash of the ``k`` codes from each position on: differences of one running sum, scaled back to position 0."""
    total = np.append(np.uint64(0), np.cumsum(mix(codes) * powers[: len(codes)]))
    return mix((total[k:] - total[:-k]) * inverses[: len(codes) - k + 1])


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys, or of all if there are fewer."""
    width, span = min(width, len(keys)), 1
    while 2 * span <= width:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :])


def _winnower(k: int, window: int):
    factor = 0x9E3779B97F4A7C15
    size = STRETCH + window + k
    powers, inverses = _powers(factor, size), _powers(pow(factor, -1, 1 << 64), size)
    low = np.uint64((1 << 32) - 1)

    def winnow(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(32-bit hashes, positions) of the fingerprint."""
        if not len(codes):
            return codes, codes
        run = min(k, len(codes))
        runs = len(codes) - run + 1
        chosen, places = [], []
        for start in range(0, max(1, runs - window + 1), STRETCH):
            hashes = rolling_hashes(codes[start : min(runs, start + STRETCH + window - 1) + run - 1], run, powers, inverses)
            # The position, counted down, breaks ties in favour of the rightmost run.
            found = window_minima(hashes & ~low | low - np.arange(len(hashes), dtype=np.uint64), window)
            found = found[np.append(True, found[1:] != found[:-1])]
            chosen.append(found >> np.uint64(32))
            places.append(low - (found & low) + np.uint64(start))
        place = np.concatenate(places)
        new = np.append(True, place[1:] != place[:-1])
        return np.concatenate(chosen)[new], place[new]

    return winnow


def fingerprint(text: Column, k: int = RUN, window: int = WINDOW) -> Column:
    """The fingerprint of ``text``: a struct of ``hashes`` and their ``positions`` (characters from 0), in text order.

    Null and empty texts have an empty fingerprint. A text of fewer than ``k``
    characters is one run as a whole, and one of few runs is a single window.
    Equal texts have equal fingerprints, whatever other rows there are.
    """
    winnow = _winnower(k, window)

    @F.arrow_udf(FINGERPRINT)
    def winnowed(text: pa.Array) -> pa.Array:
        data, bounds = text_buffers(text)
        found = [winnow(characters(data[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return pa.StructArray.from_arrays([list_column([x[i] for x in found]) for i in (0, 1)], names=["hashes", "positions"])

    return winnowed(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have, 0 to 1; 1 if both are empty."""
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    total = F.size(F.array_distinct(a["hashes"])) + F.size(F.array_distinct(b["hashes"]))
    return F.when(total == 0, 1.0).otherwise(2.0 * both / total)


def as_text(found: Column) -> Column:
    """The hashes of a fingerprint in text order, eight hexadecimal digits each."""
    return F.array_join(F.transform(found["hashes"], lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")
