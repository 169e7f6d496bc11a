"""Fill-in-the-middle training texts: the lines between two cuts move to the end, behind marks.

A batch of texts is rearranged as one run of bytes. Each text's two cuts part
it into prefix, middle and suffix, and each part moves by one distance. A
difference array holds the change of that distance at the start of each part;
its cumulative sum is the shift of every byte, and one scatter writes all
outputs. Restoring finds the marks and gathers the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.wordhash import chunks, text_buffers

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")

CUT = "n long, form string, prefix_chars long, middle_chars long, output string"


def _checked(marks: tuple[str, str, str]) -> list[np.ndarray]:
    """The marks as bytes; they must be told apart from each other wherever a text begins or ends."""
    for a in marks:
        for b in marks:
            if not a or (a != b and a in b) or any(b.startswith(a[i:]) for i in range(1, len(a))):
                raise ValueError(f"marks {a!r} and {b!r} can overlap")
    if len(set(marks)) < 3:
        raise ValueError("marks must differ")
    return [np.frombuffer(m.encode(), np.uint8) for m in marks]


def _find(data: np.ndarray, at: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) of every occurrence of ``mark`` inside one of the rows that ``at`` bounds."""
    place = np.flatnonzero(data[: max(0, len(data) - len(mark) + 1)] == mark[0])
    for i in range(1, len(mark)):
        place = place[data[place + i] == mark[i]]
    row = np.searchsorted(at, place, "right") - 1
    inside = place + len(mark) <= at[row + 1]
    return row[inside], place[inside]


def _places(starts: np.ndarray, moved: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes if the parts that begin at ``starts``, in order, go to ``moved``."""
    shift = np.zeros(size + 1, np.int64)
    np.add.at(shift, starts, np.diff(moved - starts, prepend=0))
    np.cumsum(shift, out=shift)
    shift += np.arange(size + 1)
    return shift[:-1]


def _strings(data: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([np.zeros(1, np.int64), *sizes]).cumsum()
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(np.concatenate([np.zeros(0, np.uint8), *data]))).cast(pa.string())


def _parts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, bounds of the rows in them) of stretches of a text column."""
    data, bounds = text_buffers(texts)
    for first, last in chunks(bounds):
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]


def _cut(texts: pa.Array, draws: np.ndarray, marks: list[np.ndarray], rate: int, suffix_first: int) -> pa.Array:
    wide = np.array([len(m) for m in marks])
    outputs, sizes, forms, counts = [], [], [], []
    for first, last, data, at in _parts(texts):
        h1, h2, h3, h4 = draws[:, first:last]
        ends = np.union1d(np.flatnonzero(data == 10) + 1, at[1:][np.diff(at) > 0])
        line = np.searchsorted(ends, at, "right")
        n = np.diff(line)
        cuts = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
        begin, end = at[:-1], at[1:]
        padded = np.append(ends, 0)
        a, b = (np.where(cut > 0, padded[line[:-1] + cut - 1], begin) for cut in cuts)

        plain = (begin == end) | (h3 % 100 >= rate)
        for mark in marks:
            plain[_find(data, at, mark)[0]] = True
        spm = h4 % 100 < suffix_first
        p, m, s = a - begin, b - a, end - b
        to_p = np.where(plain, 0, np.where(spm, wide[1] + s + wide[0], wide[0]))
        to_s = np.where(plain, p + m, np.where(spm, wide[1], wide[0] + p + wide[1]))
        to_m = np.where(plain, p, wide.sum() + p + s)
        size = end - begin + np.where(plain, 0, wide.sum())
        start = np.cumsum(size) - size

        out = np.empty(int(size.sum()), np.uint8)
        parts = np.stack([begin, a, b], axis=1).ravel()
        out[_places(parts, (np.stack([to_p, to_m, to_s], axis=1) + start[:, None]).ravel(), len(data))] = data
        for mark, to in zip(marks, (to_p, to_s, to_m), strict=True):
            out[((start + to)[~plain] - len(mark))[:, None] + np.arange(len(mark))] = mark
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        outputs.append(out)
        sizes.append(size)
        forms.append(np.where(plain, 0, np.where(spm, 2, 1)))
        counts.append([n, chars[a] - chars[begin], chars[b] - chars[a]])
    form = np.concatenate([np.zeros(0, np.int64), *forms])
    n, prefix, middle = np.concatenate([np.zeros((3, 0), np.int64), *counts], axis=1)
    return pa.StructArray.from_arrays(
        [
            pa.array(n), pa.array(["plain", "psm", "spm"]).take(pa.array(form)),
            pa.array(prefix, mask=form == 0), pa.array(middle, mask=form == 0), _strings(outputs, sizes),
        ],
        names=[x.split()[0] for x in CUT.split(", ")],
    )


def _restore(outputs: pa.Array, forms: pa.Array, marks: list[np.ndarray]) -> pa.Array:
    is_form = {f: pc.fill_null(pc.equal(forms, f), False).to_numpy(zero_copy_only=False) for f in ("plain", "psm", "spm")}
    texts, sizes, whole = [], [], []
    for first, last, data, at in _parts(outputs):
        plain, psm, spm = (is_form[f][first:last] for f in ("plain", "psm", "spm"))
        begin, end, rows = at[:-1], at[1:], last - first
        ok, place = psm | spm, []
        for mark in marks:
            row, found = _find(data, at, mark)
            ok = ok & (np.bincount(row, minlength=rows) == 1)
            place.append(np.zeros(rows, np.int64))
            place[-1][row] = found
        at_p, at_s, at_m = place
        ok &= np.where(spm, (at_s == begin) & (at_s < at_p) & (at_p < at_m), (at_p == begin) & (at_p < at_s) & (at_s < at_m))
        starts = [np.where(ok, x + len(mark), begin) for x, mark in zip(place, marks, strict=True)]
        p = np.where(ok, np.where(spm, at_m, at_s) - starts[0], np.where(plain, end - begin, 0))
        s = np.where(ok, np.where(spm, at_p, at_m) - starts[1], 0)
        m = np.where(ok, end - starts[2], 0)
        size = p + m + s
        start = np.cumsum(size) - size
        parts = np.stack([start, start + p, start + p + m], axis=1).ravel()
        source = np.stack([starts[0], starts[2], starts[1]], axis=1).ravel()
        texts.append(data[_places(parts, source, int(size.sum()))])
        sizes.append(size)
        whole.append(ok | plain)
    return pc.if_else(pa.array(np.concatenate([np.zeros(0, bool), *whole])), _strings(texts, sizes), None)


def fill_in_middle(
    text: Column, key: Column, marks: tuple[str, str, str] = MARKS, seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> Column:
    """``text`` cut at two line borders and rearranged, as a struct of ``CUT``.

    The cuts, whether a text is changed at all (``rate`` percent) and which form
    it takes come from the hash of ``seed`` and ``key``, so they never depend on
    the other rows. ``output`` is prefix, suffix, middle (``psm``) or, for
    ``suffix_first`` percent, suffix, prefix, middle (``spm``), each behind its
    mark. ``n`` counts lines; the two lengths are in code points. An empty text,
    and one that holds a mark, stays as it is (``plain``, lengths null). A null
    text counts as empty, a null key as an empty one; equal rows get equal results.
    """
    codes = _checked(marks)

    @F.arrow_udf(CUT)
    def cut(text: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array) -> pa.Array:
        return _cut(text, np.stack([h.to_numpy() for h in (h1, h2, h3, h4)]), codes, rate, suffix_first)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return cut(text, *[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``; null if the marks of its ``form`` are not all there."""
    codes = _checked(marks)

    @F.arrow_udf("string")
    def restore(output: pa.Array, form: pa.Array) -> pa.Array:
        return _restore(output, form, codes)

    return restore(output, form)
