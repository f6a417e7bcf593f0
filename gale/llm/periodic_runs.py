"""Periodic runs: stretches of a text in which the same words come round again and again.

The method is internal pattern matching over words.  Blocks of 4, 8, 16, ...
words start at every half block.  Every run holds a block that comes again one
period later, so each block asks for its next occurrences in the words after it:
a suffix array lists the places of equal blocks together, and a wavelet tree over
it finds the first place after a given one.  Places of a periodic block form
arithmetic progressions, which are found by their first two members.  Distances
between places are candidate periods; a run is as far as words one period apart
stay equal.

Many documents share one suffix array: words count as different in different
documents, so nothing is found across a border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gale.llm.common import slices, text_or_empty, without

# A run has so many words at least, and two periods.
MIN_WORDS = 12
# Words in the smallest blocks.  Every run of twelve words holds one, whatever its period.
BLOCK = 4
# Letters of the documents that are searched together; one longer document is searched alone.
TOGETHER = 1 << 20


# Stands for "no such place"; greater than all places.
NOWHERE = 1 << 40


class RangeSuccessor:
    """Wavelet tree over numbers below ``limit``: the smallest one from x on within a range of places."""

    def __init__(self, numbers: np.ndarray, limit: int):
        self.levels = []
        for bit in reversed(range(limit.bit_length())):
            one = numbers >> bit & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one)])))
            numbers = np.concatenate([numbers[~one], numbers[one]])

    def find(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """For each range from ``low`` up to ``high``, the smallest number that is ``x`` (at most ``limit``) or more."""
        smaller, start, end = np.zeros_like(low), low, high
        for bit, zeros in self.levels:
            one, a, b = x >> bit & 1 == 1, zeros[start], zeros[end]
            smaller = smaller + np.where(one, b - a, 0)
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
        order, number, start, end = smaller, np.zeros_like(low), low, high
        for bit, zeros in self.levels:
            a, b = zeros[start], zeros[end]
            one = order >= b - a
            order, number = order - np.where(one, b - a, 0), number | one.astype(np.int64) << bit
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
        return np.where(smaller < high - low, number, NOWHERE)


class Repeats:
    """Places of all equal stretches of 1, 2, 4, ... words, as far as stretches of that length repeat.

    ``order`` is the suffix array, sorted as far as words repeat.  ``names[k][i]``
    is the place in it where the stretches equal to the 2**k words from i begin.
    """

    def __init__(self, words: np.ndarray):
        size = len(words)
        self.order = np.argsort(words, kind="stable")
        self.names, places, keys = [], np.arange(size), words[self.order]
        name = np.zeros(size, np.int64)
        while len(places):
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            name = name.copy()
            name[self.order[places]] = places[np.flatnonzero(first)[np.cumsum(first) - 1]]
            step = 1 << len(self.names)
            self.names.append(name)
            # What does not repeat keeps its place; the rest is sorted by the words that follow.
            again = ~first
            again[:-1] |= ~first[1:]
            places = places[again]
            at = self.order[places]
            # Stretches that would end after the last word are all different.
            after = np.where(at + step < size, name[np.minimum(at + step, size - 1)], size + at)
            keys = name[at] * (2 * size) + after
            by_key = np.argsort(keys, kind="stable")
            self.order[places], keys = at[by_key], keys[by_key]

    def alike(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from i and from j on are equal one by one; with ``back``, how many before them."""
        length = np.zeros_like(i)
        for k in reversed(range(len(self.names))):
            move = -length - (1 << k) if back else length
            a, b = i + move, j + move
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(self.order))
            same = inside & (self.names[k][np.where(inside, a, 0)] == self.names[k][np.where(inside, b, 0)])
            length = length + (same.astype(np.int64) << k)
        return length


def _candidates(found: Repeats) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks, and distances from there to next occurrences."""
    size, least = len(found.order), BLOCK.bit_length() - 1
    if len(found.names) <= least:
        return
    counts = np.bincount(found.names[least], minlength=size)
    repeated = counts[found.names[least][found.order]] > 1
    tree, place = RangeSuccessor(found.order[repeated], size), np.concatenate([[0], np.cumsum(repeated)])
    for k in range(least, len(found.names)):
        block, name = 1 << k, found.names[k]
        counts = np.bincount(name, minlength=size)
        at = np.arange(0, size, block // 2)
        at = at[counts[name[at]] > 1]
        here, low, high = at, place[name[at]], place[name[at] + counts[name[at]]]
        own = True
        while len(at):
            following = tree.find(low, high, here + 1)
            step = following - here
            # Occurrences at most half a block apart form a progression, which lasts as long as the words repeat.
            regular = np.flatnonzero(2 * step <= block)
            first, period = here[regular], step[regular]
            times = (found.alike(first, first + period) + period - block) // period
            following[regular] = tree.find(low[regular], high[regular], first + times * period + 1)
            if own:
                # Other places of the block's own progression are multiples of its period.
                yield at[regular], period
            else:
                members = np.ones_like(at)
                members[regular] += np.minimum(times, (at[regular] + 3 * block - 2 - first) // period)
                row = np.repeat(np.arange(len(at)), members)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(members) - members, members)
                yield at[row], (here - at)[row] + nth * step[row]
            near = following - at <= 3 * block - 2
            at, here, low, high, own = at[near], following[near], low[near], high[near], False


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in an array of numbers, by start and then period."""
    found = Repeats(words)
    starts, ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, period in _candidates(found):
        start, end = at - found.alike(at, at + period, back=True), at + period + found.alike(at, at + period)
        run = end - start >= np.maximum(MIN_WORDS, 2 * period)
        starts.append(start[run])
        ends.append(end[run])
        periods.append(period[run])
    start, end, period = (np.concatenate(x) for x in (starts, ends, periods))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run comes up with multiples of its period, too.
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _searched(texts: pa.Array) -> pa.StructArray:
    """Number of words, runs and collapsed text of each text."""
    words = pc.ascii_split_whitespace(texts)
    flat, sizes = words.flatten(), pc.list_value_length(words).to_numpy()
    # Blanks at the ends of a text leave an empty word there.
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    document = np.repeat(np.arange(len(texts)), sizes)[full]
    flat = flat.filter(pa.array(full))
    begins = np.searchsorted(document, np.arange(len(texts) + 1))
    codes = flat.dictionary_encode()
    start, length, period = find_runs(codes.indices.to_numpy().astype(np.int64) + document * len(codes.dictionary))
    # Words after the first period of a run are repeats.
    repeats = np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(start + length, minlength=len(flat) + 1)
    kept = np.cumsum(repeats)[:len(flat)] == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before[begins], pa.int32()), flat.filter(pa.array(kept))), " ")
    within = document[start] if len(start) else start
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - begins[within], length, period)],
                                      ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(within, np.arange(len(texts) + 1)), pa.int32()), runs)
    return pa.StructArray.from_arrays([pa.array(np.diff(begins), pa.int64()), runs, collapsed], ["n_words", "runs", "collapsed"])


FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _search(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_searched(part) for part in slices(texts, TOGETHER)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` text.

    A run is a stretch of ``MIN_WORDS`` words or more in which words one period
    apart are equal, for two periods at least, and which cannot be longer.  Its
    period is the smallest one.  ``runs`` has the start (words from 0), length and
    period of each, by start and then period.  ``collapsed`` has the words of the
    text, joined by blanks, without those that a run repeats after its first
    period.  Words are separated by ASCII white space.  Null, empty and blank texts
    have no words and collapse to an empty text.  Columns of the added names are
    replaced.  Documents are read where they lie, without a shuffle.
    """
    found = without(docs, "n_words", "runs", "collapsed", "_found") if docs.columns else docs
    return (found.withColumn("_found", F.arrow_udf(_search, FOUND)(text_or_empty("text")))
            .select(*found.columns, "_found.n_words", "_found.runs", "_found.collapsed"))


def longest_run(runs: Column) -> Column:
    """The longest of the ``runs`` of a text; the first one of these, with the smallest period; null without runs."""
    return F.element_at(F.array_sort(F.transform(runs, lambda r: F.struct(
        (-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))), 1)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs).withColumn("longest", F.when(F.size("runs") > 0, longest_run(F.col("runs"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
