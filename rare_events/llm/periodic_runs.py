"""Stretches of a text that repeat a word sequence over and over, and texts without them.

A run is a stretch of consecutive words with smallest period ``q`` that is at least
``min_length`` words and ``min_exponent`` periods long and that no neighbouring word
extends.  Such loops come from broken scrapers and from degenerate generated text.

The words of many texts form one sequence with a suffix array; texts never share
symbols, so no match crosses them.  Prefix doubling ranks only what is still tied
and keeps the ranks of every doubling, which then answer how far two places agree,
forwards and backwards.  In every interval of suffixes that share exactly ``d``
words, each member outside the largest child is tested: if the suffix ``d`` words
on, or back, lies in the interval too, two equal stretches of ``d`` words adjoin.
Each such square is rotated to the left as far as it goes, which gives a run.

A text in which no stretch of a few words occurs twice can't hold a run, so most
texts are settled by one pass over hashes.  Defined results: null and empty texts
have no words and no runs; words are compared byte by byte; repeated rows and ids
are treated each by itself; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.workers import ship_package

SCHEMA = "id long, runs array<struct<start:long,length:long,period:long>>, text string"


def _suffix_names(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all stretches of 1, 2, 4, ... symbols, until every one is unique.

    A rank is the place of the first equal stretch in sorted order, so the last
    array is the inverse suffix array.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    fresh = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]])
    name = np.empty(n, np.int64)
    name[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    tied = order[~(fresh & np.append(fresh[1:], True))]
    names, size = [name], 1
    while len(tied):
        after = tied + size
        second = np.where(after < n, name[np.minimum(after, n - 1)] + 1, 0)
        first = name[tied]
        order = np.lexsort((second, first))
        tied, first, second = tied[order], first[order], second[order]
        new_group = np.concatenate([[True], first[1:] != first[:-1]])
        fresh = new_group | np.concatenate([[True], second[1:] != second[:-1]])
        here = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(new_group, here, 0))
        part_start = np.maximum.accumulate(np.where(fresh, here, 0))
        name = name.copy()
        name[tied] = first + part_start - group_start
        names.append(name)
        tied, size = tied[~(fresh & np.append(fresh[1:], True))], size * 2
    return names


def _agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from ``a`` and ``b`` on (``step`` 1), or just before them (``step`` -1)."""
    n, a, b = len(names[0]), a.copy(), b.copy()
    total = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 2**level
        x, y = (a, b) if step > 0 else (a - size, b - size)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        same = inside & (names[level][np.where(inside, x, 0)] == names[level][np.where(inside, y, 0)])
        moved = same * size
        a, b, total = a + step * moved, b + step * moved, total + moved
    return total


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where neighbouring suffixes share something, with the first and last suffix that share as much."""
    at = np.flatnonzero(shared > 0)
    minima = [shared]
    while len(minima[-1]) > 2 ** (len(minima) - 1) and minima[-1].any():
        half = 2 ** (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    low, high = at.copy(), at + 1
    for level in range(len(minima) - 1, -1, -1):
        least, size = minima[level], 2**level
        if not len(least):
            continue
        back = low - size
        low = np.where((back >= 0) & (least[np.clip(back, 0, len(least) - 1)] >= shared[at]), back, low)
        high = np.where((high + size <= len(shared)) & (least[np.clip(high, 0, len(least) - 1)] >= shared[at]), high + size, high)
    return at, low, high


def _squares(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares whose next word breaks the period."""
    inverse = names[-1]
    n = len(inverse)
    suffixes = np.empty(n, np.int64)
    suffixes[inverse] = np.arange(n)
    shared = _agreement(names, suffixes[:-1], suffixes[1:], 1)
    at, low, high = _intervals(shared)
    if not len(at):
        return at, at
    depth = shared[at]
    order = np.lexsort((at, depth, low))
    at, low, high, depth = at[order], low[order], high[order], depth[order]
    head = np.concatenate([[True], (low[1:] != low[:-1]) | (depth[1:] != depth[:-1])])
    tail = np.append(head[1:], True)
    # Children of an interval: one from its start to the first place, and one after each place.
    owner = np.cumsum(head) - 1
    starts = np.concatenate([low[head], at + 1])
    ends = np.concatenate([at[head] + 1, np.where(tail, high + 1, np.append(at[1:], 0) + 1)])
    owners = np.concatenate([np.arange(head.sum()), owner])
    first = np.flatnonzero(head)
    sizes = ends - starts
    by_size = np.lexsort((-sizes, owners))
    smaller = by_size[np.concatenate([[False], owners[by_size][1:] == owners[by_size][:-1]])]
    sizes, starts, interval = sizes[smaller], starts[smaller], first[owners[smaller]]
    rank = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    interval = np.repeat(interval, sizes)
    place, d, low, high = suffixes[rank], depth[interval], low[interval], high[interval]
    found = []
    for left, other in ((place, place + d), (place - d, place - d)):
        inside = (other >= 0) & (other < n)
        partner = inverse[np.where(inside, other, 0)]
        hit = inside & (partner >= low) & (partner <= high)
        found.append(np.stack([left[hit], d[hit]]))
    start, period = np.concatenate(found, axis=1)
    follow = start + 2 * period
    ends_here = (follow >= n) | (names[0][np.minimum(follow, n - 1)] != names[0][np.minimum(follow - period, n - 1)])
    return start[ends_here], period[ends_here]


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Start, length and smallest period of every run in one sequence, by start, then period."""
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    names = _suffix_names(symbols)
    start, period = _squares(names)
    end = start + 2 * period
    start = start - _agreement(names, start, start + period, -1)
    long_enough = end - start >= np.maximum(min_length, min_exponent * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    runs = np.stack([start, end - start, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _least_repeat(min_length: int, min_exponent: int) -> int:
    """The words that any run shares with itself one period on, at least."""
    return min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 1))


def _collapse(min_length: int, min_exponent: int):
    repeat = _least_repeat(min_length, min_exponent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            data, offsets = words.utf8(part.column("text"))
            starts, ends, ranges = words.word_spans(data, offsets)
            hashes = words.span_hashes(data, starts, ends)
            values, owners = words.runs(hashes, ranges, repeat, whole_if_short=False)
            keys = np.sort((owners.astype(np.uint64) << np.uint64(54)) | (values >> np.uint64(10)))
            looped = np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(54)).astype(np.int64)
            counts = np.diff(ranges)
            doc = np.repeat(looped, counts[looped])
            sizes = counts[looped]
            place = np.repeat(ranges[looped] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(doc))
            runs = find_runs(words.mix(hashes[place] ^ words.mix(doc.astype(np.uint64) + np.uint64(1))), min_length, min_exponent)
            gone = np.zeros(len(hashes) + 1, np.int64)
            first = place[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
            np.add.at(gone, first + runs[:, 2], 1)
            np.add.at(gone, first + runs[:, 1], -1)
            gone = np.cumsum(gone) > 0
            run_ranges = np.searchsorted(first, ranges)
            body, texts = data.tobytes(), []
            for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                kept = body[low:high].split()
                if run_ranges[i + 1] > run_ranges[i]:
                    kept = [kept[j] for j in np.flatnonzero(~gone[ranges[i] : ranges[i + 1]])]
                texts.append(b" ".join(kept))
            owner = np.searchsorted(ranges, first, "right") - 1
            fields = [pa.array(first - ranges[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(run_ranges.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "text"])
    return run


def collapse_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (word number, length, period) and ``text`` with one period of each run.

    The text's words are joined by single spaces; a word goes if any run holds it
    after the run's first period.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(_collapse(min_length, min_exponent), SCHEMA).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, min_length: int = 6, min_exponent: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_runs``, the run with most periods, and digests of all runs and of the collapsed text.

    The strongest run is null in texts without runs; of equally strong ones it is the first, then the one with the shorter period.
    """
    found = collapse_runs(docs, min_length, min_exponent, id_col, text_col)
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    found = found.withColumn("top", F.array_min(ranked))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
