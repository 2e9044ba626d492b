"""Passages that repeat themselves over and over, found and cut to one period.

A run is a stretch of words in which every word equals the one a fixed number of words before
it, and that goes on for two periods or more.  Runs are found with an enhanced suffix array,
without building the tree of its intervals:

1. The words of several texts are laid end to end.  A word of one text equals none of another,
   so one suffix array, built by doubling, serves them all.
2. An entry of the LCP array says that the suffixes on either side of it, up to the next
   smaller entries, agree in ``depth`` words and no more.  For each suffix of the smaller side
   the inverse array tells whether the suffix ``depth`` words before or after it is on the other
   side.  If so, the same ``depth`` words stand there twice in a row, and the repetition ends.
3. Each such square is rotated to the left as long as its words allow, which gives the run.  Squares
   of several periods of one run end where it ends, and are merged into it.

Only the smaller sides are looked at, so n words take n log n steps, however repetitive.

Defined cases: a null text has no words; texts of any length are searched whole; rows may repeat
and ``doc_id`` may be null; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.llm.batches import by_text_size

MIN_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixArray:
    """``order``: suffixes sorted; ``rank``: the place of each; ``lcp``: agreement with the one before."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        rank = np.zeros(size + 1, np.int64)
        rank[size] = -1
        places, keys = np.arange(size), symbols[self.order]
        # After each doubling: the ranks by that many symbols, and which places still tie with
        # the place before them.
        ranks, ties = [], []
        while True:
            new = np.diff(keys, prepend=-1) != 0
            rank = rank.copy()
            rank[self.order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            ranks.append(rank)
            ties.append(places[~new])
            tied = ~new | ~np.append(new[1:], True)
            if not tied.any():
                break
            places = places[tied]
            suffixes = self.order[places]
            beyond = np.minimum(suffixes + (1 << (len(ranks) - 1)), size)
            keys = rank[suffixes] * (size + 1) + rank[beyond] + 1
            sorting = np.argsort(keys, kind="stable")
            self.order[places], keys = suffixes[sorting], keys[sorting]
        self.rank = rank[:size]
        self.lcp = np.zeros(size + 1, np.int64)
        for level in reversed(range(len(ranks))):
            at = ties[level]
            a, b = self.order[at - 1] + self.lcp[at], self.order[at] + self.lcp[at]
            self.lcp[at] += (ranks[level][a] == ranks[level][b]) * (1 << level)


def nearest(values: np.ndarray, at: np.ndarray, step: int, stops) -> np.ndarray:
    """For each place ``at``, the nearest one in direction ``step`` whose value ``stops`` there.

    A place that doesn't stop is left for the one it has found itself.
    """
    found = np.arange(len(values)) + step
    active = at
    while len(active):
        active = active[~stops(values[found[active]], values[active])]
        found[active] = found[found[active]]
    return found[at]


def squares(array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """First word and half length of every square that the word after it doesn't continue."""
    lcp, size = array.lcp, len(array.order)
    at = np.flatnonzero(lcp)
    low, high = nearest(lcp, at, -1, np.less), nearest(lcp, at, 1, np.less_equal)
    lower_side = at - low <= high - at
    begin, end = np.where(lower_side, low, at), np.where(lower_side, at, high)
    other_begin, other_end = np.where(lower_side, at, low), np.where(lower_side, high, at)
    counts = end - begin
    interval = np.repeat(np.arange(len(at)), counts)
    suffix = array.order[np.arange(len(interval)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)]
    depth = lcp[at][interval]
    starts, halves = [], []
    for partner in (suffix + depth, suffix - depth):
        inside = np.flatnonzero((partner >= 0) & (partner < size))
        place = array.rank[partner[inside]]
        of = interval[inside]
        hit = inside[(place >= other_begin[of]) & (place < other_end[of])]
        starts.append(np.minimum(suffix[hit], partner[hit]))
        halves.append(depth[hit])
    return np.concatenate(starts), np.concatenate(halves)


def rotated(symbols: np.ndarray, start: int, period: int) -> int:
    """How far to the left the period holds."""
    reach = 64
    while start:
        low = max(start - reach, 0)
        breaks = np.flatnonzero(symbols[low:start] != symbols[low + period:start + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        start, reach = low, 2 * reach
    return 0


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period."""
    starts, halves = squares(SuffixArray(symbols))
    # Most squares of natural text are a word said twice: drop those that can't be long enough.
    for step in range(1, min_length - 1):
        short = 2 * halves + step <= min_length
        before = np.maximum(starts - step, 0)
        kept = ~short | ((starts >= step) & (symbols[before] == symbols[before + halves]))
        starts, halves = starts[kept], halves[kept]
    runs = defaultdict(list)
    for half, start in sorted(zip(halves.tolist(), starts.tolist())):
        end = start + 2 * half
        if not any(half % period == 0 and start >= first for first, period in runs[end]):
            runs[end].append((rotated(symbols, start, half), half))
    return sorted((first, end - first, period) for end, found in runs.items() for first, period in found)


def collapse_runs(documents: DataFrame, min_length: int = MIN_WORDS) -> DataFrame:
    """``doc_id, runs, text``: the runs of every text, and its words without their repetitions.

    Of each run the first period stays.  The words that stay are joined by one space.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            words = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            ends = np.cumsum([len(own) for own in words])
            every = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode()
            symbols = every.indices.to_numpy().astype(np.int64)
            symbols += len(every.dictionary) * np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
            runs = [[] for _ in words]
            for start, length, period in find_runs(symbols, min_length):
                text = int(np.searchsorted(ends, start, "right"))
                runs[text].append((start - int(ends[text]) + len(words[text]), length, period))
            for own, found in zip(words, runs):
                if found:
                    kept = np.ones(len(own), bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    own[:] = [own[i] for i in np.flatnonzero(kept)]
            lists = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            fields = [(name, pa.int64()) for name in ("start", "length", "period")]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lists, pa.list_(pa.struct(fields))),
                 pa.array([b" ".join(own) for own in words], pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(collapse, f"doc_id long, runs {RUNS}, text string"))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text left.

    Of equally long runs the first counts, and of those the one with the smaller period.
    ``exponent_milli`` is how many periods it has, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (collapse_runs(documents)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
