"""Find passages that repeat themselves word by word, and keep only their first period.

A run is a stretch of words that equals itself when moved by its period. The first phase of Baier's suffix sorter groups the
suffixes of a text by their longest Lyndon word, which gives the Lyndon array at once; it is done for the order of the words
and for the reverse order. Every run holds one of these Lyndon words as its period under one of the two orders. Extending
the words by the longest common extensions to both sides yields all runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.repeats import gram_hashes

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_array(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position; the end of the text sorts first.

    A group holds suffixes that start with the same Lyndon word, and takes a range of the order of all suffixes, by whose
    start it is named. Groups are closed from the last to the first. When one is closed its words are final, and they extend
    the words that end in front of them: the suffixes there move behind the rest of their group, the more copies of the word
    follow, the further.
    """
    size = len(codes)
    ends = np.cumsum(np.bincount(codes))
    starts = np.concatenate([[0], ends[:-1]])
    group = starts[codes].tolist()
    by_group = np.argsort(codes, kind="stable").tolist()
    members = {a: by_group[a:b] for a, b in zip(starts.tolist(), ends.tolist()) if b > a}
    end_of = {a: a + len(m) for a, m in members.items()}
    start_of = {b: a for a, b in end_of.items()}
    length = [1] * size
    before, after = list(range(-1, size)), list(range(1, size + 2))  # neighbours among suffixes in open groups
    end = size
    while end:
        closed = start_of[end]
        copies: dict[int, int] = {}
        for i in members.pop(closed):
            if group[i] == closed:
                left, right = before[i], after[i]
                after[left], before[right] = right, left
                word = length[i]
                if left >= 0:
                    copies[left] = copies.get(left, 0) + 1
        moves = defaultdict(list)
        for i, count in copies.items():
            moves[count, group[i]].append(i)
        for count, old in sorted(moves, reverse=True):
            moved = moves[count, old]
            top = end_of[old]
            new = top - len(moved)
            for i in moved:
                group[i] = new
                length[i] += count * word
            if new > old:
                end_of[old], start_of[new] = new, old
            members[new], end_of[new], start_of[top] = moved, top, new
        end = closed
    return np.array(length)


def common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays share."""
    size, done, block = min(len(a), len(b)), 0, 16
    while done < size:
        stop = min(done + block, size)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, block = stop, 2 * block
    return size


def runs_of_words(codes: np.ndarray, periods: int, shortest: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``shortest`` symbols and ``periods`` periods (3 or more)."""
    found = set()
    for ranks in (codes, codes.max() - codes):
        length = lyndon_array(ranks)
        place = np.arange(len(codes))
        follower = np.minimum(place + length, len(codes) - 1)
        # with three periods or more, the Lyndon word occurs whole at least twice in a row
        roots = np.flatnonzero((place + 2 * length <= len(codes)) & (length[follower] == length))
        reached: dict[int, int] = {}
        for i, period in zip(roots.tolist(), length[roots].tolist()):
            if i + period < reached.get(period, 0):
                continue  # inside the stretch that was extended before
            start = i - common_prefix(codes[:i][::-1], codes[: i + period][::-1])
            end = i + period + common_prefix(codes[i:], codes[i + period :])
            reached[period] = end
            if end - start >= max(shortest, periods * period):
                found.add((start, end - start, period))
    return found


def repeating_stretches(codes: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches covered by runs of ``window`` symbols that occur more than once in ``codes``."""
    if len(codes) <= window:
        return
    _, which, times = np.unique(gram_hashes(codes, window), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > window)
        firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
        yield from zip(firsts.tolist(), (lasts + window).tolist())


def text_runs(words: list[bytes], periods: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of words, by start and period.

    Moved by one period, a run still overlaps itself by ``shortest - shortest // periods`` words or more. So each of its words
    lies in a window of that many words that the text holds twice, and the search can skip everything between such windows.
    """
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    found = []
    for start, end in repeating_stretches(codes, shortest - shortest // periods):
        part = np.unique(codes[start:end], return_inverse=True)[1]
        found += [(start + at, length, period) for at, length, period in runs_of_words(part, periods, shortest)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeated_periods(docs: DataFrame, periods: int = 4, shortest: int = 6) -> DataFrame:
    """Find all runs of at least ``periods`` periods (3 or more) and ``shortest`` words, and keep their first period.

    ``docs`` needs doc_id and text; other columns are ignored. Words are separated by ASCII white space. Returns (doc_id, runs,
    kept): the runs by start and period, with word numbers from 0, and the words left, joined by one space, as UTF-8. A word
    goes if any run holds it behind that run's first period. Null and empty texts have no runs and keep nothing. Texts are
    judged alone, so repeated rows give equal results; an empty table gives an empty one.
    """
    if periods < 3:
        raise ValueError("runs of fewer than three periods are not supported")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                runs = text_runs(words, periods, shortest)
                if runs:
                    covered = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        covered[start + period] += 1
                        covered[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(found, _RUNS_ARROW), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "kept"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, runs {RUNS}, kept binary")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the run with most periods, and digests of all runs and of the words left.

    Among runs with equally many periods the one that starts first counts, then the one with the shortest period.
    """
    cut = without_repeated_periods(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return cut.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
