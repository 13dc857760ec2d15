"""Find every fixed-length window of a corpus that also occurs elsewhere, without shuffling all windows.

A text is a sequence of symbols (bytes or words). Of the short grams inside a window the one with the smallest hash is its
anchor; equal windows have equal anchors at equal distances. Consecutive windows with one anchor form a segment, and only
segments whose anchor occurs again can hold repeated windows. Equal segments are settled by counting. Where an anchor has
different segments, one text of each is fetched and a solver compares their windows. Where a very common phrase has too many
different segments for one task, their windows are hashed and counted instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import map_groups, text_portions, with_marks, written

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)
#: Longer texts are cut into pieces that overlap by one window less a symbol, so every window lies in one piece.
PIECE = 1 << 20


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` symbols."""
    runs, done, power = codes.astype(np.uint64), 1, _BASE
    parts: list[tuple[int, np.ndarray]] = []
    wanted = size
    while True:
        if wanted & done:
            parts.append((done, runs))
        if 2 * done > size:
            break
        runs = runs[:-done] * np.uint64(power) + runs[done:]
        power, done = power * power % (1 << 64), 2 * done
    total, length = parts[-1][1], parts[-1][0]
    for width, part in reversed(parts[:-1]):
        count = len(codes) - length - width + 1
        total = total[:count] * np.uint64(pow(_BASE, width, 1 << 64)) + part[length : length + count]
        length += width
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def _lowest(keys: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive keys."""
    done = 1
    while 2 * done <= span:
        keys, done = np.minimum(keys[:-done], keys[done:]), 2 * done
    return np.minimum(keys[: len(keys) - (span - done)], keys[span - done :]) if span > done else keys


@dataclass(frozen=True)
class Scheme:
    """How texts become symbols, the window length and the gram length, both in symbols."""

    codes: Callable[[bytes], np.ndarray]
    window: int
    gram: int

    def segments(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(anchor, content, first, last) of every segment: two hashes, and its first and last window's start."""
        for start in range(0, len(codes) - self.window + 1, PIECE):
            piece = codes[start : start + PIECE + self.window - 1]
            hashes = gram_hashes(piece, self.gram)
            # equal hashes: the leftmost gram counts
            keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
            places = (_lowest(keys, self.window - self.gram + 1) & _PLACE).astype(np.int64)
            edges = np.flatnonzero(np.diff(places, prepend=-1))
            anchors = hashes[places[edges]].view(np.int64).tolist()
            data, width = piece.tobytes(), piece.itemsize
            firsts, lasts = edges.tolist(), [*(edges[1:] - 1).tolist(), len(places) - 1]
            for anchor, a, b in zip(anchors, firsts, lasts):
                content = xxhash.xxh64_intdigest(data[a * width : (b + self.window) * width])
                yield anchor, content - (1 << 63), start + a, start + b


def row_key() -> Column:
    """Tells texts apart even if their ids are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def _segments(docs: DataFrame, scheme: Scheme) -> DataFrame:
    names = ["anchor", "content", "row", "doc", "first", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_portions(whole)):
            found = []
            for row, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found += [(a, c, row, doc, f, l) for a, c, f, l in scheme.segments(scheme.codes(text.as_py() or b""))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    # a missing id comes after all others
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select(row_key().alias("row"), order.alias("doc"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))


Solver = Callable[[list[np.ndarray], np.ndarray, np.ndarray], list[tuple[int, int, int, int]]]


def _counted(segments: DataFrame, scheme: Scheme) -> DataFrame:
    """What a solver finds in ``segments`` (anchor, content, doc, times, codes), from counts of single windows.

    No group is held in a task, however many segments share an anchor; each window costs a row.
    """
    kind = scheme.codes(b"x").dtype
    names = ["anchor", "content", "doc", "times", "at", "window"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                hashes = [gram_hashes(np.frombuffer(c.as_py(), kind), scheme.window) for c in part.column("codes")]
                sizes = [len(h) for h in hashes]
                own = [np.repeat(part.column(n).to_numpy(), sizes) for n in names[:4]]
                at = np.concatenate([np.arange(n) for n in sizes])
                columns = [*own, at, np.concatenate(hashes).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    each = written(segments.mapInArrow(run, ", ".join(f"{n} long" for n in names)), "windows")
    same = each.groupBy("anchor", "window").agg(F.min("doc").alias("source"), F.sum("times").alias("all"))
    same = written(same.where("all > 1").drop("all"), "repeated")
    found = each.join(same, ["anchor", "window"])
    in_order = Window.partitionBy("anchor", "content", "source").orderBy("at")
    found = found.withColumn("run", F.col("at") - F.row_number().over(in_order))
    found = found.groupBy("anchor", "content", "source", "run").agg(F.min("at").alias("from"), F.max("at").alias("to"))
    return found.select("anchor", "content", "from", "to", F.col("source").alias("doc"))


def repeated_spans(docs: DataFrame, scheme: Scheme, solve: Solver, earlier_only: bool, crowd: int = 4096) -> DataFrame:
    """Spans of repeated windows per text: (row, spans), spans being pairs of first and end symbol.

    A window counts if it also starts elsewhere, or with ``earlier_only`` if it starts in a document with a smaller id.
    ``solve`` gets the different segments around one anchor, with the smallest document and the number of occurrences
    of each. It returns (segment, first window, last window, smallest document) for runs of windows that occur at
    least twice in all. Anchors with more than ``crowd`` different segments are settled by counting their windows.
    """
    each = written(_segments(docs, scheme), "segments")
    again = each.groupBy("anchor").agg(F.count("*").alias("times"), F.min("doc").alias("lo"), F.max("doc").alias("hi"))
    again = again.where("lo < hi" if earlier_only else "times > 1").select("anchor")
    # written first: an aggregate inside the join's stage would keep a frequent anchor in one task
    again = written(again, "anchors")
    each = written(each.join(again, "anchor"), "recurring")

    place = F.min(F.struct("row", "first", "last")).alias("place")
    contents = each.groupBy("anchor", "content").agg(F.min("doc").alias("doc"), F.count("*").alias("times"), place)
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"))
    contents = written(contents.join(kinds, "anchor"), "contents")
    span = F.col("place.last") - F.col("place.first")
    settled = contents.where("kinds = 1").select("anchor", "content", F.lit(0).cast("long").alias("from"), span.alias("to"), "doc")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "doc", "times"]
        for batch in batches:
            for text, items in zip(batch.column("text"), batch.column("wanted")):
                codes, found = scheme.codes(text.as_py()), items.as_py()
                data = [codes[i["first"] : i["last"] + scheme.window].tobytes() for i in found]
                columns = [pa.array([i[n] for i in found], pa.int64()) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], [*names, "codes"])

    texts = docs.select(row_key().alias("row"), F.col("text").cast("binary").alias("text"))

    def fetched(chosen: DataFrame) -> DataFrame:
        wanted = F.collect_list(F.struct("anchor", "content", "doc", "times", "place.first", "place.last")).alias("wanted")
        needed = with_marks(texts, "row", chosen.select("place.row")).where("marked")
        rows = needed.join(chosen.groupBy(F.col("place.row").alias("row")).agg(wanted), "row").select("text", "wanted")
        return rows.mapInArrow(fetch, "anchor long, content long, doc long, times long, codes binary")

    kind = scheme.codes(b"x").dtype

    def compare(group: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        runs = solve([np.frombuffer(c, kind) for c in group["codes"]], group["doc"], group["times"])
        if not runs:
            return None
        segment, first, last, doc = np.array(runs, np.int64).T
        return {"anchor": group["anchor"][segment], "content": group["content"][segment], "from": first, "to": last, "doc": doc}

    few = fetched(contents.where(F.col("kinds").between(2, crowd)))
    settled = settled.union(map_groups(few, ["anchor"], compare, "anchor long, content long, from long, to long, doc long"))
    many = contents.where(F.col("kinds") > crowd)
    if not many.isEmpty():
        settled = settled.union(_counted(fetched(many), scheme))
    runs = written(settled, "runs").withColumnRenamed("doc", "source")
    covered = each.join(runs, ["anchor", "content"])
    if earlier_only:
        covered = covered.where("source < doc")
    spans = F.struct((F.col("first") + F.col("from")).alias("a"), (F.col("first") + F.col("to") + scheme.window).alias("b"))
    return written(covered.groupBy("row").agg(F.collect_set(spans).alias("spans")), "spans")


def beside_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, spans) of every document; texts without spans are not shuffled, and have null."""
    rows = docs.select(row_key().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    rows = with_marks(rows, "row", spans)
    cut = rows.where("marked").join(spans, "row", "left").select("doc_id", "text", "spans")
    return cut.unionByName(rows.where("not marked").select("doc_id", "text"), allowMissingColumns=True)


def kept_mask(size: int, spans: list[dict[str, int]] | None) -> np.ndarray:
    """Which of ``size`` symbols lie in no span."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        change[span["a"]] += 1
        change[span["b"]] -= 1
    return np.cumsum(change[:-1]) == 0


def equal_windows(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Class of every window (equal hashes, equal class) and the segment each one is in."""
    classes = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    return classes, np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])


def runs_of(source: np.ndarray, segment: np.ndarray, counts: bool | np.ndarray = True) -> list[tuple[int, int, int, int]]:
    """Runs of adjacent windows of a segment that count and have the same source, as a solver returns them."""
    value = np.where(counts, source, -1)
    new = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (segment[1:] != segment[:-1])])
    ends = np.r_[new[1:], len(value)] - 1
    offset = np.searchsorted(segment, segment[new])
    return [(int(segment[a]), int(a - o), int(b - o), int(value[a])) for a, b, o in zip(new, ends, offset) if value[a] != -1]
