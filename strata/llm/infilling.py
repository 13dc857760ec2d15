"""Rearrange documents so that a language model learns to fill in their middle.

A document is cut into prefix, middle and suffix at line ends, and the middle moves to the end behind a marker. The line ends
are kept in a compressed set of offsets in the style of Roaring bitmaps, which finds the offset of any line by its number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LOW = (1 << 16) - 1


class ArrayContainer:
    """The values themselves, for few of them."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class BitmapContainer:
    """One bit for each possible value, for many scattered ones."""

    BYTES = (1 << 16) // 8

    def __init__(self, values: np.ndarray):
        bits = np.zeros(1 << 16, bool)
        bits[values] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.upto, rank, side="right"))
        ahead = rank - int(self.upto[word - 1]) if word else rank
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[ahead])


class RunContainer:
    """First values of stretches of consecutive values, for long stretches."""

    def __init__(self, values: np.ndarray):
        heads = np.flatnonzero(np.diff(values, prepend=-2) > 1)
        self.first = values[heads].astype(np.uint16)
        self.before = heads

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


def container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending values under 65,536."""
    runs = 1 + np.count_nonzero(np.diff(values) > 1)
    kinds = [(2 * len(values), ArrayContainer), (BitmapContainer.BYTES, BitmapContainer), (4 * runs, RunContainer)]
    return min(kinds, key=lambda kind: kind[0])[1](values)


class OffsetSet:
    """Ascending offsets in containers of 65,536 possible values, with the number of offsets before each container."""

    def __init__(self, offsets: np.ndarray):
        keys = offsets >> 16
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys = keys[heads]
        self.before = heads
        self.containers = [container(part & _LOW) for part in np.split(offsets, heads[1:])] if len(offsets) else []
        self.size = len(offsets)

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        return (int(self.keys[at]) << 16) + self.containers[at].select(rank - int(self.before[at]))


def line_ends(text: str) -> OffsetSet:
    """Offsets in code points behind each line; the last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord("\n")) + 1
    if text and not text.endswith("\n"):
        ends = np.append(ends, len(text))
    return OffsetSet(ends)


@dataclass(frozen=True)
class Infilling:
    """How documents are rearranged: the percentage that is, how much of it has its suffix first, and a seed."""

    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    def arrange(self, doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        """(lines, form, code points of the prefix, of the middle, new text)."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, other, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        ends = line_ends(text)
        if not text or chance % 100 >= self.rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
            return ends.size, "plain", None, None, text
        cuts = sorted((one % (ends.size + 1), other % (ends.size + 1)))
        start, end = (ends.select(lines - 1) if lines else 0 for lines in cuts)
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < self.suffix_first:
            return ends.size, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return ends.size, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Move the middle of documents behind their prefix and suffix.

    ``docs`` needs doc_id and text; other columns are ignored. Returns (doc_id, n, form, prefix_chars, middle_chars, output).
    n counts the lines. The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain: the text as it was,
    if it is null or empty, holds one of the markers, or isn't drawn. Cuts and form depend on the id and the seed alone, so
    reruns agree and repeated rows are rearranged alike; a missing id counts as one more id. An empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [how.arrange(i, text.as_py() or "") for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
    )


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts and form of every document, with digests of its rearranged text and of the text restored from that."""
    moved = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
