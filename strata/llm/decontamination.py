"""Find benchmark passages in training documents with spaced seeds.

A seed is a window of words of which a fixed mask ignores some, so a passage with substituted words still shares seeds
with its source. Seeds of documents are looked up among the seeds of the benchmark; around each hit the aligned words are
compared, and a stretch that agrees in most words is an overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Positions of a window of words that each seed looks at. Wherever a fifth of the words of a stretch of 8 to 16 is
#: substituted, at least one seed is left whole.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7), (0, 1, 2, 3, 4))
#: Words of the longest window. Shorter items have one seed, all their words, and must occur as they are.
SPAN = 8
_WORD = re.compile(r"\w+")
#: Thai, Lao, Myanmar, Khmer, Japanese and Chinese letters: words are written without spaces between them.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD_OR_LETTER = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")


def _words(text: str | None) -> list[str]:
    """Words without case and punctuation, so that passages in decorated or upper-case text are found.

    In scripts that don't separate words every letter counts as one.
    """
    text = (text or "").casefold()
    spaced = text.isascii() or not _ANY_UNSPACED.search(text)
    return (_WORD if spaced else _WORD_OR_LETTER).findall(text)


class SeedIndex:
    """The seeds of some benchmark items, and the search for overlaps of a text with them."""

    def __init__(self, items: list[tuple[int | None, str]], stretch: int, agreeing: float):
        self.stretch, self.agreeing = stretch, agreeing
        self.item_ids = [i for i, _ in items]
        words = [_words(text) for _, text in items]
        self.vocabulary: dict[str, int] = {}
        codes = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item] for item in words]
        self.starts = np.cumsum([0, *map(len, codes)])
        self.codes = np.array([c for item in codes for c in item], np.int64)
        self.factors = np.random.default_rng(11).integers(1, 2**62, SPAN, np.int64) | 1
        sizes = np.diff(self.starts)
        searched = [np.arange(a, b) for a, b in zip(self.starts, self.starts[1:]) if b - a >= SPAN]
        self.seeds = [self._seeds(m, np.concatenate([w[: len(w) - m[-1]] for w in searched])) for m in MASKS if searched]
        for size in np.unique(sizes[(sizes > 0) & (sizes < SPAN)]).tolist():
            self.seeds.append(self._seeds(tuple(range(size)), self.starts[:-1][sizes == size]))

    def _seeds(self, mask: tuple[int, ...], places: np.ndarray) -> tuple[tuple[int, ...], np.ndarray, np.ndarray]:
        """A mask, the hashes it gives at ``places`` in ascending order, and these places."""
        hashes = self._hash(self.codes, places, mask)
        order = np.argsort(hashes, kind="stable")
        return mask, hashes[order], places[order]

    def _hash(self, codes: np.ndarray, places: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
        return reduce(np.add, (codes[places + k] * self.factors[k] for k in mask))

    def overlaps(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """(item_id, first word in the text, words compared, words equal) of the best overlap with each item."""
        words = _words(text)
        if not words or not len(self.codes):
            return []
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        known, hits = codes > 0, []
        for mask, hashes, places in self.seeds:
            last = max(0, len(words) - mask[-1])
            at = np.flatnonzero(reduce(np.logical_and, (known[k : last + k] for k in mask)))
            if not len(at):
                continue
            found = self._hash(codes, at, mask)
            low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, "right")
            count = high - low
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = places[np.repeat(low, count) + within]
            item = np.searchsorted(self.starts, place, "right") - 1
            hits.append(np.stack([item, np.repeat(at, count) - (place - self.starts[item])], axis=1))
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in np.unique(np.concatenate(hits), axis=0).tolist() if hits else []:
            theirs = self.codes[self.starts[item] : self.starts[item + 1]]
            low, high = max(0, -shift), min(len(theirs), len(codes) - shift)
            size = min(self.stretch, len(theirs))
            if high - low < size:
                continue
            equal = np.concatenate([[0], np.cumsum(theirs[low:high] == codes[low + shift : high + shift])])
            stretches = equal[size:] - equal[:-size]
            top = int(stretches.argmax())
            needed = size if len(theirs) < SPAN else self.agreeing * size
            if stretches[top] >= needed and stretches[top] > best.get(item, (0, 0, 0))[2]:
                best[item] = (low + shift + top, size, int(stretches[top]))
        return [(self.item_ids[item], *found) for item, found in best.items()]


def _indexes(benchmark: DataFrame, stretch: int, agreeing: float, block_bytes: int) -> Iterator[SeedIndex]:
    """Seed indexes over blocks of the benchmark, each of at most about ``block_bytes`` of text."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield SeedIndex(block, stretch, agreeing)
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield SeedIndex(block, stretch, agreeing)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, stretch: int = 16, agreeing: float = 0.8, block_bytes: int = 4_000_000
) -> DataFrame:
    """List the overlaps of documents with benchmark items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Returns (doc_id, item_id,
    first_word, words, equal_words): the best stretch of each document and item that agrees in at least ``agreeing`` of
    ``stretch`` consecutive words, or of the whole item if that is shorter. Items of fewer than eight words must agree in all of
    them, so an item of one or two common words overlaps with many documents. Words are runs of letters and digits, compared
    without case; in scripts without spaces each letter is one. Null texts and items without words overlap with nothing. Every
    such overlap is found while ``stretch`` is 8 to 16 and ``agreeing`` at least 0.8; with lower values some have no seed.
    Repeated documents and items give repeated rows; empty tables give an empty result.

    The benchmark is the query set: it is sent to the tasks in blocks of bounded size, each of which meets all documents.
    """

    def search(index: SeedIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(d, *o) for d, t in zip(batch.column(0).to_pylist(), batch.column(1)) for o in index.overlaps(t.as_py())]
                names = ["doc_id", "item_id", "first_word", "words", "equal_words"]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        return rows.mapInArrow(run, "doc_id long, item_id long, first_word long, words long, equal_words long")

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return reduce(DataFrame.union, map(search, _indexes(benchmark, stretch, agreeing, block_bytes)))


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, stretch: int = 16, agreeing: float = 0.8, block_bytes: int = 4_000_000
) -> DataFrame:
    """The rows of ``docs``, unchanged, that overlap with no benchmark item."""

    def clean(rows: DataFrame, index: SeedIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = (t.as_py() for t in batch.column("text"))
                yield batch.filter(pa.array([t is None or not index.overlaps(t) for t in texts], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    return reduce(clean, _indexes(benchmark, stretch, agreeing, block_bytes), docs)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps of all documents with the benchmark table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
