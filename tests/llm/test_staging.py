"""Marks that tell which rows need to be shuffled, and portions of long texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import phrases, substrings
from strata.llm.staging import text_portions, with_marks


def test_every_wanted_row_is_marked_and_few_others(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), F.col("id"), F.lit("text").alias("text"))
    found = with_marks(rows, "key", rows.where("id % 100 = 3").select("key"), bits=20)
    assert found.columns == ["key", "id", "text", "marked"] and found.count() == 20_000
    marked = {r.id for r in found.where("marked").collect()}
    assert set(range(3, 20_000, 100)) <= marked and len(marked) < 230
    assert not found.where("marked is null").count()
    assert with_marks(rows, "key", rows.limit(0)).where("marked").isEmpty()


def test_text_portions_hold_few_bytes_and_lose_no_row():
    texts = [b"a" * 60, None, b"b" * 30, b"c" * 20, b"d" * 500, b"", b"e" * 99]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(7)), "text": pa.array(texts, pa.binary())})
    parts = [part.to_pydict() for part in text_portions(batch, 100)]
    assert [part["doc_id"] for part in parts] == [[0, 1, 2], [3], [4], [5, 6]]
    assert [text for part in parts for text in part["text"]] == texts
    assert list(text_portions(batch.slice(0, 0))) == []


def test_long_texts_leave_the_search_in_small_batches(monkeypatch):
    """A batch of results as long as all its texts would need as much memory again, in both processes of a task."""
    sizes = []

    class Rows:
        def mapInArrow(self, run, schema):
            texts = pa.array([b"x%07d" % i * 250_000 for i in range(6)], pa.binary())
            spans = pa.nulls(6, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
            batch = pa.RecordBatch.from_pydict({"doc_id": list(range(6)), "text": texts, "spans": spans})
            sizes.extend(out.nbytes for out in run(iter([batch])))

    for module, operator in ((substrings, substrings.without_repeated_strings), (phrases, phrases.without_repeated_passages)):
        monkeypatch.setattr(module, "repeated_spans", lambda *args, **options: None)
        monkeypatch.setattr(module, "beside_spans", lambda *args: Rows())
        operator(None)
    assert len(sizes) == 6 and max(sizes) < 5 << 20


def test_strings_of_a_large_group_are_ordered_in_little_memory():
    """The order may take a few times the memory of the strings' starts, not of every byte and all its hashes."""
    rng = np.random.default_rng(7)
    phrase = rng.integers(97, 123, 1200, dtype=np.uint8)
    segments = [phrase[at : at + 560] for at in rng.integers(0, 640, 2000)]
    tracemalloc.start()
    runs = substrings.repeated_intervals(segments, np.ones(2000, np.int64), 400, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(runs) >= 2000 and peak < 45 * 2000 * 560
