"""Remove repeated byte strings, found by merging the suffix orders of text segments.

All suffixes of the segments around a recurring anchor are put in one order by iterative refinement: an order by the first
i blocks of bytes becomes one by i + 1 blocks when every suffix is placed by the block before it and then by its place in
the old order, which is how the Burrows-Wheeler transforms of shards are interleaved. Suffixes are never compared with each
other. After the last step suffixes with a common prefix of the full length form intervals; an interval with more than one
occurrence is a repeated string. The alphabet is blocks of bytes instead of single bytes, which needs fewer steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.repeats import Scheme, beside_spans, gram_hashes, kept_mask, repeated_spans, runs_of
from strata.llm.staging import text_portions


def byte_codes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def repeated_intervals(segments: list[np.ndarray], times: np.ndarray, length: int, block: int) -> list[tuple[int, int, int, int]]:
    """Runs of string starts whose ``length`` bytes occur at least twice, counting each segment ``times`` times.

    ``block`` must divide ``length``.
    """
    blocks = np.concatenate([gram_hashes(s, block) for s in segments])
    starts = np.array([len(s) - length + 1 for s in segments])
    owner = np.repeat(np.arange(len(segments)), starts)
    # a segment has length - block more blocks than starts
    place = np.arange(len(owner)) + owner * (length - block)
    # of all suffixes only those are ordered that a string's start, or the order of one, depends on
    interval = np.zeros(len(place), np.int64)
    for at in reversed(range(0, length, block)):
        # the block in front decides, then the place in the order so far
        front = np.unique(blocks[place + at], return_inverse=True)[1]
        interval = np.unique(front * (interval.max() + 1) + interval, return_inverse=True)[1]
    occurrences = np.bincount(interval, times[owner])
    return runs_of(np.zeros(len(owner), np.int64), owner, occurrences[interval] > 1)


def without_repeated_strings(docs: DataFrame, length: int = 400, block: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else, in any document.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are taken as UTF-8 bytes; null is empty. Occurrences may
    overlap, never cross documents, and are judged on the input. Returns (doc_id, n_bytes, n_removed, n_spans, kept): n_spans
    counts the maximal removed runs, kept holds the remaining bytes. Repeated rows are copies of each other, and missing ids
    make no difference. An empty table gives an empty result.
    """
    scheme = Scheme(byte_codes, length, min(32, length))
    spans = repeated_spans(docs, scheme, lambda parts, first, times: repeated_intervals(parts, times, length, block), earlier_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_portions(whole)):
            found = []
            for text, gone in zip(batch.column("text"), batch.column("spans")):
                data = text.as_py() or b""
                if (gone := gone.as_py()) is None:
                    found.append((len(data), 0, 0, data))
                else:
                    kept = kept_mask(len(data), gone)
                    left = np.frombuffer(data, np.uint8)[kept]
                    runs = np.count_nonzero(~kept[1:] & kept[:-1]) + int(not kept[0])
                    found.append((len(data), len(data) - len(left), runs, left.tobytes()))
            columns = zip(*found) if found else ((),) * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return beside_spans(docs, spans).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is left, for every document."""
    cut = without_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
