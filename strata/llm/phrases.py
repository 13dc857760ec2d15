"""Remove passages that an earlier document already holds, located by automata of repeated phrases.

Segments of documents whose inner phrase recurs are compared to confirm which passages repeat. The confirmed passages of a
phrase are compiled into an Aho-Corasick automaton; there is one automaton, a shard, for each phrase, and the documents'
segments around that phrase are streamed through it to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.repeats import Scheme, beside_spans, equal_windows, gram_hashes, kept_mask, repeated_spans, runs_of
from strata.llm.staging import text_portions

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code for each word."""
    words = text.split()
    return np.fromiter(map(_hash, words), np.uint64, len(words))


def locate(segments: list[np.ndarray], docs: np.ndarray, window: int) -> list[tuple[int, int, int, int]]:
    """Occurrences of repeated passages in word sequences: (segment, first window, last window, smallest document)."""
    classes, owner = equal_windows([gram_hashes(s, window) for s in segments])
    smallest = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, classes, docs[owner])
    words = np.unique(np.concatenate(segments), return_inverse=True)[1]
    starts = np.cumsum([0, *map(len, segments)]).tolist()
    letters = [tuple(words[a:b].tolist()) for a, b in zip(starts, starts[1:])]

    passages = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for segment, first, last, doc in runs_of(smallest[classes], owner):
        passage = letters[segment][first : last + window]
        passages.add_word(passage, (len(passage), min(doc, passages.get(passage, (0, doc))[1])))
    passages.make_automaton()
    return [
        (segment, end + 1 - size, end + 1 - window, doc)
        for segment, text in enumerate(letters)
        for end, (size, doc) in passages.iter(text)
    ]


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start in a document with a smaller id.

    ``docs`` needs doc_id and text; other columns are ignored. Returns (doc_id, n_words, n_removed, kept): the words left,
    joined by one space, as UTF-8. Passages are judged on the input, not on what is left. Null texts have no words.
    Documents without id come after all others and keep what they share among themselves; so do rows that repeat an id.
    An empty table gives an empty result.
    """
    scheme = Scheme(word_codes, window, min(8, window))
    spans = repeated_spans(docs, scheme, lambda segments, first, times: locate(segments, first, window), earlier_only=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_portions(whole)):
            found = []
            for text, gone in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or b"").split()
                if (gone := gone.as_py()) is None:
                    found.append((len(words), 0, b" ".join(words)))
                else:
                    kept = np.flatnonzero(kept_mask(len(words), gone)).tolist()
                    found.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])))
            total, removed, kept = zip(*found) if found else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return beside_spans(docs, spans).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left, for every document."""
    cut = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
