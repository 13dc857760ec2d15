"""Count the tokens of texts as a SentencePiece model splits them, without shuffling words.

Texts are cut where no token of the model can reach across. The numbers of tokens of the most frequent pieces are broadcast in
one small table; a worker encodes any other piece when it first meets it and remembers the result.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spaces and the word behind them, or a line feed and the word behind it. The model reads a lower block as a space.
PIECE = re.compile(r"[ ▁]+[^ ▁\n]*|\n[^ ▁\n]*")
#: Longer pieces are rare and are encoded each time, so that memory stays bounded.
LONGEST = 64


def pieces(text: str) -> list[str]:
    """The pieces of a text, which the model reads with one more space in front; an empty text has none."""
    return PIECE.findall(" " + text) if text else []


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if texts may be cut into pieces for it; otherwise ``ValueError``."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    sample = " ½  ﬁ\n a "
    if any("\n" in t or "▁" in t.lstrip("▁") for t in tokens) or loaded.normalize(sample) != "▁" + sample.replace(" ", "▁"):
        raise ValueError("the model changes texts before it splits them, or has tokens that reach across words")
    return loaded


class PieceLengths(dict):
    """Number of tokens of each piece. Pieces that the table lacks are encoded, and up to ``remembered`` are remembered."""

    def __init__(self, model: bytes, remembered: int = 1 << 18):
        self.model = load_model(model)
        self.opening = len(self.model.encode("\n"))
        self.recall = lru_cache(remembered)(self.encoded)

    def encoded(self, piece: str) -> int:
        # no token holds a line feed, so one in front keeps the piece from merging with the start of the text
        return len(self.model.encode("\n" + piece)) - self.opening

    def __missing__(self, piece: str) -> int:
        return self.recall(piece) if len(piece) <= LONGEST else self.encoded(piece)


@lru_cache(1)
def worker_lengths(model: bytes) -> PieceLengths:
    """The lengths that a worker process keeps from task to task."""
    return PieceLengths(model)


def most_counted(counts: Counter, size: int) -> Counter:
    """At most ``size`` entries, all reduced by the largest count left out. Counts stay short by less than total / ``size``."""
    if len(counts) <= size:
        return counts
    cut = heapq.nlargest(size + 1, counts.values())[-1]
    return Counter({piece: count - cut for piece, count in counts.items() if count > cut})


def frequent_pieces(docs: DataFrame, size: int = 1 << 16, size_per_task: int = 1 << 12) -> list[str]:
    """Up to ``size`` of the most frequent pieces in all texts.

    Every task sends a summary of at most ``size_per_task`` pieces, and only the summaries are added up. A piece that makes up
    more than 1 / ``size_per_task`` of a task's texts is always in its summary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(pieces(text.as_py() or ""))
                if len(counts) > 16 * size_per_task:
                    counts = most_counted(counts, 4 * size_per_task)
        kept = {p: c for p, c in most_counted(counts, size_per_task).items() if len(p) <= LONGEST}
        yield pa.RecordBatch.from_pydict({"piece": pa.array(kept.keys(), pa.string()), "times": pa.array(kept.values(), pa.int64())})

    summaries = docs.select("text").mapInArrow(run, "piece string, times long")
    most = summaries.groupBy("piece").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "piece").limit(size)
    return [row.piece for row in most.collect()]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of UTF-8 bytes and of tokens of every text.

    ``docs`` needs doc_id and text; other columns are ignored. ``model_path`` names a SentencePiece model file that the driver
    can read. Returns (doc_id, n_bytes, n_tokens), without tokens that mark the begin or end; null and empty texts have 0.
    Texts are counted alone, so repeated rows give equal results; an empty table gives an empty one.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    lengths = PieceLengths(model)
    shared = docs.sparkSession.sparkContext.broadcast((model, {p: lengths[p] for p in frequent_pieces(docs)}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = shared.value
        lengths = worker_lengths(model)
        lengths.update(frequent)
        for batch in batches:
            counts = [sum(map(lengths.__getitem__, pieces(text.as_py() or ""))) for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The model is piece_bpe_32k.model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
