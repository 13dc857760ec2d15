"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its characters, a gated attention layer weighs the
passages, and the weighted mean representation is scored. Only document labels are needed: which passages matter is
learned from them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import written

PASSAGE_BYTES = 1024
#: Passages that are worked on at once, so that long texts need no more memory than short ones.
CHUNK = 4096
FEATURES = 256 + 64 + 1


def _byte_classes() -> np.ndarray:
    """Class of each byte: other marks, space, line ends, digits, lower case, upper case, sentence marks, non-ASCII."""
    kinds = np.zeros(256, np.uint8)
    kinds[32], kinds[9:14], kinds[48:58], kinds[97:123], kinds[65:91], kinds[128:] = 1, 2, 3, 4, 5, 7
    kinds[[ord(c) for c in ".,;:'-"]] = 6
    return kinds


_CLASSES = _byte_classes()
_MIX = 31 ** np.arange(8, dtype=np.int64)


def passages(text: bytes | None) -> np.ndarray:
    """Features of a text's passages: square roots of the frequencies of bytes, of adjacent byte classes and of novelty.

    Novelty is the number of distinct strings of eight bytes over the passage's length; repetitive text has little.

    Passages hold ``PASSAGE_BYTES`` bytes, the last one the rest, however long the text is. An empty or null text has one
    passage of zeros.
    """
    codes = np.frombuffer(text or b"", np.uint8)
    found = np.zeros((max(1, -(-len(codes) // PASSAGE_BYTES)), FEATURES), np.float32)
    for row, start in enumerate(range(0, len(codes), PASSAGE_BYTES)):
        part = codes[start : start + PASSAGE_BYTES]
        kinds = _CLASSES[part]
        found[row, :256] = np.bincount(part, minlength=256) / len(part)
        found[row, 256:320] = np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / len(part)
        mixed = np.convolve(part, _MIX) >> 7
        found[row, 320] = np.count_nonzero(np.bincount(mixed & 4095, minlength=4096)) / len(part)
    return np.sqrt(found)


def _chunks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages of all texts, about ``CHUNK`` at a time, and the number of the text each belongs to."""
    held, owners, count, step = [], [], 0, CHUNK * PASSAGE_BYTES
    for owner, text in enumerate(texts):
        for start in range(0, max(1, len(text or b"")), step):
            held.append(passages(text and text[start : start + step]))
            owners.append(np.full(len(held[-1]), owner))
            count += len(held[-1])
            if count >= CHUNK:
                yield np.concatenate(held), np.concatenate(owners)
                held, owners, count = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(owners)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Gated attention over the encoded passages of a text, taken in chunks of bounded size."""

    def __init__(self, features: int, hidden: int = 24, gate: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {
            "encode": draw(features, hidden), "shift": np.zeros(hidden),
            "content": draw(hidden, gate), "gate": draw(hidden, gate), "attend": draw(gate),
            "score": np.zeros(hidden), "bias": np.zeros(1),
        }

    def _attend(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Encoded passages ``h`` and their weights ``e`` before these are divided by the sum over the text."""
        w = self.weights
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        # t and g are at most 1, so no exponent is above 0
        return {"x": x, "h": h, "t": t, "g": g, "e": np.exp((t * g) @ w["attend"] - np.abs(w["attend"]).sum())}

    def predict(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of label 1 for each text; its passages' weights are added up chunk by chunk."""
        totals, sums = np.zeros(len(texts)), np.zeros((len(texts), len(self.weights["shift"])))
        for rows, owners in _chunks(texts):
            f = self._attend(rows)
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            totals[owners[starts]] += np.add.reduceat(f["e"], starts)
            sums[owners[starts]] += np.add.reduceat(f["e"][:, None] * f["h"], starts)
        return _sigmoid(sums / totals[:, None] @ self.weights["score"] + self.weights["bias"])

    def fit(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Minimise the log loss of the labels by gradient descent with adaptive steps.

        Texts are given as stacked passages and the row each starts at. ``rows`` may be a file mapped into memory: it is
        read in chunks, and a text's weighted mean is complete before its gradient is taken.
        """
        sizes = np.diff(np.append(starts, len(rows)))
        owners = np.repeat(np.arange(len(starts)), sizes)
        chunks = [slice(a, a + CHUNK) for a in range(0, len(rows), CHUNK)]
        part = lambda chunk: rows[chunk].astype(np.float64)
        self.mean = sum(part(c).sum(0) for c in chunks) / len(rows)
        self.scale = np.sqrt(sum(((part(c) - self.mean) ** 2).sum(0) for c in chunks) / len(rows)) + 0.01
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            w = self.weights
            totals, z = np.zeros(len(starts)), np.zeros((len(starts), len(w["shift"])))
            for c in chunks:
                f = self._attend(part(c))
                np.add.at(totals, owners[c], f["e"])
                np.add.at(z, owners[c], f["e"][:, None] * f["h"])
            z /= totals[:, None]
            miss = (_sigmoid(z @ w["score"] + w["bias"]) - labels) / len(labels)
            slopes = {k: decay * v for k, v in w.items()}
            slopes["score"] += z.T @ miss
            slopes["bias"] += miss.sum()
            for c in chunks:
                f = f if len(chunks) == 1 else self._attend(part(c))
                a, dz = f["e"] / totals[owners[c]], miss[owners[c], None] * w["score"]
                de = a * (dz * (f["h"] - z[owners[c]])).sum(1)
                dt = de[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
                dg = de[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
                dh = (a[:, None] * dz + dt @ w["content"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
                slopes["encode"] += f["x"].T @ dh
                slopes["shift"] += dh.sum(0)
                slopes["content"] += f["h"].T @ dt
                slopes["gate"] += f["h"].T @ dg
                slopes["attend"] += (f["t"] * f["g"]).T @ de
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def held_out(doc_id: Column | str, folds: int = 3) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 1, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000) -> AttentionModel:
    """Learn from at most ``sample_docs`` labelled documents outside the held-out fold, drawn by a hash of their id.

    Rows of ``labels`` without id or quality are passed over; of repeated ids the largest label counts. Without any
    labelled document the model scores everything 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out("doc_id"))
    known = known.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"))
    drawn = F.broadcast(known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_docs))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(drawn, F.col("doc_id") == F.col("labelled_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                for place, (found, _) in enumerate(_chunks([batch.column("text")[n].as_py()])):
                    added = [pa.array([place], pa.int32()), pa.array([found.astype(np.float16).tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays([*batch.slice(n, 1).columns[:3], *added], ["doc_id", "row", "quality", "place", "bag"])

    found = rows.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("quality").cast("int"), "text")
    found = written(found.mapInArrow(encode, "doc_id long, row long, quality int, place int, bag binary"), "passages")
    model, starts, qualities, count = AttentionModel(FEATURES), [], [], 0
    with tempfile.TemporaryFile() as file:
        for row in found.orderBy("doc_id", "row", "place").toLocalIterator():
            if row.place == 0:
                starts.append(count)
                qualities.append(row.quality > 0)
            count += file.write(row.bag) // (2 * FEATURES)
        if not count:
            return model
        file.flush()
        return model.fit(np.memmap(file, np.float16, "r", shape=(count, FEATURES)), np.array(starts), np.array(qualities, float))


def _scored(batches: Iterator[pa.RecordBatch], model: AttentionModel, rows: int = 500) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Small batches with the score of each row's text."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            texts = (t.as_py() for t in part.column("text"))
            yield part, model.predict([t.encode() if isinstance(t, str) else t for t in texts])


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return (doc_id, score) for every row, with a score between 0 and 1 from its whole text alone.

    Null and empty texts are scored as one blank passage. Repeated rows get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, model):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, model):
            yield part.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels table outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
