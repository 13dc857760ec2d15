"""Language-model scores from a class-based bigram model.

Exchange clustering assigns words to classes: each word in turn moves to the class that raises the likelihood of the
training text most. Frequent words move one after the other; each remaining word then takes its best class against the
resulting table. A word's probability after another is the probability of its class after the other's class, times its
own share of the class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import written

END = b""  # follows the last word of every text; no word is empty
_hash = partial(xxhash.xxh64_intdigest, seed=42)
_BLOCK = pa.schema(
    [("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("numbers", pa.binary())]
)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(counts: np.ndarray, classes: np.ndarray, free: np.ndarray, sweeps: int = 2) -> np.ndarray:
    """Move the words in ``free`` between classes until ``sweeps`` passes are over.

    ``counts[c, w]`` says how often word w follows a word of class c. Classes that hold no free word at the start, such
    as those of the text end and of rare words, take none.
    """
    classes, size = classes.copy(), len(counts)
    table = np.zeros((size, size))
    np.add.at(table.T, classes, counts.T)
    totals, words = table.sum(0), counts.sum(0)
    open_classes = np.zeros(size, bool)
    open_classes[classes[free]] = True
    for _ in range(sweeps):
        for w in free:
            seen = np.flatnonzero(counts[:, w])
            if not len(seen):
                continue
            follows = counts[seen, w]
            table[seen, classes[w]] -= follows
            totals[classes[w]] -= words[w]
            before = table[seen]
            gain = (_xlogx(before + follows[:, None]) - _xlogx(before)).sum(0) - _xlogx(totals + words[w]) + _xlogx(totals)
            classes[w] = np.where(open_classes, gain, -np.inf).argmax()
            table[seen, classes[w]] += follows
            totals[classes[w]] += words[w]
    return classes


def _word_counts(docs: DataFrame, flush: int = 300_000) -> DataFrame:
    """(word, n) over all texts; each task adds up its words before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        full = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or b"").lower().split())
                counts[END] += 1
                if len(counts) > flush:
                    yield full()
                    counts.clear()
        yield full()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up, after those given."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Rows whose last column, the text, holds up to ``size`` bytes together; a longer text is a block of its own."""
    block, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            length = len(row[-1] or b"")
            if block and held + length > size:
                yield block
                block, held = [], 0
            block.append(row)
            held += length
    if block:
        yield block


def _encoded(docs: DataFrame, head: dict[bytes, int], block_bytes: int) -> DataFrame:
    """Texts in blocks, one row each, with their words as 16-bit numbers one text after the other.

    All words outside ``head`` have the number after its last. ``rare`` lists the hashes of these words, each once in a
    block, and ``which`` holds their places in that list in the order of the text. So a word meets its class once for a block.
    """
    rare = len(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_bytes):
            ids = _Numbers(head)
            texts = [np.fromiter(map(ids.__getitem__, [*(text or b"").lower().split(), END]), np.int32) for _, _, text in block]
            numbers = np.concatenate(texts)
            hashes = np.fromiter(map(_hash, islice(ids, rare, None)), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_ids": [doc_id for doc_id, _, _ in block],
                        "held_out": [held_out for _, held_out, _ in block],
                        "sizes": [len(text) for text in texts],
                        "numbers": np.minimum(numbers, rare).astype(np.uint16).tobytes(),
                        "which": (numbers[numbers >= rare] - rare).tobytes(),
                        "rare": hashes,
                    }
                ],
                _BLOCK.append(pa.field("which", pa.binary())).append(pa.field("rare", pa.list_(pa.int64()))),
            )

    schema = "doc_ids array<long>, held_out array<boolean>, sizes array<long>, numbers binary, which binary, rare array<long>"
    return docs.select("doc_id", "held_out", "text").mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


def _training(held_out: pa.ListScalar, sizes: pa.ListScalar) -> np.ndarray:
    """For each word of a block, whether its text is a training text."""
    return np.repeat(~held_out.values.to_numpy(zero_copy_only=False), sizes.values.to_numpy())


def _followers(blocks: DataFrame, classes: np.ndarray, size: int, kind: type | np.dtype = np.uint16) -> np.ndarray:
    """How often each word follows a word of each class in the training texts; the table's size is fixed."""
    width = len(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * width, np.int64)
        for batch in batches:
            for text, held_out, sizes in zip(*batch.columns):
                numbers = np.frombuffer(text.as_py(), kind).astype(np.int64)
                # every text ends with the end token, so that one stands before each first word
                found = classes[np.roll(numbers, 1)] * width + numbers
                cells += np.bincount(found[_training(held_out, sizes)], minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    counted = blocks.select("numbers", "held_out", "sizes").mapInArrow(run, "cell long, n long")
    found = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * width)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, width)


def _rare_classes(encoded: DataFrame, classes: np.ndarray, follows: np.ndarray) -> DataFrame:
    """(hash, kind, n) of every rare training word: the class that raises the likelihood most, and the word's count.

    ``follows`` counts the transitions between classes while all rare words are in the last one.
    """
    rare, size, totals = len(classes) - 1, len(follows), follows.sum(0)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, held_out, sizes, which, words in zip(*batch.columns):
                numbers = np.frombuffer(text.as_py(), np.uint16)
                at = numbers == rare
                seen = np.frombuffer(which.as_py(), np.int32).astype(np.int64) * size + classes[np.roll(numbers, 1)[at]]
                seen, n = np.unique(seen[_training(held_out, sizes)[at]], return_counts=True)
                hashes = words.values.to_numpy()[seen // size]
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(seen % size), pa.array(n)], ["hash", "before", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, seen = batch.column("seen").value_lengths().to_numpy(), batch.column("seen").flatten()
            starts = np.cumsum(lengths) - lengths
            n = seen.field("n").to_numpy()
            words = np.add.reduceat(n, starts)
            table, others = follows[seen.field("before").to_numpy()], np.tile(totals, (len(words), 1))
            table[:, -1] -= n
            others[:, -1] -= words
            gain = np.add.reduceat(_xlogx(table + n[:, None]) - _xlogx(table), starts)
            gain += _xlogx(others) - _xlogx(others + words[:, None])
            gain[:, [0, -1]] = -np.inf  # the text end has its class to itself, and the last class is emptied
            yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array(gain.argmax(1)), pa.array(words)], ["hash", "kind", "n"])

    found = encoded.select("numbers", "held_out", "sizes", "which", "rare").mapInArrow(pairs, "hash long, before long, n long")
    # Blocks have added up their words, and no rare word is frequent, so one shuffle by word serves both steps.
    found = found.repartition("hash").groupBy("hash", "before").agg(F.sum("n").alias("n"))
    found = found.groupBy("hash").agg(F.collect_list(F.struct("before", "n")).alias("seen"))
    return found.mapInArrow(choose, "hash long, kind long, n long")


def class_scores(
    docs: DataFrame,
    class_count: int = 48,
    head_words: int = 32_000,
    rounds: int = 2,
    class_share: float = 0.95,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Score whole texts with a class bigram model learned from the rows that are not held out.

    ``docs`` needs doc_id, text and held_out; other columns are ignored. Words are split at ASCII white space and
    lower-cased (A-Z), and every text ends with one end token. Returns (doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score), scores as log10 probabilities: ``base_score`` from word frequencies with half a
    count added, ``score`` from the class model, of which ``1 - class_share`` comes from the word frequencies. Null texts
    are empty; repeated rows are scored each; a null held_out counts as training. Without training rows all words are
    unknown.

    All training words are counted and have a class. The ``head_words`` most frequent ones are clustered in ``rounds``;
    every other word then takes the class that suits the words before it best. Words without training count as one word
    in the class that holds most words seen once. Texts are worked on in blocks of up to ``block_bytes``, or one longer text.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    vocabulary = written(_word_counts(rows.where("not held_out")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = vocabulary.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(head_words).collect()
    ends = sum(r.n for r in vocabulary.where(F.length("word") == 0).collect())
    head = {END: 0} | {bytes(r.word): i for i, r in enumerate(top, 1)}
    rare = len(head)
    encoded = written(_encoded(rows, head, block_bytes), "encoded")

    # class 0 holds the text end and the last class, at first, all rare words
    classes = np.concatenate([[0], 1 + np.arange(len(top)) % (class_count - 2), [class_count - 1]]).astype(np.int64)
    for _ in range(rounds):
        classes = exchange(_followers(encoded, classes, class_count), classes, np.arange(1, rare))
    follows = np.zeros((class_count, class_count))
    np.add.at(follows.T, classes, _followers(encoded, classes, class_count).T)
    placed = written(_rare_classes(encoded, classes, follows), "rare-classes")

    counts = np.array([ends, *(r.n for r in top)])
    mass = np.bincount(classes[:rare], counts + 0.5, class_count)
    once = np.bincount(classes[:rare], counts == 1, class_count)
    for r in placed.groupBy("kind").agg(F.sum(F.col("n") + 0.5).alias("mass"), F.count_if(F.col("n") == 1).alias("once")).collect():
        mass[r.kind] += r.mass
        once[r.kind] += r.once
    unseen = int(once[1:].argmax()) + 1
    mass[unseen] += 0.5
    everything = total + 0.5 * (distinct + 1)
    own = np.append(np.log10(counts + 0.5), 0.0)
    known = np.append(counts > 0, False)
    kind = np.min_scalar_type(class_count - 1)

    def classify(blocks: pa.Table, words: pa.Table) -> pa.Table:
        block = {name: blocks.column(name)[0] for name in blocks.column_names}
        numbers, which = np.frombuffer(block["numbers"].as_py(), np.uint16), np.frombuffer(block["which"].as_py(), np.int32)
        rare_kinds, times = np.full(len(block["rare"]), unseen), np.zeros(len(block["rare"]), np.int64)
        at = words.column("at").to_numpy()
        rare_kinds[at], times[at] = words.column("kind").to_numpy(), words.column("n").to_numpy()
        kinds, seen, logs, others = classes[numbers], known[numbers], own[numbers], numbers == rare
        kinds[others], seen[others], logs[others] = rare_kinds[which], (times > 0)[which], np.log10(times + 0.5)[which]
        sizes = block["sizes"].values.to_numpy()
        starts = np.cumsum(sizes) - sizes
        row = {name: block[name].as_py() for name in ("doc_ids", "held_out", "sizes")} | {
            "numbers": kinds.astype(kind).tobytes(),
            "known": np.add.reduceat(seen, starts, dtype=np.int64),
            "own": np.add.reduceat(logs, starts),
        }
        return pa.Table.from_pylist([row], _BLOCK.append(pa.field("known", pa.list_(pa.int64()))).append(pa.field("own", pa.list_(pa.float64()))))

    words = encoded.select(F.col("block").alias("home"), F.posexplode("rare").alias("at", "hash")).join(placed, "hash").drop("hash")
    classed = encoded.groupBy("block").cogroup(words.groupBy("home")).applyInArrow(
        classify, "doc_ids array<long>, held_out array<boolean>, sizes array<long>, numbers binary, known array<long>, own array<double>"
    )
    classed = written(classed, "classed")

    follows = _followers(classed, np.arange(class_count), class_count, kind) + 0.5
    after = follows / follows.sum(1, keepdims=True)
    # a word's probability is its count plus a half, times a factor that depends on the two classes alone
    factor = np.log10(class_share * after / np.maximum(mass, 0.5) + (1 - class_share) / everything)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "held_out", "n_tokens", "n_known", "own", "factors"]
        for batch in batches:
            for text, *columns in zip(*(batch.column(c) for c in ("numbers", "doc_ids", "held_out", "sizes", "known", "own"))):
                kinds, sizes = np.frombuffer(text.as_py(), kind), columns[2].values.to_numpy()
                factors = np.add.reduceat(factor[np.roll(kinds, 1), kinds], np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([*(c.values for c in columns), pa.array(factors)], names)

    scored = classed.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, own double, factors double")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("own") - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("own") + F.col("factors")).alias("score"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return class_scores(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1))
