"""Intermediate tables in the shared folder, and work on complete groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back, so that lost executors lose no work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_portions(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch``, each with up to ``size`` bytes of its binary column ``text``, or one longer text.

    Spark fills batches by rows. Where results are as long as the texts, a task should hold them for one part at a time.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    start = done = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def with_marks(rows: DataFrame, key: str, wanted: DataFrame, bits: int = 27) -> DataFrame:
    """Add ``marked`` to ``rows``: true wherever the long ``key`` is among those of ``wanted``, and by chance elsewhere.

    So only marked rows need to be shuffled to meet ``wanted``. The marks are a hash table of 2**``bits`` bits, which is
    broadcast (16 MB for 27). The more keys there are, the more other rows are marked; no wanted one is ever missed.
    """
    slot = F.pmod(F.col(key), F.lit(1 << bits)) + 1
    marks = wanted.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_at"))
    marks = written(marks.groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_marks")), "marks")
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "_bucket", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("marked"))


def paired_blocks(rows: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal each key's rows into blocks and send every block to meet every other, so no task holds a hot key.

    Keys with a single row are left out. The result has the columns of ``rows``, the row's own block ``own``, and
    the pair of blocks ``lo`` and ``hi`` it takes part in: two rows of a key meet in exactly one group
    (key, lo, hi) when only pairs whose blocks are ``lo`` and ``hi`` count. A group holds about twice
    ``block_rows`` rows.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("key_rows")).where("key_rows > 1")
    blocks = F.ceil(F.col("key_rows") / F.lit(block_rows)).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("own", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("lo", F.least("own", "met"))
        .withColumn("hi", F.greatest("own", "met"))
        .drop("key_rows", "met")
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray] | None],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to the rows of each distinct ``keys`` value, given and returned as numpy columns.

    Rows are shuffled by the keys and sorted within a partition; only one group and one Arrow batch are held at a time.
    """
    names = rows.columns

    def column(table: pa.Table, name: str) -> np.ndarray:
        return table.column(name).to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def results(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held
            columns = {n: column(table, n) for n in names}
            new = np.zeros(table.num_rows, bool)
            new[0] = True
            for k in keys:
                new[1:] |= columns[k][1:] != columns[k][:-1]
            bounds = [*np.flatnonzero(new).tolist(), table.num_rows]
            held = None if last else table.slice(bounds[-2])
            found = []
            for start, end in zip(bounds[: len(bounds) - (1 if last else 2)], bounds[1:]):
                if (out := compute({n: c[start:end] for n, c in columns.items()})) is not None:
                    found.append(out)
            if found:
                yield pa.RecordBatch.from_pydict({n: np.concatenate([f[n] for f in found]) for n in found[0]})

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                yield from results(pa.concat_tables([held, table]) if held is not None else table, False)
        if held is not None and held.num_rows:
            yield from results(held, True)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
