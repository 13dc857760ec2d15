"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality weight; a source's documents in key order are a
weighted random order. Running word counts in that order are cut at the source's remaining budget. A source whose
target exceeds its size is first taken whole as often as it fits (complete epochs); only the rest is selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import written
from strata.llm.words import word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Targets per source from (source, source_size): weights repeat over the sources in code-point order, null last.

    The targets share the total size by weight. A target stops at ``max_epochs`` times its source's size, and the
    excess goes to the other sources by weight: with sources sorted by capacity per unit of weight, the common level
    is the highest one reached when the sources before each are full.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    room = F.lit(float(max_epochs)) * F.col("source_size")
    by_room = Window.orderBy("room_per_weight", "place")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("room", room)
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.least("room", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    quality: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: int = 3,
    unknown_quality: float = 2.0,
    seed: int = 7,
    key_bins: int = 4096,
) -> DataFrame:
    """Decide how many words the mix takes from every document.

    ``docs`` needs doc_id, text and source; ``quality`` has a positive weight (doc_id, quality) for some documents, and
    the others get ``unknown_quality``. Returns (doc_id, size, source, source_size, target, epochs), where epochs is how
    often the document occurs in the mix. Null texts have size 0; a null source is a source of its own, placed last;
    rows without doc_id take part like any other. Reruns agree, because keys are hashes of the rows. Rows that agree in
    doc_id and size draw the same key and are ordered arbitrarily among themselves. Of repeated rows in ``quality`` the
    largest weight counts. An empty table gives an empty result.

    A source's documents are never sorted in one task: keys are cut into ``key_bins`` ranges, whose word counts are
    summed first, and only the range that the budget ends in is sorted.
    """
    known = quality.where("doc_id is not null and quality > 0").groupBy(F.col("doc_id").alias("known_id"))
    rows = docs.select("doc_id", "source", word_count("text").alias("size"))
    rows = rows.join(known.agg(F.max("quality").alias("quality")), F.col("doc_id") == F.col("known_id"), "left")
    rate = F.coalesce(F.col("quality").cast("double"), F.lit(unknown_quality))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    # with key = -ln(draw) / rate, 1 - exp(-key) lies between 0 and 1 and grows with the key
    rows = rows.select("doc_id", "source", "size", (1 - F.pow(draw, 1 / rate)).alias("order"))
    rows = written(rows.withColumn("bin", F.floor(F.col("order") * key_bins).cast("int")), "mixing")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole)
    targets = targets.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))

    # small tables per source are written first: Spark then knows their size and need not shuffle all rows by source
    targets = written(targets, "targets")
    first = written(_fill(rows, targets.select("source", "budget"), 1.0), "mixing")
    used = first.groupBy("source").agg(F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0)).alias("used"))
    targets = written(_with_source(targets, used), "targets")
    # a long document may not have fitted: fill what is left with shorter ones
    left = targets.select("source", (F.col("budget") - F.col("used")).alias("budget"))
    second = _fill(first.where("not chosen").drop("chosen"), left, 0.5)
    plan = first.where("chosen").union(second)
    epochs = F.col("whole") + F.col("chosen").cast("long")
    return _with_source(plan, targets).select("doc_id", "size", "source", "source_size", "target", epochs.alias("epochs"))


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a one-row-per-source table, matching a null source with itself."""
    named = per_source.withColumnRenamed("source", "of_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def _fill(rows: DataFrame, budgets: DataFrame, fitting: float) -> DataFrame:
    """Add ``chosen``: whether a row lies before the end of its source's budget in key order.

    Rows larger than the whole budget are passed over. The row at the end counts if ``fitting`` of it fits. Only the
    bin of keys that holds the end is sorted.
    """
    fits = rows.join(
        budgets.select(F.col("source").alias("of_source"), "budget"), F.col("source").eqNullSafe(F.col("of_source"))
    ).withColumn("fits", F.col("size") <= F.col("budget"))
    bins = fits.where("fits").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    through = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    ends = (
        bins.withColumn("through", through)
        .where("through > budget")
        .groupBy("source")
        .agg(F.min(F.struct("bin", (F.col("through") - F.col("words")).alias("before"))).alias("end"))
    )
    placed = _with_source(fits.drop("of_source"), written(ends, "ends"), "left")
    in_order = Window.partitionBy("source", "bin").orderBy("order", "doc_id", "size")
    upto = F.col("end.before") + F.sum("size").over(in_order)
    at_end = F.coalesce(F.col("fits") & (F.col("bin") == F.col("end.bin")), F.lit(False))
    sorted_part = placed.where(at_end).withColumn("chosen", upto - F.col("size") * (1 - fitting) <= F.col("budget"))
    before = F.col("fits") & (F.col("end").isNull() | (F.col("bin") < F.col("end.bin"))) & (F.col("budget") > 0)
    return placed.where(~at_end).withColumn("chosen", before).union(sorted_part).drop("budget", "fits", "end")


def label_quality(labels: DataFrame, good: float = 4.0, bad: float = 1.0) -> DataFrame:
    """Sampling weights (doc_id, quality) from quality labels: documents marked good are drawn earlier."""
    return labels.where("quality is not null").select(
        "doc_id", F.when(F.col("quality") > 0, good).otherwise(bad).alias("quality")
    )


def mixed_corpus(docs: DataFrame, quality: DataFrame) -> DataFrame:
    """The documents of the mix with all columns of ``docs`` and ``epochs``, how often each one is to be read. It replaces a
    column of that name.

    Rows that repeat a doc_id count as one document in the result's epochs: the largest number holds for all.
    """
    plan = mix_sources(docs, quality).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("epochs").alias("epochs"))
    docs = docs.drop("epochs")
    return docs.join(plan.where("epochs > 0"), docs["doc_id"].eqNullSafe(F.col("mixed_id"))).drop("mixed_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3, repeating, and none is read over three times."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    plan = mix_sources(docs, label_quality(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"))
