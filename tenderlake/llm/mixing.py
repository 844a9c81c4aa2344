"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a budget of words.  A source that is smaller than its budget is
taken whole as often as it fits (complete epochs); the rest of the budget is a
weighted sample: every document draws an exponential key divided by its weight
(Efraimidis and Spirakis), and documents are taken in order of that key until the
budget is spent.  The document at the limit counts with the words still missing; in
the mix itself it is whole or left out, whichever is nearer.

No source is sorted as a whole.  Sizes are summed over narrow ranges of keys, which
shows the range where the budget ends; only that range is sorted.  Keys come from a
hash of id and text, so reruns agree.  Repeated rows count as rows of their own, and
a null source is a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.text import word_count
from tenderlake.session import scratch_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
RANGES = 1 << 16


def targets(sources: list[tuple[str | None, int]], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> dict[str | None, float]:
    """Words to take from each (source, size).

    Sources in order of name (null last) get the weights in turn and share
    ``share`` times all words; none gets more than ``most`` times its size, and
    what is above that is shared again by weight.
    """
    ordered = sorted(sources, key=lambda x: (x[0] is None, x[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    size, left, out = dict(ordered), share * sum(n for _, n in ordered), {}
    open_names = [name for name, _ in ordered]
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] > most * size[name]]
        if not full:
            return out | {name: unit * weight[name] for name in open_names}
        for name in full:
            out[name] = float(most * size[name])
            left -= out[name]
        open_names = [name for name in open_names if name not in out]
    return out


def prose_weight(text: Column) -> Column:
    """A quality weight from 0.1 to 1: the share of letters and spaces, squared."""
    plain = F.length(F.regexp_replace(text, "[^\\p{L}\\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain * plain, F.lit(0.1)), F.lit(0.1))


def mix(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weight: Column | None = None) -> DataFrame:
    """(id, text_key, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` counts the words that the mix takes of the document, repeats included.
    """
    weight = prose_weight(F.col(text)) if weight is None else weight
    uniform = (F.pmod(F.xxhash64(F.col(id), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    path = scratch_path(spark, "mix")
    docs.select(
        F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), (-F.log(uniform) / weight).alias("key")
    ).withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int")).write.parquet(path)
    sized = spark.read.parquet(path)

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    totals = [(row.source, row.words) for row in ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()]
    goal = targets(totals)
    rows = [(name, n, goal[name], int(goal[name]) // n if n else 0) for name, n in totals]
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, epochs long")
    plan = plan.withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    limit = running.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    limit = limit.where("before <= rest and before + words > rest").groupBy("name").agg(F.min("range").alias("last"), F.min_by(F.col("rest") - F.col("before"), "range").alias("room"))
    plan = plan.join(limit, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").withColumnRenamed("source", "name")

    # One row per source, as many as the driver held for the targets.
    joined = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    at_limit = joined.where(F.col("range") == F.col("last"))
    earlier = Window.partitionBy("source").orderBy("key", "id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("room") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    at_limit = at_limit.withColumn("part", F.greatest(F.lit(0), F.least("size", room)))
    rest = joined.where(~F.col("range").eqNullSafe(F.col("last"))).withColumn("part", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(0))
    taken = (F.col("epochs") * F.col("size") + F.col("part")).alias("taken")
    return rest.unionByName(at_limit).select(F.col("id").alias(id), "text_key", "size", "source_size", "target", taken)


def mixed_documents(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weight: Column | None = None) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken.

    Texts stay whole: a document taken in part is in the mix if at least half its
    words are taken.  Documents without words are not in the mix.  Equal rows share
    evenly what is taken of them, so all of them are taken as often.
    """
    taken = mix(spark, docs, id, text, source, weight).groupBy(F.col(id).alias("__id"), F.col("text_key").alias("__key"), F.col("size").alias("__size"))
    taken = taken.agg(F.floor(F.sum("taken") / F.count("*")).alias("__taken"))
    taken = taken.withColumn("__copies", F.floor(F.try_divide("__taken", "__size") + 0.5)).where("__copies > 0")
    same = docs[id].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text]) == F.col("__key"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))
    return docs.join(taken, same).withColumn("__copy", copies).select(*docs.columns)
