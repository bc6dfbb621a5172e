"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import cut_lineage, read_table, running_totals, word_count
from reviewlens.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   copies: int = MOST_COPIES) -> DataFrame:
    """Per source: source_size, weight, target, and the words of the sources before it.

    Sources in code point order, null last, take ``weights`` in turn. They
    share ``share`` times all words by weight, but none gets more than
    ``copies`` times its own words; what it leaves goes to the others. With
    sources sorted by the level (words per weight) at which they run dry, one
    pass of running sums finds which of them do. ``sizes`` has columns source
    and size; the windows here see one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    dry_first = Window.orderBy("_dry", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .select("*", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
                       (F.sum("source_size").over(in_order) - F.col("source_size")).alias("words_before"))
               .withColumn("_full", F.col("source_size") * F.lit(float(copies)))
               .withColumn("_dry", F.col("_full") / F.col("weight"))
               .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(share)))
    left = F.col("_budget") - F.coalesce(F.sum("_full").over(dry_first), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(dry_first), F.lit(0.0))
    capped = F.col("_dry") * weight_left <= left
    rest = F.when(~F.col("_capped"), F.col("weight"))
    level = ((F.col("_budget") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_full"))).over(everything),
                                            F.lit(0.0))) / F.sum(rest).over(everything))
    return (sources.withColumn("_capped", capped)
            .withColumn("target", F.when(F.col("_capped"), F.col("_full"))
                        .otherwise(F.least(F.col("_full"), F.col("weight") * level)))
            .select("source", "source_size", "weight", "target", "words_before"))


def queue_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                    copies: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id, source and size (words). Within a source, documents
    queue in the order of a hash of their id. A document's virtual finish time
    is the words of its source up to its own end, divided by the source's
    weight; a second copy finishes one full source later. All copies are sorted
    by finish time over the whole corpus and the mix ends where the budget
    (``share`` times all words) is used up. Each source's words therefore come
    within about one document of its target, and reruns agree.

    Documents without words are taken as long as their source's queue is
    served. A null source is a source of its own; a null doc_id queues like any
    other; an empty table gives no rows. Adds source_size, target, copies and
    finish (finish time of the first copy).
    """
    docs = docs.withColumn("_shuffle", F.xxhash64("doc_id", "size"))
    sources = materialize(source_targets(docs, weights, share, copies), "sources")
    queued = running_totals(docs.withColumn("_no_source", F.col("source").isNull()),
                            ["_no_source", "source", "_shuffle", "doc_id"], {"_before": "size"})
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    queued = cut_lineage(
        queued.alias("d").join(sources.alias("s"), same)
        .select("d.doc_id", "d.source", "d.size", "source_size", "target", "weight",
                (F.col("_before") + F.col("size") - F.col("words_before")).alias("_served")))

    def finish(copy: int | Column) -> Column:
        return (F.col("_served") + F.col("source_size") * copy) / F.col("weight")

    budget = queued.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] * share
    every_copy = queued.select("size", F.explode(F.array(*[finish(n) for n in range(copies)])).alias("finish"))
    last = (running_totals(every_copy, ["finish", "size"], {"_before": "size"})
            .where(F.col("_before") + F.col("size") <= F.lit(budget)).agg(F.max("finish")).first()[0])
    end = F.lit(-1.0 if last is None else last)
    taken = sum((F.when(finish(n) <= end, 1).otherwise(0) for n in range(copies)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", "target", taken.alias("copies"),
                         finish(0).alias("finish"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                copies: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    Within a source the mix takes the documents up to one place in the queue,
    for each copy. Those places decide about every document where it lies, so
    texts never move. Rows that agree in doc_id, source and word count share one
    place.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    place = F.struct(F.xxhash64("doc_id", "size").alias("shuffle"), "doc_id")
    # One row per source.
    ends = materialize(queue_documents(sized, weights, share, copies).groupBy("source").agg(
        *[F.max(F.when(F.col("copies") > n, place)).alias(f"end{n}") for n in range(copies)]), "ends")
    place = F.struct(F.xxhash64("d.doc_id", word_count(F.col("d.text"))).alias("shuffle"), F.col("d.doc_id"))
    times = sum((F.when(place <= F.col(f"e.end{n}"), 1).otherwise(0) for n in range(copies)), F.lit(0))
    return (docs.alias("d").join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")))
            .select(F.struct("d.*").alias("doc"), F.explode(F.array_repeat(F.lit(1), times)).alias("copy"))
            .select("doc.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return queue_documents(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
