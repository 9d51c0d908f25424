"""Mixing sources to target weights by exact budgets over a random order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refenrich.llm.scratch import Scratch, helper_prefix

# Documents of one source and slice, ordered in one task.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Words of a text; they are separated by spaces and the controls tab to
    carriage return."""
    # Every word is followed by a separator once one is appended.
    separated = F.concat(F.coalesce(text, F.lit("")), F.lit(" "))
    return F.regexp_count(separated, F.lit(r"[^\x20\x09-\x0D][\x20\x09-\x0D]")).cast("long")


def _random_place(size: Column) -> Column:
    """Where a document stands in the random order of its source."""
    key = F.xxhash64("doc_id", size)
    return F.struct(F.shiftrightunsigned(key, 32).alias("upper"), key.alias("key"), F.col("doc_id").alias("id"))


def source_targets(sizes: DataFrame, weights: list[float], share: float, repeats: float) -> DataFrame:
    """Target size of each source (columns source, source_size).

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times the size of all.  No target exceeds ``repeats`` times its
    source; what is left over goes to the others by weight.  That is one level
    L with target = least(weight * L, cap): with the sources ordered by
    cap / weight, those before some point are at their cap.  The table has a
    row per source, so it is ordered as a whole.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_room.rowsBetween(0, Window.unboundedFollowing)
    weighed = sizes.withColumn("weight", F.array([F.lit(float(w)) for w in weights])[turn])
    return (weighed.withColumn("cap", repeats * F.col("source_size"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("budget", share * F.sum("source_size").over(everything))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(from_here))
            # The first source below its cap sets the level for all after it.
            .withColumn("level", F.first(F.when(F.col("level") < F.col("room"), F.col("level")),
                                         ignorenulls=True).over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5,
                repeats: float = 2.0) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    ``docs`` has the columns doc_id, text and source.  Every document gets a
    random key, a hash of its doc_id and size.  Within a source, documents are
    ordered by key and taken until their running size reaches the source's
    target (see ``source_targets``), whose last document is cut; a target
    above the source's size starts again from the first.  The running size
    adds the sizes of slices of the key range to sums within a slice, so a
    source of any size is spread over many tasks.

    Returns doc_id, source, size, source_size, target and taken, repeats
    counted.  Null texts have size 0; null is a source of its own; rows that
    repeat a document are taken one by one.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.keep(docs.select(
        "doc_id", F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    slices = F.greatest(F.lit(1), F.ceil(F.col("n") / SLICE_ROWS))
    targets = (source_targets(totals.select("source", "source_size"), weights, share, repeats)
               .withColumnRenamed("source", "name")
               .join(totals.select(F.col("source").alias("same"), slices.alias("slices")),
                     F.col("name").eqNullSafe(F.col("same"))).drop("same"))
    key = F.xxhash64("doc_id", "size")
    # The key's upper half, from 0 to 1, names the slice; the whole key orders it.
    place = (F.shiftrightunsigned(key, 32) / F.lit(float(1 << 32)))
    placed = (sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("slice", F.floor(place * F.col("slices"))).withColumn("key", key))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
               .select(F.col("source").alias("of"), F.col("slice").alias("at"),
                       F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("skipped")))
    running = (Window.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("key", 32), "key", "doc_id")
               .rowsBetween(Window.unboundedPreceding, 0))
    before = F.col("skipped") + F.col("within") - F.col("size")
    target = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), target - whole * F.col("source_size") - before))
    return (placed.withColumn("within", F.sum("size").over(running))
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (whole * F.col("size") + part).cast("long").alias("taken")))


def source_cuts(mixed: DataFrame, scratch: Scratch) -> DataFrame:
    """Where the last round through each source ends, from ``mix_sources``.

    Returns source, whole (how often every document is taken), last (the place
    of the document that meets the target, null if none is cut into) and share
    (words taken there in the last round).  Rows that repeat that document
    share its words evenly.
    """
    whole = F.floor(F.floor("target") / F.col("source_size"))
    placed = scratch.keep(mixed.where("size > 0").select(
        "source", _random_place(F.col("size")).alias("place"), whole.alias("whole"),
        (F.col("taken") - whole * F.col("size")).alias("part")))
    ends = placed.groupBy("source").agg(F.first("whole").alias("whole"),
                                        F.max(F.when(F.col("part") > 0, F.col("place"))).alias("last"))
    there = (placed.withColumnRenamed("source", "of")
             .join(ends, F.col("of").eqNullSafe(F.col("source")) & (F.col("place") == F.col("last")))
             .groupBy("of").agg(F.floor(F.sum("part") / F.count("*")).alias("share")))
    return scratch.keep(ends.join(there, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5,
                    repeats: float = 2.0) -> DataFrame:
    """``docs`` as ``mix_sources`` takes them: a row for each time a document is
    taken, none for one left out.  The document that meets a source's target
    is cut to its first words there, joined by single spaces.

    Texts are not shuffled: each row is compared with the end of its source's
    last round, a table of one row for each source.  Texts without words are
    left out.  Rows that repeat a doc_id are taken one by one.
    """
    own = helper_prefix(docs)
    size, taken, copy = (f"{own}{c}" for c in ("size", "taken", "copy"))
    cuts = source_cuts(mix_sources(docs, weights, share, repeats), Scratch(docs.sparkSession, "mixing"))
    of, whole, last, part = (f"{own}{c}" for c in cuts.columns)
    place = _random_place(F.col(size))
    in_last_round = (F.when(place < F.col(last), F.col(size)).when(place == F.col(last), F.col(part)).otherwise(0))
    left = F.col(taken) - (F.col(copy) - 1) * F.col(size)
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    return (docs.withColumn(size, word_count(F.col("text").cast("string"))).where(F.col(size) > 0)
            .join(cuts.toDF(of, whole, last, part), F.col("source").cast("string").eqNullSafe(F.col(of)))
            .withColumn(taken, F.col(whole) * F.col(size) + in_last_round).where(F.col(taken) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.ceil(F.col(taken) / F.col(size)))))
            .withColumn("text", F.when(left < F.col(size), F.array_join(
                F.slice(words, F.lit(1), left.cast("int")), " ")).otherwise(F.col("text")))
            .select(docs.columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 3, 1 and 2 in turn to 150% of
    their words, none taken more than twice."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, [3, 1, 2]).select("doc_id", "size", "source_size", "target", "taken")
