"""Mixing text sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  Whole epochs of a source come first; the rest
of its budget is a weighted random sample (Efraimidis and Spirakis): a document
of quality weight w draws the key -ln(u) / w, and the source's documents are
taken in the order of their keys until one does not fit.  What is left of the
budget goes to later documents that fit, large ones first, and to one more if that
brings the sum closer to the budget.

A source may hold most of the corpus, so it is never sorted as a whole.  Sizes
are summed by fine ranges of the key first; only the one range per source in
which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.llm.common import read_columns, stored, text_or_empty, without

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
# Ranges per doubling of the sampling key; each holds under a thousandth of a source's documents.
RANGES = 1024
# Documents of each size class (a doubling of the size) that may fill what is left of a source's budget.
FILLERS = 64


def quality_weight(words: Column) -> Column:
    """Sampling weight from 0.1 to 1: the share of different words, so repetitive text is drawn less often."""
    return F.greatest(F.lit(0.1), F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)))


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source's size;
    what is cut off goes to the others by weight.  The result is the water
    level at which the budget is used up: sources that reach their limit first
    are those with the least limit for their weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.withColumns({"_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1),
                                 "_limit": F.col("source_size") * F.lit(float(most))})
    everything = Window.partitionBy()
    filling = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
             / F.sum("_weight").over(later))
    levelled = weighed.withColumn("_level", level)
    # The first source that stays under its limit sets the level for all that do; later ones give lower levels.
    open_level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    target = F.least(F.col("_limit"), F.coalesce(open_level, F.lit(float("inf"))) * F.col("_weight"))
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_EPOCHS, seed: int = 0,
                keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``: how often the mix takes the row.

    ``docs`` has doc_id, text and source; null text has no words.  Copies are
    the source's whole epochs plus one for sampled documents, so no document is
    taken more than ``most`` times.  Keys depend on ``seed``, doc_id and text
    alone, so reruns agree.  Columns of the added names are replaced; ``keep``
    names the columns to carry, by default all.
    """
    words = F.regexp_extract_all(text_or_empty("text"), F.lit(WORD), F.lit(0))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) + 0.5) / F.lit(2.0 ** 53)
    carried = docs.columns if keep is None else keep
    rows = stored(docs.select(*carried, F.col("source").alias("_source"), words.alias("_words"), chance.alias("_chance"))
                  .select(*carried, "_source", F.size("_words").cast("long").alias("_size"),
                          (-F.log("_chance") / quality_weight(F.col("_words"))).alias("_key"),
                          F.monotonically_increasing_id().alias("_row"))
                  .withColumn("_range", F.floor(F.log2("_key") * RANGES)))
    ends = stored(_sample_ends(rows, weights, most))
    ends = ends.join(_fillers(rows, ends), F.col("_name").eqNullSafe(F.col("_filled")), "left")
    joined = rows.join(stored(ends), F.col("_source").eqNullSafe(F.col("_name")))
    sampled = _before_end() | F.array_contains("_more", F.col("_row"))
    return without(joined, "size", "source_size", "target", "copies").withColumns({
        "size": F.col("_size"), "source_size": F.col("_total"), "target": F.col("_target"),
        "copies": F.col("_epochs") + F.coalesce(sampled, F.lit(False)).cast("long"),
    }).drop("_source", "_size", "_key", "_row", "_range", *ends.columns)


def _before_end() -> Column:
    """Whether the sample takes a row by the order of keys."""
    return F.coalesce((F.col("_range") < F.col("_end_range")) | (
        (F.col("_range") == F.col("_end_range")) & (F.struct("_key", "_row") <= F.col("_end"))), F.lit(False))


def _fillers(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """Per source with a gap in its budget, the rows that fill it (``_more``): a few hundred at most."""
    fitting = (rows.join(ends, F.col("_source").eqNullSafe(F.col("_name")))
               .where(~_before_end() & (F.col("_size") > 0) & (F.col("_size") < 2 * F.col("_gap")))
               .select("_source", "_size", "_key", "_row", "_gap", F.floor(F.log2("_size")).alias("_class")))
    # Each task passes on only its first rows of a class.
    first = F.row_number().over(Window.partitionBy("_source", "_class").orderBy("_key", "_row"))
    offered = (fitting.withColumn("_nth", first).where(F.col("_nth") <= FILLERS)
               .groupBy(F.col("_source").alias("_filled"), "_gap")
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("_class")).alias("order"), "_nth", "_size", "_row"))).alias("_offered")))

    def take(taken: Column, x: Column) -> Column:
        fits = x["_size"] <= taken["gap"]
        return F.struct((taken["gap"] - F.when(fits, x["_size"]).otherwise(0)).alias("gap"),
                        F.when(fits, F.array_append(taken["rows"], x["_row"])).otherwise(taken["rows"]).alias("rows"))

    start = F.struct(F.col("_gap").alias("gap"), F.array().cast("array<long>").alias("rows"))
    filled = offered.withColumn("_taken", F.aggregate("_offered", start, take))
    # All others are larger than the gap that is left now.
    closer = F.filter("_offered", lambda x: ~F.array_contains("_taken.rows", x["_row"]) & (x["_size"] < 2 * F.col("_taken.gap")))
    last = F.array_min(F.transform(closer, lambda x: F.struct(x["_size"], x["_row"].alias("row"))))["row"]
    return filled.select("_filled", F.array_compact(F.array_append("_taken.rows", last)).alias("_more"))


def _sample_ends(rows: DataFrame, weights, most: float) -> DataFrame:
    """Per source: target, whole epochs, the last key that the sample still takes, and the gap in the budget after it."""
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = stored(source_targets(sizes, weights, most).select(
        F.col("source").alias("_name"), F.col("source_size").alias("_total"), F.col("target").alias("_target"),
        epochs.alias("_epochs"), (F.col("target") - epochs * F.col("source_size")).alias("_rest")))
    same_source = F.col("_source").eqNullSafe(F.col("_name"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last_ranges = stored(
        rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .join(budgets, same_source)
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_sum")))
        .select("_name", F.col("_range").alias("_end_range"), (F.col("_rest") - F.col("_before")).alias("_left")))
    in_order = Window.partitionBy("_source").orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, 0)
    last_keys = (rows.join(last_ranges, same_source & (F.col("_range") == F.col("_end_range")))
                 .where(F.col("_size") > 0)
                 .withColumn("_sum", F.sum("_size").over(in_order))
                 .where(F.col("_sum") <= F.col("_left"))
                 .groupBy(F.col("_source").alias("_of")).agg(F.max(F.struct("_key", "_row")).alias("_end"), F.max("_sum").alias("_used")))
    return (budgets.drop("_rest")
            .join(last_ranges.select(F.col("_name").alias("_in"), "_end_range", "_left"),
                  F.col("_name").eqNullSafe(F.col("_in")), "left")
            .join(last_keys, F.col("_name").eqNullSafe(F.col("_of")), "left")
            .withColumn("_gap", F.col("_left") - F.coalesce("_used", F.lit(0))).drop("_in", "_of", "_left", "_used"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as the mix takes it."""
    return (mixed.where(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("_copy"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes."""
    mixed = mix_sources(read_columns(spark, data_dir, "documents", "doc_id", "text", "source"), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
