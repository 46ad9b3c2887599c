"""Mix sources to target weights by Pareto order sampling.

A source whose target is 2.3 times its size gives two certain copies of every document
and a further copy of some. These are the documents that come first when random odds are divided
by the odds of being included, up to the number of words that is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import materialise, prepare
from tunestar.sources.tables import read_named

#: Equal parts of the random numbers of a source; words are added up part by part, so no task sorts a whole source.
PARTS = 1 << 12


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % cycle + 1).alias("weight"))


def source_targets(sources: DataFrame, share: float = 1.0, most: int = 3) -> DataFrame:
    """Add ``target``, the words to take, to rows of source, source_size and weight.

    All sources together give ``share`` of all words, in proportion to their weights. None gives more than ``most`` times
    its size; what it can't give is shared out among the others by weight. A source without weight gives nothing.

    With the sources in order of the level (words per weight) at which they are used up, the level that the
    remaining ones reach is highest just where the used-up ones end.
    """
    weight, limit = F.coalesce("weight", F.lit(0)), F.col("source_size") * float(most)
    order = Window.orderBy(F.expr("try_divide(_limit, _weight)").asc_nulls_last(), "source")  # one row per source
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (
        sources.withColumn("_limit", limit).withColumn("_weight", weight.cast("double"))
        .withColumn("_rest", rest).withColumn("_left", F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.max(F.expr("try_divide(_rest, _left)")).over(everything))
        .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("_weight")), F.lit(0.0)))
        .select(*sources.columns, "target")
    )


def _fit_in_order(docs: DataFrame) -> DataFrame:
    """Set ``extra`` for the documents of each source that, in order of rank, fit into its ``missing`` words.

    Documents with more words than are missing are passed over. Words are added up by part of the random numbers first, and then within each part.
    """
    fits = ~F.col("extra") & (F.col("chance") > 0) & F.col("size").between(1, F.col("missing"))
    docs = docs.withColumn("_words", F.when(fits, F.col("size")).otherwise(0)).withColumn("_part", F.floor(F.col("draw") * PARTS))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.groupBy("source", "_part").agg(F.sum("_words").alias("_words")).select(
        F.col("source").alias("_source"), F.col("_part").alias("_at"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_part").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("_before") + F.sum("_words").over(within)
    return (
        docs.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_at")))
        .withColumn("extra", F.col("extra") | (F.col("_words") > 0) & (upto <= F.col("missing"))).select(*(c for c in docs.columns if c[0] != "_"))
    )


def _still_missing(docs: DataFrame) -> DataFrame:
    """``docs`` with the words that each source lacks after its extra documents."""
    taken = F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))
    gaps = docs.groupBy("source").agg((F.first("wanted") - taken).alias("missing")).withColumnRenamed("source", "name")
    return docs.drop("missing").join(gaps, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 3, seed: int = 1) -> DataFrame:
    """How often each document enters a mix of all sources: doc_id, source, size, source_size, target, copies, taken.

    ``docs`` has doc_id, source and text, ``weights`` source and weight. Sizes count words between ASCII white space;
    null and empty texts have none. Null is a source of its own. ``taken`` is size times ``copies``. When the next document in
    order of rank is longer than what is missing, the shorter ones after it go on, and the one whose size comes
    nearest to the last missing words ends the mix. The same rows and seed give the same mix; repeated rows are documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # A number between 0 and 1 that depends on the document alone.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    sized = materialise(
        docs.select("doc_id", "source", size.alias("size")).select("*", draw.alias("draw"), F.monotonically_increasing_id().alias("row")), "sized")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    times = F.coalesce(F.expr("try_divide(target, source_size)"), F.lit(0.0))
    plan = materialise(
        source_targets(sources, share, most).withColumn("certain", F.floor(times)).withColumn("chance", times - F.col("certain"))
        .select(F.col("source").alias("name"), "source_size", "target", "certain", "chance",
                (F.col("target") - F.col("certain") * F.col("source_size")).alias("wanted")), "mix")
    rank = F.expr("try_divide(draw / (1 - draw), chance / (1 - chance))")
    drawn = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("rank", rank).withColumn("extra", F.lit(False)).withColumn("missing", F.col("wanted"))
    )
    for _ in range(2):
        drawn = materialise(_still_missing(materialise(_fit_in_order(drawn), "drawn")), "drawn")

    off = F.abs(F.col("size") - F.col("missing"))
    last = (
        drawn.filter(~F.col("extra") & (off < F.col("missing"))).groupBy("source")
        .agg(F.min(F.struct(off.alias("off"), "rank", "row")).alias("best")).select(F.col("best.row").alias("row"), F.lit(1).alias("ends"))
    )
    copies = F.col("certain") + F.col("extra").cast("long") + F.coalesce("ends", F.lit(0))
    return drawn.join(last, "row", "left").withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2 and 3 in turn."""
    prepare(spark)
    docs = read_named(spark, tables_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
