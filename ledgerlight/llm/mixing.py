"""Mix sources to target weights, cutting each source at its exact word budget.

Documents get a random key from a hash of their id and are range-sorted within
their source.  A distributed prefix sum of word counts then tells for each
document how many words lie before it, so the cut needs no task that sees a
whole source.  A budget beyond the source's size repeats it in whole epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import running_totals
from ledgerlight.llm.text import WORD_PATTERN
from ledgerlight.session import cut_lineage
from ledgerlight.sources.tables import read_table


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight.  Sorted by the level at
    which sources fill up, one running sum finds the common level.  The table
    has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("cap", F.col("source_size") * float(most_epochs))
               .withColumn("full_at", F.col("cap") / F.col("weight"))
               .withColumn("budget", F.sum("source_size").over(every) * float(share)))
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("level", level)
            .withColumn("common", F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")),
                                          ignorenulls=True).over(whole))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")))


def mixing_plan(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 7, within: str | None = None) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns doc_id, size, source_size, target, taken and source, one row per
    input row.  The document at the cut is taken in part, so a source's taken
    words equal its target to within one word.  Null and empty texts have size
    0 and give nothing.  The order depends on doc_id and ``seed`` alone, so
    reruns agree.  With ``within``, a column such as the language, a source is
    cut at the same share of each of that column's values, to within one word
    each.  Other input columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    part = F.lit(None).cast("string") if within is None else F.col(within)
    sized = cut_lineage(docs.select("doc_id", "source", part.alias("_part"), size.alias("size")))
    placed = running_totals(sized.withColumn("_key", F.xxhash64("doc_id", F.lit(seed))), ["source", "_part"],
                            [F.col("_key"), F.col("doc_id"), F.col("size")], {"_before": "size"}, inclusive=False)
    targets = source_targets(sized, weights, share, most_epochs).withColumnRenamed("source", "_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    remainder = F.floor(F.col("target") - epochs * F.col("source_size"))
    if within is not None:
        parts = sized.groupBy(F.col("source").alias("_of"), F.col("_part").alias("_named")).agg(F.sum("size").alias("_part_size"))
        placed = placed.join(F.broadcast(parts), F.col("source").eqNullSafe(F.col("_of")) & F.col("_part").eqNullSafe(F.col("_named")))
        remainder = F.when(F.col("source_size") > 0, F.round(remainder * (F.col("_part_size") / F.col("source_size")))).otherwise(0)
    cut = F.least(F.greatest(remainder - F.col("_before"), F.lit(0)), F.col("size"))
    return placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target",
        (epochs * F.col("size") + cut).cast("long").alias("taken"), "source")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document once per epoch in which the plan takes words of it.

    A document is never shortened; the one at a source's cut is delivered
    whole.  Documents without doc_id are told apart by their text.  All input
    columns are kept.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    within = [options["within"]] if options.get("within") else []
    copies = (mixing_plan(docs.select(key.alias("doc_id"), "source", "text", *within), **options).where("taken > 0")
              .groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies")))
    return (docs.select(key.alias("_id"), F.struct("*").alias("document")).join(copies, "_id")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("document.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that the sources meet their weights."""
    return mixing_plan(read_table(spark, folder, "documents"))
