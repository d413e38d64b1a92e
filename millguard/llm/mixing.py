"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate, the number of times that the mix repeats it. The
rates deviate as little as possible (in relative entropy) from taking all
documents once, while each source's tokens meet its target and no rate exceeds
a cap. The solution is an exponential tilt, rate = min(cap, exp(tilt * bend)),
with one tilt per source, found by Newton's method on the convex dual. ``bend``
is 1 + log2 of the document's size class over 16: with it, long documents give
way a little more where a source is thinned, and repeat a little more where it
is stretched. Rates are then rounded to whole copies such that rounding errors
cancel within each source.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.llm.storage import keep, read

WEIGHTS = (5, 2, 1)
#: Documents of one source and size class whose copies are settled together.
CELL = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size) with the tokens that each source is to give.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``budget`` times all tokens. A target stops at ``cap`` times its source; the
    excess is shared again by weight until none is above. In order of room per
    weight, the capped sources come first. The level that the others share rises
    with every rightly capped source before and falls after: it is the highest."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    full = F.col("source_size") * cap
    weighted = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", weight).withColumn("room", full / F.col("weight"))
    )
    upwards = Window.orderBy("room", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(full).over(upwards), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upwards), F.lit(0))
    level = weighted.withColumn("level", left / weights_left)
    shared = F.max("level").over(everything)
    return level.select("source", "source_size", F.least(full, shared * F.col("weight")).alias("target"))


def exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of its rows, unlike one of doubles, so that reruns agree."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def tilts(classes: DataFrame, targets: DataFrame, cap: float, rounds: int = 60) -> DataFrame:
    """source and tilt. ``classes`` (source, bend, tokens) sums up the documents, so that an
    iteration reads a few hundred rows a source. A step that leaves the interval known
    to hold the root is replaced by its middle."""
    log_cap = math.log(cap)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    state = keep(targets.select(
        "source", "target", F.lit(0.0).alias("tilt"),
        F.least(F.lit(0.0), F.log(F.greatest(ratio, F.lit(1e-300)))).alias("low"),
        F.when(ratio > 1, log_cap).otherwise(0.0).alias("high"), F.lit(False).alias("done"),
    ), "tilts")
    rate = F.exp(F.col("tilt") * F.col("bend"))
    for _ in range(rounds):
        if not state.where("not done").take(1):
            break
        sums = classes.join(state, classes["source"].eqNullSafe(state["source"])).groupBy(state["source"]).agg(
            *(F.first(c).alias(c) for c in ("target", "tilt", "low", "high")),
            exact_sum(F.col("tokens") * F.least(rate, F.lit(cap))).alias("taken"),
            exact_sum(F.when(rate < cap, F.col("tokens") * F.col("bend") * rate).otherwise(0.0)).alias("slope"),
        )
        above = F.col("taken") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(F.col("taken") - F.col("target"), F.col("slope"))
        inside = (newton >= low) & (newton <= high)
        close = F.abs(F.col("taken") - F.col("target")) <= 1e-9 * F.col("target") + 1e-9
        step = F.when(close, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
        state = keep(sums.select(
            "source", "target", step.alias("tilt"), low.alias("low"), high.alias("high"), (close | (high - low < 1e-12)).alias("done"),
        ), "tilts")
    return state.select("source", "tilt")


def _settle(cells: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each cell get one copy more than their rate rounded down.
    Cells come from large to small documents; each makes up for the error so far."""
    cells = cells.sort_values(["class", "cell"], ascending=[False, True])
    error, extra = 0.0, []
    for wanted, mean, documents in zip(cells["extra_tokens"], cells["mean"], cells["documents"], strict=True):
        count = min(documents, max(0, round((wanted + error) / mean))) if mean else 0
        error += wanted - count * mean
        extra.append(count)
    return cells.assign(extra=extra)[["key", "class", "cell", "extra"]]


def mix(documents: DataFrame, targets: DataFrame, cap: float = 2.0) -> DataFrame:
    """``documents`` (doc_id, source, size) with target, source_size, rate and copies.

    ``targets`` (source, source_size, target) holds each source once, null included.
    Copies follow from doc_id alone, so reruns agree. Documents of size 0 count for
    nothing and are kept once. Rows that repeat a doc_id are rounded separately."""
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * 16)).otherwise(-1)
    documents = documents.withColumns({"class": size_class, "key": F.xxhash64("source", F.col("source").isNull())})
    classes = keep(documents.groupBy("source", "key", "class").agg(
        F.sum(F.col("size").cast("double")).alias("tokens"), F.count("*").alias("documents"),
    ).withColumn("bend", 1 + F.col("class") / 256), "size_classes")
    solved = tilts(classes.where("class >= 0"), targets.where("source_size > 0"), cap)
    rates = classes.join(solved, classes["source"].eqNullSafe(solved["source"]), "left").select(
        "key", "class", F.ceil(F.col("documents") / CELL).alias("cells"),
        F.when(F.col("class") < 0, 1.0).otherwise(F.least(F.lit(cap), F.exp(F.col("tilt") * F.col("bend")))).alias("rate"),
    )
    order = F.xxhash64("doc_id", F.lit("order"))
    placed = keep(documents.join(rates, ["key", "class"]).withColumn("cell", F.pmod(F.xxhash64("doc_id"), "cells")), "rated_documents")
    rest = F.col("rate") - F.floor("rate")
    cells = placed.groupBy("key", "class", "cell").agg(
        exact_sum(rest * F.col("size")).alias("extra_tokens"), F.avg("size").alias("mean"), F.count("*").alias("documents"),
    )
    extra = cells.groupBy("key").applyInPandas(_settle, "key long, class long, cell long, extra long")
    place = F.row_number().over(Window.partitionBy("key", "class", "cell").orderBy(order, "doc_id"))
    rounded = placed.withColumn("place", place).join(extra, ["key", "class", "cell"])
    copies = F.floor("rate") + (F.col("place") <= F.col("extra")).cast("long")
    return rounded.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Copies of each document (doc_id, text, source) in the mix; sizes are words."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = keep(documents.select("doc_id", "source", words.alias("size")), "document_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix(sized, keep(source_targets(sizes), "source_targets"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of the documents table."""
    return mixed_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"
    )
