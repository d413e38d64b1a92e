"""Whether one score ranks failures better than another, or only seems to."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import nan_to_null
from millguard.session import work_dir

#: Scores are ranked inside this many ranges of [0, 1], then across them.
RANGES = 1 << 16
#: Standard errors on either side of a 95% interval.
WIDTH = 1.96
RESULT = "score string, failures long, non_failures long, roc_auc double, standard_error double, low double, high double"


def _exact(c: Column) -> Column:
    return c.cast("decimal(19,0)")


def _ranked(cells: DataFrame, names: list[str]) -> DataFrame:
    """For each value of each score: twice the non-failures (``beaten``) and twice the failures
    (``failures_beaten``) that score lower, those with the same value counting half."""
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value"), "pos", "neg") for n in names])).alias("s")
    values = cells.select(each).groupBy("s.name", "s.value").agg(F.sum("s.pos").alias("pos"), F.sum("s.neg").alias("neg"))
    span = F.greatest(F.least(F.floor(F.col("value") * RANGES), F.lit(RANGES)), F.lit(-1))
    values = values.withColumn("span", span)
    inside = Window.partitionBy("name", "span").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("name").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)

    def before(c: str, window) -> Column:
        return F.coalesce(F.sum(c).over(window), F.lit(0))

    spans = values.groupBy("name", "span").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    spans = spans.select("name", "span", before("p", across).alias("p"), before("n", across).alias("n"))
    ranked = values.withColumns({"pos_before": before("pos", inside), "neg_before": before("neg", inside)})
    return ranked.join(F.broadcast(spans), ["name", "span"]).select(  # at most RANGES + 2 rows for each score
        "name", "value",
        (2 * (F.col("neg_before") + F.col("n")) + F.col("neg")).alias("beaten"),
        (2 * (F.col("pos_before") + F.col("p")) + F.col("pos")).alias("failures_beaten"),
    )


def compare_roc(rows: DataFrame, label: str, first: str, second: str) -> DataFrame:
    """ROC area of the scores ``first`` and ``second`` on the same rows, and the difference
    (second minus first), each with standard error and 95% interval after DeLong.

    Rows without a label of 0 or 1 or without one of the scores are left out. The area is null
    without failures or without other rows; the error needs two of each.

    Equal pairs of scores are counted first, so work after that grows with the distinct pairs.
    An area is the mean share of non-failures that a failure beats. Its variance needs the spread
    of those shares, and of the shares of failures that beat a non-failure, which come from
    whole counts: sums stay exact, and equal scores differ by exactly 0."""
    spark, names = rows.sparkSession, [first, second]
    hit = (F.col(label) == 1).cast("long")
    usable = rows.where(F.col(label).isin(0, 1)).select(hit.alias("hit"), *[nan_to_null(F.col(c)).alias(c) for c in names]).dropna()
    path = work_dir(spark, "score_pairs")
    usable.groupBy(*names).agg(F.sum("hit").alias("pos"), F.sum(1 - F.col("hit")).alias("neg")).write.parquet(path)
    cells = spark.read.parquet(path)
    ranked = _ranked(cells, names)
    for i, name in enumerate(names):
        place = ranked.where(F.col("name") == name).select(F.col("value").alias(name), F.col("beaten").alias(f"f{i}"), F.col("failures_beaten").alias(f"n{i}"))
        cells = cells.join(place, name)
    sums = [F.sum("pos").alias("m"), F.sum("neg").alias("n")]
    for kind, count in (("f", "pos"), ("n", "neg")):
        for i, x in enumerate((F.col(f"{kind}0"), F.col(f"{kind}1"), F.col(f"{kind}1") - F.col(f"{kind}0"))):
            sums += [F.sum(_exact(x) * _exact(F.col(count))).alias(f"{kind}{i}"), F.sum(_exact(x) * _exact(x) * _exact(F.col(count))).alias(f"{kind}{i}_squares")]
    total = {k: int(v or 0) for k, v in cells.agg(*sums).first().asDict().items()}
    m, n = total["m"], total["n"]

    def variance_of_mean(kind: str, count: int, others: int) -> Fraction:
        spread = total[f"{kind}_squares"] - Fraction(total[kind] ** 2, count)
        return spread / (count - 1) / count / (2 * others) ** 2

    out = []
    for i, name in enumerate([*names, "difference"]):
        area = total[f"f{i}"] / (2 * m * n) if m and n else None
        error = math.sqrt(variance_of_mean(f"f{i}", m, n) + variance_of_mean(f"n{i}", n, m)) if min(m, n) > 1 else None
        out.append((name, m, n, area, error, *((None, None) if error is None else (area - WIDTH * error, area + WIDTH * error))))
    return spark.createDataFrame(out, RESULT)
