"""Quality metrics computed as distributed aggregates.

Nothing here collects rows to the driver: each metric is a grouped or global
aggregate with map-side partial aggregation, followed by arithmetic on a
result of a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to

_AUC_BUCKETS = 1 << 16


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _count_when(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and the macro
    and support-weighted averages, for a 0/1 label and prediction.

    Rows: '0', '1', 'accuracy', 'macro avg', 'weighted avg'. Zero denominators
    give 0; accuracy has NULL precision and recall."""
    y, p = F.col(label), F.col(prediction)
    counts = df.where(y.isNotNull() & p.isNotNull()).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)

    def row(name, prec, rec, f, sup):
        return F.struct(
            F.lit(name).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            sup.cast("bigint").alias("support"),
        )

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return counts.select(F.inline(rows))


def confusion_by(df: DataFrame, keys: list, label: str, prediction: str) -> DataFrame:
    """tp, fp, fn, tn and class-1 precision and recall per group of ``keys``."""
    y, p = F.col(label), F.col(prediction)
    return (
        df.where(y.isNotNull() & p.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_if((p == 1) & (y == 1)).alias("tp"),
            F.count_if((p == 1) & (y == 0)).alias("fp"),
            F.count_if((p == 0) & (y == 1)).alias("fn"),
            F.count_if((p == 0) & (y == 0)).alias("tn"),
        )
        .withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp")))
        .withColumn("recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn")))
    )


def _pairs(a: Column, b: Column) -> Column:
    """The product of two counts, exact beyond 64 bits."""
    return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")


def roc_auc(df: DataFrame, label: str, score: str, digits: int = 4, keys: list[str] = ()) -> DataFrame:
    """Exact ROC area: the share of (positive, negative) pairs where the positive
    scores higher, ties counting one half. One row (per group of ``keys``, if
    given): positives, negatives, roc_auc.

    Rows are first reduced to one row per distinct score (partial aggregation),
    then the count of negatives below each score comes from a two-level prefix
    sum: within coarse score buckets by a window partitioned by bucket, and
    across buckets by a window over at most 65,537 bucket totals per group.
    No global sort and no single-task window over the data. The area is a ratio
    of exact integers (doubled to keep the half counts whole)."""
    keys = list(keys)
    y, s = F.col(label), F.col(score)
    per_score = (
        df.where(y.isNotNull() & s.isNotNull())
        .groupBy(*keys, s.alias("score"))
        # Plain conditional sums (not count_if, whose rewrite gets fresh names per
        # use) let the two branches below share this aggregation's shuffle.
        .agg(_count_when(y == 1).alias("pos"), _count_when(y == 0).alias("neg"))
        .withColumn(
            "bucket",
            # Never NULL (scores are filtered above); saying so keeps the optimizer
            # from adding a NULL filter to one branch only, so both branches share
            # the per-score aggregation.
            F.coalesce(
                F.least(F.greatest(F.floor(F.col("score") * _AUC_BUCKETS), F.lit(-1)), F.lit(_AUC_BUCKETS)),
                F.lit(-1),
            ),
        )
    )
    buckets = per_score.groupBy(*keys, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    buckets = buckets.withColumn(
        "neg_before_bucket",
        F.coalesce(
            F.sum("bucket_neg").over(
                Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*keys, "bucket", "neg_before_bucket")
    within = Window.partitionBy(*keys, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    # Without keys the bucket table has at most 65,537 rows, so it is broadcast;
    # with keys its size grows with the groups and adaptive execution decides.
    renamed = buckets.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("bucket").alias("_bucket"),
        "neg_before_bucket",
    )
    lookup = renamed if keys else F.broadcast(renamed)
    scored = per_score.withColumn("neg_before_in_bucket", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    match = scored["bucket"] == lookup["_bucket"]
    for i, k in enumerate(keys):
        match = match & scored[k].eqNullSafe(lookup[f"_key_{i}"])
    ranked = (
        scored.join(lookup, match)
        .select(
            *keys, "pos", "neg",
            _pairs(F.col("pos"), 2 * (F.col("neg_before_bucket") + F.col("neg_before_in_bucket")) + F.col("neg"))
            .alias("twice_wins"),
        )
    )
    totals = ranked.groupBy(*keys).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce(F.sum("twice_wins"), F.lit(0)).alias("twice_wins"),
    )
    auc = F.col("twice_wins").cast("double") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))
    return totals.select(
        *keys,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), round_to(auc, digits)).alias("roc_auc"),
    )


def binned_roc_auc(df: DataFrame, label: str, score: str, bins: int = 10000) -> DataFrame:
    """Approximate ROC area from a fixed grid of score bins.

    Scores in [0, 1] are bucketed to the nearest 1/bins (exact for probabilities
    stored at 4 decimals when bins=10000), positives and negatives are counted
    per bin with partial aggregation, and the area is taken on the small bin
    table with ties inside a bin counting one half."""
    y, s = F.col(label), F.col(score)
    per_bin = (
        df.where(y.isNotNull() & s.isNotNull())
        .groupBy(F.least(F.greatest(F.rint(s * bins), F.lit(-1.0)), F.lit(bins + 1.0)).alias("bin"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = scored.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce(F.sum(_pairs(F.col("pos"), 2 * F.col("neg_below") + F.col("neg"))), F.lit(0)).alias("twice_wins"),
    )
    auc = F.col("twice_wins").cast("double") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))
    return totals.select(
        "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).alias("roc_auc"),
    )


def dataset_summary(unique: DataFrame) -> DataFrame:
    """Records, failures, unlabeled rows and the failure rate of a reading set."""
    return unique.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("machine_failure") == 1).alias("failures"),
        F.count_if(F.col("machine_failure").isNull()).alias("unlabeled"),
    ).withColumn(
        "failure_rate", F.try_divide(F.col("failures").cast("double"), F.col("records").cast("double"))
    )
