"""Classification metrics as single aggregates over scored windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.config import REPORT_NAMES
from strideline.operators.model import true_class_log_loss


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with ``c<actual><predicted>`` counts, zeros included."""
    aggs = []
    for a in (0, 1):
        for p in (0, 1):
            hit = (F.col(label) == a) & (F.col(prediction) == p)
            aggs.append(F.count(F.when(hit, 1)).alias(f"c{a}{p}"))
    return scored.agg(*aggs)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, windows): rows are actual classes, columns predicted."""
    stack = "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (actual, predicted, windows)"
    return confusion_counts(scored, label, prediction).selectExpr(stack).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("windows").cast("long")
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def class_scores(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support of both classes from one confusion row."""
    c00, c01, c10, c11 = (F.col(n) for n in ("c00", "c01", "c10", "c11"))
    out = []
    for cls, tp, fp, fn in ((0, c00, c10, c01), (1, c11, c01, c10)):
        precision = _safe_div(tp, tp + fp)
        recall = _safe_div(tp, tp + fn)
        f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
        out += [precision.alias(f"p{cls}"), recall.alias(f"r{cls}"), f1.alias(f"f{cls}"), (tp + fn).alias(f"s{cls}")]
    total = c00 + c01 + c10 + c11
    out += [total.alias("total"), _safe_div(c00 + c11, total).alias("accuracy")]
    return counts.select(*out)


def classification_report(counts: DataFrame) -> DataFrame:
    """Rows 'Walking', 'Jumping', 'accuracy', 'macro avg' and 'weighted avg'."""
    s = class_scores(counts)

    def wsum(a: str, b: str) -> Column:
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    rows = F.array(
        F.struct(F.lit(REPORT_NAMES[0]).alias("name"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit(REPORT_NAMES[1]).alias("name"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("accuracy").alias("name"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("name"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"), ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("name"), wsum("p0", "p1").alias("precision"), wsum("r0", "r1").alias("recall"), wsum("f0", "f1").alias("f1"), F.col("total").alias("support")),
    )
    return s.select(F.explode(rows).alias("r")).select(
        "r.name", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support")
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    correct = F.count(F.when(F.col(label) == F.col(prediction), 1))
    return scored.agg(F.count(F.lit(1)).alias("windows"), correct.alias("correct")).select(
        "windows", "correct", _safe_div(F.col("correct"), F.col("windows")).alias("accuracy")
    )


def log_loss(scored: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    loss = true_class_log_loss(F.col(label), F.col(probability))
    return scored.agg(F.count(F.lit(1)).alias("windows"), F.avg(loss).alias("log_loss"))


def calibration(scored: DataFrame, bins: int = 10, label: str = "label", probability: str = "probability") -> DataFrame:
    """Predicted against observed share of class 1 in equal ranges of the probability.

    Bin ``b`` reaches from ``b / bins`` up to the next bound, which only the last one
    includes.  Bins without windows have zero counts and no shares.
    """
    place = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    found = scored.groupBy(place.alias("bin")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("jumping_windows"),
        F.avg(probability).alias("mean_probability"),
    )
    every = scored.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return every.join(found, "bin", "left").select(
        "bin",
        (F.col("bin") / bins).alias("lower"),
        ((F.col("bin") + 1) / bins).alias("upper"),
        F.coalesce("windows", F.lit(0)).alias("windows"),
        F.coalesce("jumping_windows", F.lit(0)).alias("jumping_windows"),
        "mean_probability",
        (F.col("jumping_windows") / F.col("windows")).alias("jumping_share"),
    )
