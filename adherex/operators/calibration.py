"""Probabilities from scores, and decision thresholds from costs.

Scored rows are ``(model, label, ...)`` with labels 0 and 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adherex.operators.evaluation import threshold_counts

MAX_STEPS = 100
# Mean gradient at which the fit has converged.
TOLERANCE = 1e-10
MISS_COSTS = (1, 2, 5, 10, 20)


def _by_model(values: dict[str, float]) -> Column:
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[F.col("model")]


def fit_platt(scored: DataFrame, score: str = "raw_score") -> dict[str, tuple[float, float]]:
    """Per model the ``(a, b)`` for which ``1 / (1 + exp(a score + b))`` fits the labels best.

    Minimises the cross-entropy against the targets ``(n1 + 1) / (n1 + 2)`` for
    label 1 and ``1 / (n0 + 2)`` for label 0 by Newton's method.  Each step is one
    aggregate over all models' rows, of which six sums per model reach the
    caller; a step that does not lower the loss is halved.
    """
    counts = {r[0]: (r[1], r[2]) for r in scored.groupBy("model").agg(F.sum("label"), F.sum(1 - F.col("label"))).collect()}
    hit = {m: (n1 + 1) / (n1 + 2) for m, (n1, _) in counts.items()}
    miss = {m: 1 / (n0 + 2) for m, (_, n0) in counts.items()}
    at = {m: (0.0, math.log((n0 + 1) / (n1 + 1))) for m, (n1, n0) in counts.items()}
    best: dict[str, tuple[float, float, float]] = {}
    done: dict[str, tuple[float, float]] = {}
    for _ in range(MAX_STEPS):
        if not at:
            break
        x = F.col(score)
        target = F.when(F.col("label") == 1, _by_model(hit)).otherwise(_by_model(miss))
        f = _by_model({m: a for m, (a, _) in at.items()}) * x + _by_model({m: b for m, (_, b) in at.items()})
        p = 1 / (1 + F.exp(f))
        loss = F.greatest(f, F.lit(0.0)) + F.log1p(F.exp(-F.abs(f))) - (1 - target) * f
        slope, curve = target - p, p * (1 - p)
        sums = [loss, slope * x, slope, curve * x * x, curve * x, curve]
        rows = scored.filter(F.col("model").isin(list(at))).groupBy("model").agg(*[F.sum(s) for s in sums]).collect()
        for model, value, ga, gb, haa, hab, hbb in rows:
            a, b = at[model]
            if model in best and value > best[model][0] * (1 + 1e-12):
                _, a0, b0 = best[model]
                at[model] = ((a + a0) / 2, (b + b0) / 2)
                continue
            best[model] = (value, a, b)
            # A little ridge keeps the step finite when all scores are equal.
            n = sum(counts[model])
            haa, hbb = haa + 1e-12 * n, hbb + 1e-12 * n
            det = haa * hbb - hab * hab
            step = ((hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det)
            if max(abs(ga), abs(gb)) <= TOLERANCE * n or max(map(abs, step)) < 1e-12:
                done[model] = (a, b)
                del at[model]
            else:
                at[model] = (a - step[0], b - step[1])
    return done | {m: best[m][1:] for m in at}


def calibrated(scored: DataFrame, score: str = "raw_score", name: str = "calibrated_score") -> DataFrame:
    """Scored rows with the probability that Platt scaling fitted on them gives."""
    fitted = fit_platt(scored, score)
    if not fitted:
        return scored.withColumn(name, F.lit(None).cast("double"))
    a, b = (_by_model({m: pair[i] for m, pair in fitted.items()}) for i in (0, 1))
    return scored.withColumn(name, 1 / (1 + F.exp(a * F.col(score) + b)))


def cheapest_thresholds(scored: DataFrame, score: str = "calibrated_score", miss_costs: tuple[int, ...] = MISS_COSTS) -> DataFrame:
    """Per model and cost of a missed positive, the threshold with the lowest total cost.

    A needless contact costs 1.  Rows scoring at least the threshold are
    contacted; thresholds are the model's distinct scores and 1, which
    contacts nobody, and the highest of equally cheap ones is taken.
    """
    rows = scored.select("model", "label", F.col(score).alias("score"))
    counts = threshold_counts(rows).select("model", "score", "tp", "fp")
    totals = rows.groupBy("model").agg(
        F.sum(F.col("label").cast("long")).alias("positives"),
        F.count(F.when((F.col("label") == 1) & (F.col("score") < 0.5), 1)).alias("default_missed"),
        F.count(F.when((F.col("label") == 0) & (F.col("score") >= 0.5), 1)).alias("default_needless"),
    )
    nobody = totals.select("model", F.lit(1.0).alias("score"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    # One row per model: a bounded broadcast.
    choices = (
        counts.filter(F.col("score") < 1).unionByName(nobody)
        .join(F.broadcast(totals), "model")
        .withColumn("miss_cost", F.explode(F.array(*[F.lit(c) for c in miss_costs])))
        .withColumn("n_missed", F.col("positives") - F.col("tp"))
        .withColumn("total_cost", F.col("miss_cost") * F.col("n_missed") + F.col("fp"))
    )
    picked = F.struct(
        F.col("score").alias("threshold"),
        (F.col("tp") + F.col("fp")).alias("n_contacted"),
        "n_missed",
        F.col("fp").alias("n_needless"),
        "total_cost",
        (F.col("miss_cost") * F.col("default_missed") + F.col("default_needless")).alias("default_cost"),
    )
    best = choices.groupBy("model", "miss_cost").agg(F.min_by(picked, F.struct("total_cost", -F.col("score"))).alias("_best"))
    return best.select("model", "miss_cost", "_best.*")
