"""Bagged linear support vector regression: training, proven gaps, scoring, thresholds.

Training minimises, for every bag b independently,

    f_b(w) = 1/2 ||w||^2 + C * sum_i max(0, |y_i - w . x_i| - epsilon)

(L2-regularised, L1-loss SVR without intercept; Ho and Lin, JMLR 2012) by an
interior-point method. The loss is smoothed by a logarithmic barrier of width
mu, which gives every example a number a in (-C, C), and

    sum a*y - epsilon * sum |a| - 1/2 ||sum a*x||^2

is then a proven lower bound of the minimum. Newton steps lower f while mu
shrinks, until the bound shows that a bag is close enough to its minimum. Newton
steps don't depend on the features' scales, so a year and a 0/1 flag fit equally well.

The examples never leave the executors. A step is two Spark jobs for all bags
together: one adds up gradients and second derivatives and solves for the step's
direction, one tries step lengths. A task holds (dimension + 1)^2 numbers a bag, the
driver gets a few vectors a bag, whatever the number of examples.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.operators.ordering import running_totals
from tidemark.session import cut_lineage

ship_by_value(__name__)

DENSE_ROWS = 2048       # examples turned into a dense block at a time
BLOCK = 1 << 16         # numbers of a bag's sums that travel as one row
STEPS = np.append(0.0, 0.5 ** np.arange(16))
WIDEST, NARROWEST = 0.1, 1e-12  # smoothing widths; below the second, rounding ends the search


@dataclass
class SvrSettings:
    """``target_gap`` is the proven relative distance from the minimum that ends the training."""

    c: float = 1.0
    epsilon: float = 0.1
    dimension: int = 963
    bags: int = 10
    target_gap: float = 0.005
    objectives: list[float] = field(default_factory=list)
    gaps: list[float] = field(default_factory=list)
    zero_models: list[int] = field(default_factory=list)
    smoothing: list[float] = field(default_factory=list)

    def as_dict(self) -> dict:
        return {"c": self.c, "epsilon": self.epsilon, "dimension": self.dimension,
                "bags": self.bags, "target_gap": self.target_gap, "smoothing": self.smoothing,
                "zero_models": self.zero_models, "loss": "l1_svr_no_intercept"}


def prepare_training_rows(bagged: DataFrame, dimension: int = 963) -> DataFrame:
    """Examples as ``(bags, label, idx, val)``, each stored once with a bit for every bag that holds it.

    ``bagged`` has ``label``, a ``features`` map, and either such a ``bags`` mask or one
    ``bag`` a row. A task's sums hold about ``dimension`` squared numbers a bag, so
    the examples are dealt to files of at least ``dimension`` rows.
    """
    entries = F.filter(F.map_entries("features"),
                       lambda e: (e["key"] >= 1) & (e["key"] <= dimension) & (e["value"] != 0))
    mask = F.col("bags") if "bags" in bagged.columns else F.expr("shiftleft(1L, cast(bag as int))")
    rows = cut_lineage(bagged.select(mask.alias("bags"), F.col("label").cast("double"),
                                     F.transform(entries, lambda e: e["key"]).alias("idx"),
                                     F.transform(entries, lambda e: e["value"].cast("double")).alias("val")))
    parallel = bagged.sparkSession.sparkContext.defaultParallelism
    return cut_lineage(rows.repartition(min(parallel, rows.count() // max(dimension, 1) + 1)))


def _blocks(totals: dict):
    import pyarrow as pa

    for (bag, block), values in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([bag], pa.int32()), pa.array([block], pa.int32()),
             pa.array([values.tobytes()], pa.binary())], names=["bag", "block", "sums"])


def _measured(batches, active: list[int], width: int, measure: Callable):
    """One task's sums of ``measure(bag, x, y)``; all bags share the dense blocks ``x`` of its examples."""
    sums: dict[int, np.ndarray] = {}
    for whole in batches:
        for start in range(0, whole.num_rows, DENSE_ROWS):
            batch = whole.slice(start, DENSE_ROWS)
            bags = batch.column("bags").to_numpy()
            labels = batch.column("label").to_numpy()
            idx, val = batch.column("idx"), batch.column("val")
            x = np.zeros((len(bags), width))
            row = np.repeat(np.arange(len(bags)), np.diff(idx.offsets.to_numpy()))
            x[row, idx.flatten().to_numpy()] = val.flatten().to_numpy()
            for bag in active:
                inside = (bags >> bag & 1).astype(bool)
                if inside.any():
                    got = measure(bag, x[inside], labels[inside])
                    sums[bag] = sums[bag] + got if bag in sums else got
    yield from _blocks({(bag, start): values[start:start + BLOCK] for bag, values in sums.items()
                        for start in range(0, len(values), BLOCK)})


def _added(batches, finish: Callable):
    """Add up each bag's blocks of different tasks; what ``finish(bag, sums)`` makes of them is one row."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for bag, block, raw in zip(*(column.to_pylist() for column in batch.columns)):
            values = np.frombuffer(raw)
            totals[bag, block] = totals[bag, block] + values if (bag, block) in totals else values
    for bag in sorted({bag for bag, _ in totals}):
        sums = np.concatenate([totals.pop(key) for key in sorted(totals) if key[0] == bag])
        yield from _blocks({(bag, 0): finish(bag, sums)})


def _sums(rows: DataFrame, active: list[int], width: int, measure: Callable,
          finish: Callable = lambda bag, sums: sums) -> dict[int, np.ndarray]:
    """Per active bag, the sum of ``measure`` over all its examples; bags without examples are absent.

    ``finish`` turns a bag's sums into what the driver needs of them, in a task.
    """
    schema = "bag int, block int, sums binary"
    got = (rows.mapInArrow(lambda batches: _measured(batches, active, width, measure), schema)
           .repartition("bag").mapInArrow(lambda batches: _added(batches, finish), schema).toArrow().sort_by("bag"))
    return {bag: np.frombuffer(raw) for bag, raw in zip(got["bag"].to_pylist(), got["sums"].to_pylist())}


def _smooth(z: np.ndarray, c: float, mu: float):
    """``max over 0 < a < c of a*z + mu*(log a + log(c - a))``, its slope ``a`` and curvature."""
    small = 2 * mu * c / (2 * mu + np.sqrt((z * c) ** 2 + 4 * mu * mu) + np.abs(z) * c)
    a = np.where(z > 0, c - small, small)
    value = a * z + mu * (np.log(small) + np.log(c - small))
    return value, a, 1 / (mu * (small ** -2 + (c - small) ** -2))


def _multipliers(residual: np.ndarray, s: SvrSettings, mu: float):
    """Each example's number a in (-C, C), and the curvature of its smoothed loss."""
    _, over, bend_over = _smooth(residual - s.epsilon, s.c, mu)
    _, under, bend_under = _smooth(-residual - s.epsilon, s.c, mu)
    return over - under, bend_over + bend_under


def _lower_bound(ay: float, a_abs: float, ax: np.ndarray, epsilon: float) -> float:
    """The proven bound for multipliers a, scaled by the best factor in [0, 1]."""
    gain, square = ay - epsilon * a_abs, float(ax @ ax)
    scale = min(max(gain / square, 0.0), 1.0) if square > 0 else float(gain > 0)
    return scale * gain - scale * scale * square / 2


def _loss(residual: np.ndarray, s: SvrSettings) -> float:
    return s.c * np.maximum(np.abs(residual) - s.epsilon, 0).sum()


def _newton_direction(gradient: np.ndarray, second: np.ndarray) -> np.ndarray:
    scale = 1 / np.sqrt(np.diag(second))
    return -scale * np.linalg.solve(second * np.outer(scale, scale), scale * gradient)


def _relative_gap(objective: float, bound: float) -> float:
    return max(objective - bound, 0.0) / objective if objective > 0 else 0.0


def _minimise(rows: DataFrame, s: SvrSettings, weights: np.ndarray, mu: np.ndarray, keep: bool = False):
    """Lower each bag's objective and raise its bound until they are close enough.

    Changes ``weights`` and ``mu`` in place; with ``keep`` the objective of the given
    weights is the one to be matched by the bound. Returns ``(examples, objectives, bounds)``.
    """
    width = s.dimension + 1
    examples, objectives, bounds = np.zeros(s.bags, int), np.full(s.bags, np.nan), np.zeros(s.bags)
    active = list(range(s.bags))
    while active:
        def derivatives(bag, x, y):
            residual = y - x @ weights[bag]
            a, bend = _multipliers(residual, s, mu[bag])
            bent = np.sqrt(bend)[:, None] * x
            return np.concatenate([[len(y), _loss(residual, s)], a @ x, (bent.T @ bent)[upper]])

        def direction(bag, sums):
            second = np.zeros((width, width))
            second[upper] = sums[2 + width:]
            second += np.triu(second, 1).T + np.eye(width)
            gradient = weights[bag] - sums[2:2 + width]
            found = _newton_direction(gradient, second)
            return np.concatenate([sums[:2], [-gradient @ found], found])

        upper = np.triu_indices(width)
        directions, decrements = {}, {}
        for bag, found in _sums(rows, active, width, derivatives, direction).items():
            examples[bag] = int(found[0])
            if not (keep and objectives[bag] >= 0):
                objectives[bag] = weights[bag] @ weights[bag] / 2 + found[1]
            decrements[bag], directions[bag] = found[2], found[3:]

        def steps(bag, x, y):
            residual, change = y - x @ weights[bag], x @ directions[bag]
            a, bend = _multipliers(residual, s, mu[bag])
            a = np.clip(a - bend * change, -s.c, s.c)  # the multipliers after a full step
            tried = residual[:, None] - np.outer(change, STEPS)
            losses = sum(_smooth(side * tried - s.epsilon, s.c, mu[bag])[0].sum(axis=0) for side in (1, -1))
            return np.concatenate([losses, [a @ y, np.abs(a).sum()], a @ x])

        active, n = [], len(STEPS)
        for bag, sums in _sums(rows, list(directions), width, steps).items():
            bounds[bag] = max(bounds[bag], _lower_bound(sums[n], sums[n + 1], sums[n + 2:], s.epsilon))
            if _relative_gap(objectives[bag], bounds[bag]) <= s.target_gap or mu[bag] <= s.c * NARROWEST:
                continue
            active.append(bag)
            points = weights[bag] + STEPS[:, None] * directions[bag]
            best = int(np.argmin((points ** 2).sum(axis=1) / 2 + sums[:n]))
            weights[bag] = points[best]
            if STEPS[best] == 0 or STEPS[best] >= 0.5 or decrements[bag] <= mu[bag]:
                mu[bag] /= 2
    return examples, np.nan_to_num(objectives), bounds


def train_ensemble(bagged: DataFrame, settings: SvrSettings | None = None) -> tuple[DataFrame, SvrSettings]:
    """Fit one SVR per bag. Returns ``(bag, feature, weight)`` for non-zero weights.

    ``bagged`` holds ``(bags, label, features)`` rows, see :func:`prepare_training_rows`. ``settings`` receives each bag's
    objective and proven gap; a bag without examples has zero weights.
    """
    s = settings or SvrSettings()
    weights, mu = np.zeros((s.bags, s.dimension + 1)), np.full(s.bags, s.c * WIDEST)
    _, objectives, bounds = _minimise(prepare_training_rows(bagged, s.dimension), s, weights, mu)
    s.objectives, s.smoothing = objectives.tolist(), mu.tolist()
    s.gaps = [_relative_gap(*pair) for pair in zip(s.objectives, bounds.tolist())]
    s.zero_models = [bag for bag in range(s.bags) if not weights[bag].any()]
    out = [(bag, feature, float(weights[bag, feature])) for bag in range(s.bags)
           for feature in np.nonzero(weights[bag])[0].tolist()]
    return bagged.sparkSession.createDataFrame(out, "bag int, feature int, weight double"), s


def training_gaps(bagged: DataFrame, weights: DataFrame, settings: SvrSettings) -> DataFrame:
    """How far each bag's weights are from the best possible fit, with a proven bound.

    One row per bag, empty ones included: ``bag``, ``examples``, ``objective`` of the
    given weights, ``lower_bound`` (no weights whatever reach less) and ``gap`` =
    (objective - lower_bound) / objective. ``settings.smoothing`` of the training, if
    there, lets the proof start where the training ended.
    """
    s = settings
    dense = np.zeros((s.bags, s.dimension + 1))
    for r in weights.collect():
        dense[r["bag"], r["feature"]] = r["weight"]
    mu = np.array(s.smoothing or [s.c * WIDEST] * s.bags)
    examples, objectives, bounds = _minimise(prepare_training_rows(bagged, s.dimension), s, dense, mu, keep=True)
    out = [(bag, int(examples[bag]), float(objectives[bag]), float(bounds[bag]),
            float(_relative_gap(objectives[bag], bounds[bag]))) for bag in range(s.bags)]
    return bagged.sparkSession.createDataFrame(
        out, "bag int, examples bigint, objective double, lower_bound double, gap double")


def mean_weights(weights: DataFrame, models: int) -> dict[int, float]:
    """Average the ``models`` weight vectors (absent weights count as 0).

    The result has at most one entry per feature, so it is small and is
    collected once per job.
    """
    avg = weights.groupBy("feature").agg((F.sum("weight") / F.lit(float(models))).alias("w"))
    return {int(r["feature"]): float(r["w"]) for r in avg.collect()}


def dot_with(features: Column, coefficients: dict[int, float]) -> Column:
    """``sum over entries of coefficient[key] * value`` for a ``map<int,double>`` column."""
    if not coefficients:
        return F.lit(0.0)
    table = F.array(*[F.lit(coefficients.get(k, 0.0)) for k in range(max(coefficients) + 1)])
    return F.aggregate(F.map_entries(features), F.lit(0.0),
                       lambda acc, e: acc + F.coalesce(F.get(table, e["key"]), F.lit(0.0)) * e["value"])


def score_ensemble(examples: DataFrame, weights: DataFrame, models: int) -> DataFrame:
    """``+score``: the mean over models of the dot product with each model's weights."""
    return examples.withColumn("score", dot_with(F.col("features"), mean_weights(weights, models)))


def predict_labels(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``prediction`` = 1 when the score is strictly above ``threshold``."""
    return scores.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def accuracy(scores: DataFrame, threshold: float = 0.48) -> DataFrame:
    """Share of rows whose label equals (score >= threshold): ``(total, correct, percent)``."""
    hit = F.col("label") == F.when(F.col("score") >= threshold, 1.0).otherwise(0.0)
    agg = scores.agg(F.count(F.lit(1)).alias("total"), F.count_if(hit).alias("correct"))
    return agg.select(F.col("total").cast("bigint"), F.col("correct").cast("bigint"),
                      (F.lit(100.0) * F.col("correct") / F.col("total")).alias("percent"))


def threshold_table(scores: DataFrame) -> DataFrame:
    """What each distinct score would mean as the threshold for calling a row present.

    Columns: ``threshold``, the counts ``hits``, ``false_alarms``, ``misses`` and
    ``correct_absences``, then ``precision``, ``recall`` (null if no row is
    present) and ``percent`` of rows called rightly.
    """
    present = F.col("label") == 1.0
    steps = scores.groupBy(F.col("score").alias("threshold")).agg(
        F.count_if(present).alias("hits"), F.count_if(~present).alias("false_alarms"))
    totals = scores.agg(F.count_if(present).alias("present"), F.count_if(~present).alias("absent"))
    counts = running_totals(steps, [F.desc("threshold")], ["hits", "false_alarms"]).crossJoin(
        F.broadcast(totals)).withColumns({
            "misses": F.col("present") - F.col("hits"),
            "correct_absences": F.col("absent") - F.col("false_alarms")})
    return counts.select(
        "threshold", "hits", "false_alarms", "misses", "correct_absences",
        (F.col("hits") / (F.col("hits") + F.col("false_alarms"))).alias("precision"),
        F.when(F.col("present") > 0, F.col("hits") / F.col("present")).alias("recall"),
        (100.0 * (F.col("hits") + F.col("correct_absences")) / (F.col("present") + F.col("absent"))).alias("percent"))
