"""Revenue that today's customers are expected to bring, and how far the fitted models leave it open.

Both lifetime-value models are refitted on many resamples of the customers.
No resample is stored: a customer's count in each follows from the customer's
key. All refits climb in step, so one pass over the customers serves a step of
every one of them, and only sums as long as their parameters reach the driver.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import resampling, special
from tillroll.operators import clv

cloudpickle.register_pickle_by_value(resampling)
log = logging.getLogger(__name__)

DRAWS = 300
# lengths tried along each direction of ascent
STEPS = (2.0, 1.0, 0.5, 0.125, 1 / 64, 1 / 2048)
# cells of equal purchase history that one task values
CELLS_PER_PARTITION = 20_000


# a refit ends when a further step promises a smaller gain in log-likelihood: about a thousandth of a standard error
SMALL_GAIN = 1e-6
MOST_STEPS = 20


def _slopes(batch: pd.DataFrame, weights, points: dict) -> np.ndarray:
    """Likelihoods and slopes of both models for all points; keys are (model, resample)."""
    x, t_x, age, m = (batch[c].to_numpy(float) for c in ("x", "t_x", "T", "m"))
    spent, parts, drawn = m > 0, [], None
    for (model, draw), thetas in points.items():
        if draw != drawn:
            w, drawn = weights(batch, draw), draw
        for theta in thetas:
            parts.append(resampling.spend_likelihood(theta, x[spent], m[spent], w[spent]) if model
                         else resampling.purchase_likelihood(theta, x, t_x, age, w))
    return np.concatenate(parts)


def _spreads(customers: DataFrame, start: np.ndarray, width: float = 1e-4) -> list[np.ndarray | None]:
    """Per model the inverse curvature of its log-likelihood around its fit, or None where that is no peak."""
    fits = [np.log(start[:4]), np.log(start[4:])]
    points = {(model, 0): np.exp(np.concatenate([phi + width * np.eye(len(phi)), phi - width * np.eye(len(phi))])) for model, phi in enumerate(fits)}
    found = clv.partition_sums(customers, lambda batch, points: _slopes(batch, lambda batch, _: np.ones(len(batch)), points), points)
    spreads, at = [], 0
    for thetas in points.values():
        n = thetas.shape[1]
        slopes = found[at:at + 2 * n * (n + 1)].reshape(2 * n, n + 1)[:, 1:] * thetas
        at += 2 * n * (n + 1)
        curvature = (slopes[n:] - slopes[:n]) / (2 * width)
        curvature = (curvature + curvature.T) / 2
        peak = np.isfinite(curvature).all() and np.linalg.eigvalsh(curvature)[0] > 0
        spreads.append(np.linalg.inv(curvature) if peak else None)
    return spreads


def _search(phi: np.ndarray, spread: np.ndarray | None):
    """A search like ``clv.ascent`` that starts close to the peak, with the curvature there known.

    Whole steps then nearly always do, one point each. Where one doesn't rise,
    the search goes on with many lengths at a time.
    """
    if spread is not None:
        (height, slope), = yield [phi]
        for step in range(MOST_STEPS):
            move = spread @ slope
            if not np.isfinite(height) or not move @ slope >= 0:
                break
            if move @ slope < 2 * SMALL_GAIN:
                return phi, height, True, step
            (higher, following), = yield [phi + move]
            if not higher > height or np.abs(phi + move).max() > clv.LOG_BOUND:
                break
            bend = slope - following
            if (along := float(move @ bend)) > 0:
                turn = np.eye(len(phi)) - np.outer(move, bend) / along
                spread = turn @ spread @ turn.T + np.outer(move, move) / along
            phi, height, slope = phi + move, higher, following
    return (yield from clv.ascent(phi, tol=1e-10, steps=STEPS))


def _refit(customers: DataFrame, start: np.ndarray, draws: int) -> np.ndarray:
    """Parameters (r, alpha, a, b, p, q, gamma) of both models, one row per resample."""
    spreads = _spreads(customers, start)
    searches = {(model, draw): _search(np.log(start[:4] if model == 0 else start[4:]), spreads[model])
                for draw in range(draws) for model in (0, 1)}
    asked = {key: next(search) for key, search in searches.items()}
    drawn = lambda batch, draw: resampling.draw_weights(batch["key"].to_numpy().view(np.uint64), draw)
    fitted = np.zeros((draws, 7))
    converged = 0
    while asked:
        points = {key: np.exp(np.array(found)) for key, found in asked.items()}

        found, at = clv.partition_sums(customers, lambda batch, points: _slopes(batch, drawn, points), points), 0
        for key, thetas in points.items():
            rows = found[at:at + thetas.shape[0] * (thetas.shape[1] + 1)].reshape(len(thetas), -1)
            at += rows.size
            try:
                asked[key] = searches[key].send([(row[0], row[1:] * theta) for row, theta in zip(rows, thetas)])
            except StopIteration as end:
                model, draw = key
                fitted[draw, 4 * model:4 + 3 * model] = np.exp(end.value[0])
                converged += end.value[2]
                del asked[key]
    log.info("%s of %s refits converged", converged, 2 * draws)
    return fitted


def _revenue(customers: DataFrame, parameters: np.ndarray, months: int, discount: float) -> np.ndarray:
    """Discounted revenue of all customers up to each month, one row per parameter vector.

    Expected spend is linear in a customer's mean spend, so customers with the
    same purchase history are valued together. The day of the last purchase
    only says how likely they are still active; what they buy then is worked
    out once for all such days.
    """
    cells = customers.groupBy("x", "t_x", "T").agg(F.count("*").alias("n"), F.sum("m").alias("m"))
    tasks = max(customers.sparkSession.sparkContext.defaultParallelism, -(-cells.count() // CELLS_PER_PARTITION))

    def value(batch: pd.DataFrame, parameters: np.ndarray) -> np.ndarray:
        x, t_x, age, n, m = (batch[c].to_numpy(float) for c in ("x", "t_x", "T", "n", "m"))
        (of_x, of_age), kind = np.unique([x, age], axis=1, return_inverse=True)
        kind = kind.ravel()
        ahead = np.repeat(np.arange(1, months + 1), len(of_x))
        parts = []
        for r, alpha, a, b, p, q, g in parameters:
            bought = special.expected_if_active(np.tile(of_x, months), np.tile(of_age, months), 30.0 * ahead, r, alpha, a, b)
            each = np.diff(bought.reshape(months, -1), axis=0, prepend=0.0)
            # customers whose spend has no mean add nothing
            share = p * x + q - 1
            spend = np.where(share > 0, p * (n * g + x * m) / np.where(share > 0, share, 1.0), 0.0)
            spend = np.bincount(kind, spend / (1.0 + special.dropout_odds(x, t_x, age, r, alpha, a, b)), len(of_x))
            parts.append(np.cumsum(each @ spend / (1 + discount) ** np.arange(1, months + 1)))
        return np.concatenate(parts)

    return clv.partition_sums(cells.repartition(tasks, "x", "T").sortWithinPartitions("x", "T"), value, parameters).reshape(len(parameters), months)


def revenue_forecast(summary: DataFrame, months: int = 12, discount: float = 0.01, draws: int = DRAWS) -> DataFrame:
    """``month, expected_revenue, low, high``: revenue of repeat customers up to each month.

    ``low`` and ``high`` are the 5th and 95th percentile over refits on
    ``draws`` resamples of the customers. They show how uncertain the
    parameters are, not chance in later purchases. Without customers to fit
    all three are 0.
    """
    spark = summary.sparkSession
    repeat = summary.where("x > 0").select(F.xxhash64("customer_id").alias("key"), "x", "t_x", "T", "m").persist()
    try:
        values = np.zeros((1, months))
        if repeat.where("m > 0").limit(1).count():
            purchases, spend = clv.bgnbd_fit(repeat), clv.gamma_gamma_fit(repeat)
            log.info("BG/NBD converged=%s at_bound=%s; Gamma-Gamma converged=%s at_bound=%s",
                     purchases.converged, purchases.at_bound, spend.converged, spend.at_bound)
            best = np.array([*purchases.params.values(), *spend.params.values()])
            spread = repeat.repartition(max(1, -(-repeat.count() // clv.ROWS_PER_PARTITION))).persist()
            try:
                values = _revenue(repeat, np.vstack([best, _refit(spread, best, draws)]), months, discount)
            finally:
                spread.unpersist()
    finally:
        repeat.unpersist()
    low, high = np.percentile(values[1:] if len(values) > 1 else values, [5, 95], axis=0)
    rows = [(k + 1, float(values[0, k]), float(low[k]), float(high[k])) for k in range(months)]
    return spark.createDataFrame(rows, "month int, expected_revenue double, low double, high double")
