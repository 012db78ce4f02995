"""Customer lifetime value: repeat-purchase summary, BG/NBD and Gamma-Gamma models.

The model inputs per customer are (x, t_x, T, m): repeat purchase days, the
span from first to last purchase day, the age at the as-of date and the mean
spend of repeat days. Scoring runs in Arrow-batched pandas UDFs (the
hypergeometric series has no SQL form). Fitting maximises the likelihood on
the driver with a quasi-Newton search over log-parameters; every iteration is
one Spark aggregation over a persisted histogram of model inputs, evaluating
the likelihood and its gradient at a whole line-search batch of points in one
pass. Log-gamma terms depend only on the parameters and the integer x, so
they are summed on the driver from the histogram of x, whose size is bounded
by the number of calendar days, not by the number of customers.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import special
from tillroll.functions.columns import round_half_even

# Ship the NumPy model code inside the UDFs, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(special)

DEFAULT_AS_OF = dt.date(2011, 12, 31)


def _lit_date(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def clv_summary(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: x = purchase days − 1, t_x, T (days) and m = mean spend of repeat days."""
    daily = (sales.where(F.col("invoice_date") <= _lit_date(as_of))
             .groupBy("customer_id", "invoice_date")
             .agg(F.sum("total_amount").alias("spend")))
    per_customer = daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("invoice_date").alias("first_day"),
        F.max("invoice_date").alias("last_day"),
        F.sum("spend").alias("total"),
        F.min_by("spend", "invoice_date").alias("first_spend"))
    x = F.col("days") - 1
    return per_customer.select(
        "customer_id",
        x.cast("long").alias("x"),
        F.datediff("last_day", "first_day").alias("t_x"),
        F.datediff(_lit_date(as_of), F.col("first_day")).alias("T"),
        F.when(x > 0, (F.col("total") - F.col("first_spend")).cast("double") / x).otherwise(F.lit(0.0)).alias("m"))


# ---------------------------------------------------------------- scoring

def expected_purchases(summary: DataFrame, params: dict, t: float = 365.0) -> DataFrame:
    """Expected purchases of each customer in the next ``t`` days under BG/NBD ``params``."""
    r, alpha, a, b = (float(params[k]) for k in ("r", "alpha", "a", "b"))

    @F.pandas_udf("double")
    def expected(x: pd.Series, t_x: pd.Series, big_t: pd.Series) -> pd.Series:
        y = special.bgnbd_expected(x.to_numpy(float), t_x.to_numpy(float), big_t.to_numpy(float),
                                   np.full(len(x), float(t)), r, alpha, a, b)
        return pd.Series(y).replace([np.inf, -np.inf], np.nan)

    return summary.select("customer_id", F.nanvl(expected("x", "t_x", "T"), F.lit(None)).alias("expected_purchases"))


def probability_alive(summary: DataFrame, params: dict) -> DataFrame:
    """P(customer still active | x, t_x, T) under BG/NBD (Fader, Hardie and Lee 2005, eq. 11).

    1 / (1 + δ(x>0)·a/(b+x−1)·((α+T)/(α+t_x))^(r+x)); evaluated in log space
    so heavy buyers cannot overflow. Customers without a repeat purchase are
    alive with probability 1 under the model.
    """
    r, alpha, a, b = (float(params[k]) for k in ("r", "alpha", "a", "b"))
    log_odds = (F.log(F.lit(a)) - F.log(F.lit(b) + F.col("x") - 1)
                + (F.lit(r) + F.col("x")) * (F.log(F.lit(alpha) + F.col("T")) - F.log(F.lit(alpha) + F.col("t_x"))))
    # 1 / (1 + e^s) written to stay finite for large s
    alive = F.when(F.col("x") == 0, F.lit(1.0)).otherwise(
        F.when(log_odds > 0, F.exp(-log_odds) / (F.exp(-log_odds) + 1)).otherwise(1 / (F.exp(log_odds) + 1)))
    return summary.select("customer_id", "x", "t_x", "T", alive.alias("p_alive"))


def expected_spend_column(params: dict) -> F.Column:
    p, q, g = (float(params[k]) for k in ("p", "q", "gamma"))
    den = F.lit(p) * F.col("x") + F.lit(q - 1.0)
    return F.when(den > 0, F.lit(p) * (F.lit(g) + F.col("x") * F.col("m")) / den)


def expected_spend(summary: DataFrame, params: dict) -> DataFrame:
    """Expected spend per purchase of each repeat customer; null when p·x + q ≤ 1."""
    return summary.where(F.col("x") > 0).select("customer_id", expected_spend_column(params).alias("expected_spend"))


def predicted_clv(summary: DataFrame, bgnbd: dict, gamma_gamma: dict, months: int = 12,
                  discount_rate: float = 0.01) -> DataFrame:
    """Discounted ``months``-month revenue per customer, two decimals (halves to even); 0 when x = 0."""
    bg = {k: float(bgnbd[k]) for k in ("r", "alpha", "a", "b")}
    gg = {k: float(gamma_gamma[k]) for k in ("p", "q", "gamma")}

    @F.pandas_udf("double")
    def clv(x: pd.Series, t_x: pd.Series, big_t: pd.Series, m: pd.Series) -> pd.Series:
        v = special.discounted_clv(x.to_numpy(float), t_x.to_numpy(float), big_t.to_numpy(float),
                                   m.to_numpy(float), bg, gg, months, discount_rate)
        return pd.Series(v).replace([np.inf, -np.inf], np.nan)

    value = F.when(F.col("x") > 0, F.nanvl(clv("x", "t_x", "T", "m"), F.lit(None))).otherwise(F.lit(0.0))
    return summary.select("customer_id", round_half_even(value, 2).alias("predicted_clv"))


# ---------------------------------------------------------------- fitting

LOG_BOUND = 18.0  # search limits for log-parameters: e^-18 .. e^18


@dataclass
class FitResult:
    names: tuple[str, ...]
    params: dict
    log_likelihood: float
    customers: int
    converged: bool
    at_bound: bool
    iterations: int = 0
    history: list = field(default_factory=list)


STEPS = (4.0, 2.0, 1.0, 0.5, 0.25, 0.125, 1 / 16, 1 / 32, 1 / 64, 1 / 128, 1 / 512, 1 / 4096, 1 / 65536)


def ascent(phi0: np.ndarray, max_iter: int = 400, tol: float = 1e-13, steps=STEPS):
    """Quasi-Newton (BFGS) ascent in log-parameter space with batched line search.

    A generator that yields lists of points and is sent ``[(ll, grad_phi), ...]``
    for them, so that several searches can share each Spark pass. Returns
    (phi, ll, converged, iterations).
    """
    phi = np.clip(np.asarray(phi0, float), -LOG_BOUND, LOG_BOUND)
    (ll, grad), = yield [phi]
    if not np.isfinite(ll):
        raise ValueError("likelihood is not finite at the starting point")
    hinv = np.eye(len(phi)) / max(1.0, float(np.linalg.norm(grad)))
    quiet = 0
    for it in range(1, max_iter + 1):
        direction = hinv @ grad
        if direction @ grad <= 0:  # not an ascent direction: restart from the gradient
            hinv = np.eye(len(phi)) / max(1.0, float(np.linalg.norm(grad)))
            direction = hinv @ grad
        candidates = [np.clip(phi + s * direction, -LOG_BOUND, LOG_BOUND) for s in steps]
        results = yield candidates
        best = max(range(len(candidates)), key=lambda i: results[i][0] if np.isfinite(results[i][0]) else -np.inf)
        new_ll, new_grad = results[best]
        if not np.isfinite(new_ll) or new_ll <= ll:
            if np.allclose(hinv, np.eye(len(phi)) / max(1.0, float(np.linalg.norm(grad)))):
                return phi, ll, True, it
            hinv = np.eye(len(phi)) / max(1.0, float(np.linalg.norm(grad)))
            quiet += 1
            if quiet > 3:
                return phi, ll, True, it
            continue
        s_vec = candidates[best] - phi
        y_vec = -(new_grad - grad)  # gradient of the function being minimised (−ll)
        sy = float(s_vec @ y_vec)
        improvement = new_ll - ll
        phi, ll, grad = candidates[best], new_ll, new_grad
        if sy > 1e-12:
            rho = 1.0 / sy
            ident = np.eye(len(phi))
            hinv = (ident - rho * np.outer(s_vec, y_vec)) @ hinv @ (ident - rho * np.outer(y_vec, s_vec)) \
                + rho * np.outer(s_vec, s_vec)
        if improvement <= tol * max(1.0, abs(ll)):
            quiet += 1
            if quiet >= 3:
                return phi, ll, True, it
        else:
            quiet = 0
    return phi, ll, False, max_iter


def _maximize(evaluate, phi0: np.ndarray, max_iter: int = 400):
    """Run one ``ascent``; ``evaluate(points)`` answers it in one Spark pass."""
    search = ascent(phi0, max_iter)
    points = next(search)
    while True:
        try:
            points = search.send(evaluate(points))
        except StopIteration as end:
            return end.value


ROWS_PER_PARTITION = 500_000


def _x_histogram(inputs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct repeat counts x, their customer counts (bounded by the calendar) and the input rows."""
    rows = inputs.groupBy("x").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    xs = np.array([row["x"] for row in rows], dtype=float)
    ns = np.array([row["n"] for row in rows], dtype=float)
    return xs, ns, int(sum(row["rows"] for row in rows))


def _fit_inputs(histogram: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Persist the model-input histogram in as many partitions as its size needs.

    Every optimiser iteration is one pass over it, so a small histogram in a
    few partitions keeps each pass to a few tasks, while a large one stays
    spread over the cluster.
    """
    xs, ns, rows = _x_histogram(histogram)
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    return histogram.repartition(parts).persist(), xs, ns


def partition_sums(inputs: DataFrame, partial, thetas: np.ndarray) -> np.ndarray:
    """Sum ``partial(batch, thetas)`` over all rows: NumPy per Arrow batch, one vector per partition.

    Only one short vector per partition reaches the driver.
    """
    def run(batches):
        acc = None
        for pdf in batches:
            if len(pdf):
                v = partial(pdf, thetas)
                acc = v if acc is None else acc + v
        if acc is not None:
            yield pd.DataFrame({"v": [acc.tolist()]})

    rows = inputs.mapInPandas(run, "v array<double>").collect()
    return np.sum([np.array(row["v"]) for row in rows], axis=0)


def _lgamma_v(v: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(t) for t in v])


def _digamma_v(v: np.ndarray) -> np.ndarray:
    return np.array([special.digamma(t) for t in v])


def bgnbd_fit(summary: DataFrame, start: dict | None = None, max_iter: int = 400) -> FitResult:
    """Unpenalised maximum likelihood of BG/NBD (r, alpha, a, b) on customers with x > 0."""
    histogram = (summary.where(F.col("x") > 0)
                 .groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col("x").cast("double").alias("x"), F.col("t_x").cast("double").alias("t_x"),
                         F.col("T").cast("double").alias("T"), F.col("n").cast("double").alias("n")))
    inputs, xs, ns = _fit_inputs(histogram)
    try:
        customers = int(ns.sum())
        if customers == 0:
            raise ValueError("no repeat customers to fit")

        def driver_terms(r, alpha, a, b):
            ll = float(ns @ (_lgamma_v(r + xs) - math.lgamma(r) + math.lgamma(a + b) + _lgamma_v(b + xs)
                             - math.lgamma(b) - _lgamma_v(a + b + xs))) + customers * r * math.log(alpha)
            d_r = float(ns @ (_digamma_v(r + xs) - special.digamma(r))) + customers * math.log(alpha)
            d_alpha = customers * r / alpha
            common = float(ns @ (special.digamma(a + b) - _digamma_v(a + b + xs)))
            d_a = common
            d_b = common + float(ns @ (_digamma_v(b + xs) - special.digamma(b)))
            return ll, np.array([d_r, d_alpha, d_a, d_b])

        def partial(pdf: pd.DataFrame, thetas: np.ndarray) -> np.ndarray:
            x, t_x, big_t, n = (pdf[c].to_numpy(float) for c in ("x", "t_x", "T", "n"))
            out = []
            for r, alpha, a, b in thetas:
                k = r + x
                lu = np.log(alpha + big_t)
                lv = np.log(alpha + t_x)
                l1 = -k * lu
                l2 = math.log(a) - np.log(b + x - 1.0) - k * lv
                lse = np.logaddexp(l1, l2)
                p1 = np.exp(l1 - lse)
                p2 = np.exp(l2 - lse)
                out += [n @ lse, n @ (-p1 * lu - p2 * lv),
                        n @ (-k * (p1 / (alpha + big_t) + p2 / (alpha + t_x))),
                        n @ p2 / a, -(n @ (p2 / (b + x - 1.0)))]
            return np.array(out)

        def evaluate(points):
            thetas = np.exp(np.array(points))
            sums = partition_sums(inputs, partial, thetas).reshape(len(points), 5)
            out = []
            for theta, row in zip(thetas, sums):
                ll0, g0 = driver_terms(*theta)
                out.append((ll0 + row[0], (g0 + row[1:]) * theta))
            return out

        mean_t = float(inputs.agg((F.sum(F.col("n") * F.col("T")) / F.sum("n")).alias("t")).collect()[0]["t"])
        init = start or {"r": 1.0, "alpha": max(mean_t, 1.0), "a": 1.0, "b": 1.0}
        phi0 = np.log([init["r"], init["alpha"], init["a"], init["b"]])
        phi, ll, converged, iterations = _maximize(evaluate, phi0, max_iter=max_iter)
    finally:
        inputs.unpersist()
    theta = np.exp(phi)
    at_bound = bool(np.any(np.abs(phi) >= LOG_BOUND - 1e-9))
    params = dict(zip(("r", "alpha", "a", "b"), map(float, theta)))
    return FitResult(("r", "alpha", "a", "b"), params, float(ll), customers, bool(converged), at_bound, iterations)


def gamma_gamma_fit(summary: DataFrame, start: dict | None = None, max_iter: int = 400) -> FitResult:
    """Unpenalised maximum likelihood of Gamma-Gamma (p, q, gamma) on customers with x > 0 and m > 0."""
    histogram = (summary.where((F.col("x") > 0) & (F.col("m") > 0))
                 .groupBy("x", "m").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col("x").cast("double").alias("x"), "m", F.col("n").cast("double").alias("n")))
    inputs, xs, ns = _fit_inputs(histogram)
    try:
        customers = int(ns.sum())
        if customers == 0:
            raise ValueError("no repeat customers with positive spend to fit")
        fixed = inputs.agg(F.sum(F.col("n") * F.col("x") * F.log("m")).alias("sxlm"),
                           F.sum(F.col("n") * F.log("m")).alias("slm"),
                           F.sum(F.col("n") * F.col("x") * F.log("x")).alias("sxlx"),
                           F.sum(F.col("n") * F.col("m")).alias("sm")).collect()[0]

        def driver_terms(p, q, g):
            px = p * xs
            ll = (float(ns @ (_lgamma_v(px + q) - _lgamma_v(px))) - customers * math.lgamma(q)
                  + customers * q * math.log(g) + p * fixed["sxlm"] - fixed["slm"] + p * fixed["sxlx"])
            d_p = float(ns @ (xs * (_digamma_v(px + q) - _digamma_v(px)))) + fixed["sxlm"] + fixed["sxlx"]
            d_q = float(ns @ _digamma_v(px + q)) - customers * special.digamma(q) + customers * math.log(g)
            d_g = customers * q / g
            return ll, np.array([d_p, d_q, d_g])

        def partial(pdf: pd.DataFrame, thetas: np.ndarray) -> np.ndarray:
            x, m, n = (pdf[c].to_numpy(float) for c in ("x", "m", "n"))
            out = []
            for p, q, g in thetas:
                w = p * x + q
                lg = np.log(g + x * m)
                out += [-(n @ (w * lg)), -(n @ (x * lg)), -(n @ lg), -(n @ (w / (g + x * m)))]
            return np.array(out)

        def evaluate(points):
            thetas = np.exp(np.array(points))
            sums = partition_sums(inputs, partial, thetas).reshape(len(points), 4)
            out = []
            for theta, row in zip(thetas, sums):
                ll0, g0 = driver_terms(*theta)
                out.append((ll0 + row[0], (g0 + row[1:]) * theta))
            return out

        mean_m = fixed["sm"] / customers
        init = start or {"p": 1.0, "q": 2.0, "gamma": max(mean_m, 1e-3)}
        phi0 = np.log([init["p"], init["q"], init["gamma"]])
        phi, ll, converged, iterations = _maximize(evaluate, phi0, max_iter=max_iter)
    finally:
        inputs.unpersist()
    theta = np.exp(phi)
    at_bound = bool(np.any(np.abs(phi) >= LOG_BOUND - 1e-9))
    params = dict(zip(("p", "q", "gamma"), map(float, theta)))
    return FitResult(("p", "q", "gamma"), params, float(ll), customers, bool(converged), at_bound, iterations)


def fit_as_frame(spark, fit: FitResult) -> DataFrame:
    """The fit as a one-row DataFrame: parameters, log-likelihood, customers, flags."""
    cols = [*fit.names, "log_likelihood", "customers", "converged", "at_bound"]
    ddl = ", ".join([f"{n} double" for n in fit.names]) + \
        ", log_likelihood double, customers bigint, converged boolean, at_bound boolean"
    row = tuple([fit.params[n] for n in fit.names] + [fit.log_likelihood, fit.customers, fit.converged, fit.at_bound])
    return spark.createDataFrame([row], ddl).select(*cols)


def holdout_validation(sales: DataFrame, calibration_end=dt.date(2011, 6, 30)):
    """Fit on sales up to ``calibration_end``; compare predicted and actual holdout behaviour.

    Returns (per-customer DataFrame, dict with the fitted parameters and the
    aggregate error of summed purchases).
    """
    cal_end = _lit_date(calibration_end)
    summary = clv_summary(sales, calibration_end).persist()
    try:
        bg = bgnbd_fit(summary)
        gg = gamma_gamma_fit(summary)
    except Exception:
        summary.unpersist()
        raise
    last_day = sales.agg(F.max("invoice_date").alias("d")).collect()[0]["d"]
    cal = calibration_end if isinstance(calibration_end, dt.date) else dt.date.fromisoformat(str(calibration_end))
    horizon = max((last_day - cal).days, 0) if last_day else 0
    holdout = (sales.where(F.col("invoice_date") > cal_end)
               .groupBy("customer_id")
               .agg(F.count_distinct("invoice_date").alias("actual_purchases"),
                    F.sum("total_amount").cast("decimal(28,2)").alias("actual_spend")))
    purchases = expected_purchases(summary, bg.params, float(horizon))
    p, q, g = (gg.params[k] for k in ("p", "q", "gamma"))
    population_mean = p * g / (q - 1.0) if q > 1.0 else None
    spend = F.when(F.col("x") > 0, expected_spend_column(gg.params)).otherwise(F.lit(population_mean))
    result = (summary.select("customer_id", spend.alias("_spend"))
              .join(purchases, "customer_id")
              .join(holdout, "customer_id", "left")
              .select("customer_id",
                      F.coalesce("actual_purchases", F.lit(0)).cast("long").alias("actual_purchases"),
                      F.coalesce("actual_spend", F.lit(0)).cast("decimal(28,2)").alias("actual_spend"),
                      F.col("expected_purchases").alias("predicted_purchases"),
                      (F.col("expected_purchases") * F.col("_spend")).alias("predicted_spend")))
    report = {"bgnbd": bg, "gamma_gamma": gg, "holdout_days": horizon, "summary": summary}
    return result, report
