"""Statistical inference as Spark jobs: odds ratios, Newton-fitted logit models and two-group tests.

Model fitting never collects rows. The complete cases are checkpointed and cached once, so every
Newton step plans against a small stored table; each step is one aggregate returning the gradient,
the information matrix and the log-likelihood. Only those small sums reach the driver, which solves
a p × p system. Predictors are standardised for conditioning and
the estimates transformed back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.numeric import safe_ratio
from cohortlens.session import cut_lineage
from cohortlens.functions.stats import chi_square_upper, normal_two_sided_value, student_t_two_sided

CONST = "const"
TERM_SCHEMA = ("term string, coef double, odds_ratio double, ci_low double, ci_high double, p_value double, "
               "n bigint, events bigint, converged boolean, status string")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# --- crude odds ratio ---------------------------------------------------------------------------------

def crude_odds_ratio(df: DataFrame, outcomes: dict[str, str], exposure: Column, z: float = P.Z_CRUDE) -> DataFrame:
    """2×2 odds ratio and Wald interval per outcome over rows with a known exposure and outcome.

    ``exposure`` is a boolean column (NULL = unknown). If any cell is 0, 0.5 is added to all four for
    the estimate only; the cells are reported uncorrected.
    """
    aggs = []
    for i, col in enumerate(outcomes.values()):
        y = _c(col)
        known = exposure.isNotNull() & y.isNotNull()
        aggs += [F.count_if(known & exposure & (y == 1)).alias(f"a{i}"), F.count_if(known & exposure & (y == 0)).alias(f"b{i}"),
                 F.count_if(known & ~exposure & (y == 1)).alias(f"c{i}"), F.count_if(known & ~exposure & (y == 0)).alias(f"d{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, name in enumerate(outcomes):
        a, b, c, d = [F.col(f"{k}{i}").cast("double") for k in "abcd"]
        corrected = (a == 0) | (b == 0) | (c == 0) | (d == 0)
        adj = lambda x: F.when(corrected, x + 0.5).otherwise(x)
        aa, bb, cc, dd = adj(a), adj(b), adj(c), adj(d)
        log_or = F.log(aa * dd / (bb * cc))
        se = F.sqrt(1 / aa + 1 / bb + 1 / cc + 1 / dd)
        rows.append(F.struct(F.lit(name).alias("outcome"), *[F.col(f"{k}{i}").cast("long").alias(k) for k in "abcd"],
                             F.exp(log_or).alias("odds_ratio"), F.exp(log_or - z * se).alias("ci_low"),
                             F.exp(log_or + z * se).alias("ci_high"), corrected.alias("corrected")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --- design -------------------------------------------------------------------------------------------

def complete_cases(df: DataFrame, outcome: str, predictors: Sequence[str]) -> DataFrame:
    """Rows with every predictor and the outcome known, all as doubles (NaN read as NULL)."""
    cols = []
    for name in [outcome, *predictors]:
        c = _c(name).cast("double")
        cols.append(F.when(~F.isnan(c), c).alias(name))
    return df.select(*cols).dropna()


@dataclass
class FitResult:
    terms: list[str]
    coef: np.ndarray | None = None
    cov: np.ndarray | None = None
    n: int = 0
    events: int = 0
    converged: bool = False
    status: str = "not_fit"
    iterations: int = 0
    loglik: float | None = None
    message: str = ""
    extra: dict = field(default_factory=dict)


def _scales(design: DataFrame, predictors: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    if not predictors:
        return np.zeros(0), np.ones(0)
    row = design.agg(*[F.avg(_c(p)).alias(f"m{i}") for i, p in enumerate(predictors)],
                     *[F.stddev_pop(_c(p)).alias(f"s{i}") for i, p in enumerate(predictors)]).first()
    means = np.array([row[f"m{i}"] or 0.0 for i in range(len(predictors))], dtype=float)
    sds = np.array([row[f"s{i}"] or 0.0 for i in range(len(predictors))], dtype=float)
    sds[sds <= 0] = 1.0
    return means, sds


def _back_transform(means: np.ndarray, sds: np.ndarray) -> np.ndarray:
    """Matrix T with beta = T @ b, where b are coefficients on standardised predictors (const first)."""
    p = len(means) + 1
    t = np.eye(p)
    for j in range(1, p):
        t[j, j] = 1.0 / sds[j - 1]
        t[0, j] = -means[j - 1] / sds[j - 1]
    return t


def _std_columns(predictors: Sequence[str], means: np.ndarray, sds: np.ndarray) -> list[Column]:
    return [F.lit(1.0)] + [(_c(p) - F.lit(float(m))) / F.lit(float(s)) for p, m, s in zip(predictors, means, sds)]


def _with_coefficients(df: DataFrame, values: np.ndarray, prefix: str) -> tuple[DataFrame, list[Column]]:
    """Attach the current coefficients as a broadcast one-row table.

    Passing them as data rather than literals keeps the generated code identical between Newton
    steps, so Spark compiles the aggregate once.
    """
    names = [f"{prefix}{j}" for j in range(len(values))]
    coef = df.sparkSession.createDataFrame([tuple(float(v) for v in values)], ", ".join(f"{n} double" for n in names))
    return df.crossJoin(F.broadcast(coef)), [F.col(n) for n in names]


def _linear_sql(xs: list[str], prefix: str, offset: int = 0) -> str:
    """SQL text of sum_j x_j * _{prefix}{offset + j}, the linear predictor over the coefficient columns."""
    return " + ".join(f"{x} * _{prefix}{offset + j}" for j, x in enumerate(xs))


def fit_logistic(df: DataFrame, outcome: str, predictors: Sequence[str], max_iter: int = P.LOGIT_MAX_ITER,
                 tol: float = 1e-10) -> FitResult:
    """Unpenalised maximum-likelihood logit by Newton-Raphson over distributed sums."""
    terms = [CONST, *predictors]
    design = cut_lineage(complete_cases(df, outcome, predictors))
    try:
        stats = design.agg(F.count(F.lit(1)).alias("n"), F.sum(_c(outcome)).alias("e")).first()
        n, events = int(stats["n"]), int(stats["e"] or 0)
        res = FitResult(terms=terms, n=n, events=events)
        if n == 0 or events == 0 or events == n:
            res.message = "fewer than two outcome levels"
            return res
        means, sds = _scales(design, predictors)
        xs_def = _std_columns(predictors, means, sds)
        p = len(terms)
        std = design.select(_c(outcome).alias("_y"), *[x.alias(f"_x{j}") for j, x in enumerate(xs_def)])
        b = np.zeros(p)
        b[0] = math.log(events / (n - events))
        last_ll = None
        hess = None
        xs = [f"_x{j}" for j in range(p)]
        aggs = [f"sum(_r * _x{j}) AS g{j}" for j in range(p)]
        aggs += [f"sum(_w * _x{j} * _x{k}) AS h{j}_{k}" for j in range(p) for k in range(j, p)]
        aggs.append("sum(_ll) AS ll")
        for it in range(1, max_iter + 1):
            # Per-row terms are projected once; the aggregate only sums products of them. The step is
            # written as SQL text so the JVM parses it in one call instead of one call per operator.
            with_b, _ = _with_coefficients(std, b, "_b")
            rows = with_b.selectExpr("_y", *xs, f"{_linear_sql(xs, 'b')} AS _eta")
            rows = rows.selectExpr("_y", *xs, "_eta", "1.0D / (1.0D + exp(-_eta)) AS _mu")
            rows = rows.selectExpr(*xs, "_y - _mu AS _r", "_mu * (1.0D - _mu) AS _w",
                                   "_y * _eta - (greatest(_eta, 0.0D) + log1p(exp(-abs(_eta)))) AS _ll")
            row = rows.selectExpr(*aggs).first()
            grad = np.array([row[f"g{j}"] for j in range(p)], dtype=float)
            hess = np.zeros((p, p))
            for j in range(p):
                for k in range(j, p):
                    hess[j, k] = hess[k, j] = row[f"h{j}_{k}"]
            ll = float(row["ll"])
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                res.status, res.message, res.iterations = "error", "singular information matrix", it
                return res
            res.iterations = it
            if last_ll is not None and abs(ll - last_ll) <= tol * (abs(ll) + 1.0) and np.max(np.abs(step)) < 1e-6:
                res.converged = True
                break
            b = b + step
            last_ll = ll
            if not np.all(np.isfinite(b)):
                res.status, res.message = "error", "estimates diverged"
                return res
        res.loglik = last_ll
        t = _back_transform(means, sds)
        try:
            cov_std = np.linalg.inv(hess)
        except np.linalg.LinAlgError:
            res.status, res.message = "error", "singular information matrix"
            return res
        res.coef = t @ b
        res.cov = t @ cov_std @ t.T
        res.status = "fit"
        if np.any(np.abs(res.coef) > 30) or not res.converged:
            res.message = "possible separation or non-convergence"
        return res
    finally:
        design.unpersist()


#: An information matrix beyond this condition number has no unique finite estimate.
MAX_CONDITION = 1e12


def fit_logistic_models(df: DataFrame, model: Column, outcome: Column, predictors: dict[str, Column],
                        terms: dict[str, Sequence[str]], max_iter: int = P.LOGIT_MAX_ITER, tol: float = 1e-10) -> dict[str, FitResult]:
    """Unpenalised logits of many models at once; every Newton step is one aggregate grouped by model.

    ``df`` has a row for each record and model that uses it, and ``model`` tells which. ``terms`` names the
    predictors of each model; rows that lack one of them or the outcome are left out of that model alone. A
    model without a unique finite estimate gets status ``error`` or ``not_fit`` and doesn't stop the others.
    """
    names = list(predictors)
    columns = []
    for j, name in enumerate(names):
        value = predictors[name].cast("double")
        users = [m for m, used in terms.items() if name in used]
        columns.append(F.when(~F.col("_model").isin(users), F.lit(0.0)).when(~F.isnan(value), value).alias(f"_x{j + 1}"))
    tagged = df.withColumn("_model", model).filter(F.col("_model").isin(list(terms)))
    design = cut_lineage(tagged.select("_model", outcome.cast("double").alias("_y"), F.lit(1.0).alias("_x0"), *columns).dropna())
    fits = {m: FitResult(terms=[CONST, *used]) for m, used in terms.items()}
    try:
        for row in design.groupBy("_model").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("e")).collect():
            fits[row["_model"]].n, fits[row["_model"]].events = int(row["n"]), int(row["e"])
        means, sds = _scales(design, [f"_x{j + 1}" for j in range(len(names))])
        back = _back_transform(means, sds)
        size = len(names) + 1
        xs = ["_x0", *[f"(_x{j + 1} - {float(m)!r}D) / {float(s)!r}D AS _x{j + 1}" for j, (m, s) in enumerate(zip(means, sds))]]
        scaled = design.selectExpr("_model", "_y", *xs)
        used = {m: [0, *[names.index(t) + 1 for t in terms[m]]] for m in terms}
        state, active = {}, []
        for m, fit in fits.items():
            if 0 < fit.events < fit.n:
                b = np.zeros(size)
                b[0] = math.log(fit.events / (fit.n - fit.events))
                state[m] = (b, np.zeros(size), None)
                active.append(m)
            else:
                fit.message = "fewer than two outcome levels"
        xs = [f"_x{j}" for j in range(size)]
        pairs = [(j, k) for j in range(size) for k in range(j, size) if any(j in u and k in u for u in used.values())]
        sums = [f"sum(_r * _x{j}) AS g{j}" for j in range(size)] + [f"sum(_w * _x{j} * _x{k}) AS h{j}_{k}" for j, k in pairs] + ["sum(_ll) AS ll"]
        schema = "_model string, " + ", ".join(f"_b{j} double" for j in range(size))
        for it in range(1, max_iter + 1):
            if not active:
                break
            coefs = df.sparkSession.createDataFrame([(m, *map(float, state[m][0])) for m in active], schema)
            rows = scaled.join(F.broadcast(coefs), "_model").selectExpr("_model", "_y", *xs, f"{_linear_sql(xs, 'b')} AS _eta")
            rows = rows.selectExpr("_model", "_y", *xs, "_eta", "1.0D / (1.0D + exp(-_eta)) AS _mu")
            rows = rows.selectExpr("_model", *xs, "_y - _mu AS _r", "_mu * (1.0D - _mu) AS _w",
                                   "_y * _eta - (greatest(_eta, 0.0D) + log1p(exp(-abs(_eta)))) AS _ll")
            for row in rows.groupBy("_model").agg(*map(F.expr, sums)).collect():
                m = row["_model"]
                fit, at, (b, step, last) = fits[m], used[m], state[m]
                fit.iterations, ll = it, row["ll"]
                if last is not None and ll < last - 1e-9 * (abs(last) + 1.0):  # overshot: go back half the way
                    state[m] = (b - step / 2, step / 2, last)
                    continue
                hess = np.array([[row[f"h{min(j, k)}_{max(j, k)}"] for k in at] for j in at], dtype=float)
                if not np.all(np.isfinite(hess)) or np.linalg.cond(hess) > MAX_CONDITION:
                    fit.status, fit.message = "error", "no unique finite estimate"
                    active.remove(m)
                    continue
                step = np.zeros(size)
                step[at] = np.linalg.solve(hess, [row[f"g{j}"] for j in at])
                if last is not None and abs(ll - last) <= tol * (abs(ll) + 1.0) and np.max(np.abs(step)) < 1e-6:
                    t = back[np.ix_(at, at)]
                    fit.coef, fit.cov = t @ b[at], t @ np.linalg.inv(hess) @ t.T
                    fit.status, fit.converged, fit.loglik = "fit", True, ll
                    active.remove(m)
                    continue
                state[m] = (b + step, step, ll)
        for m in active:
            fits[m].status, fits[m].message = "error", "not converged"
        return fits
    finally:
        design.unpersist()


def term_rows(res: FitResult, z: float = P.Z_MODEL) -> list[tuple]:
    """(term, coef, ratio, ci_low, ci_high, p) per term of a fitted model; empty if not fitted."""
    if res.status != "fit" or res.coef is None:
        return []
    out = []
    se = np.sqrt(np.maximum(np.diag(res.cov), 0.0))
    for j, term in enumerate(res.terms):
        coef, s = float(res.coef[j]), float(se[j])
        p = normal_two_sided_value(coef / s) if s > 0 else float("nan")
        out.append((term, coef, _exp(coef), _exp(coef - z * s), _exp(coef + z * s), p))
    return out


def _exp(x: float) -> float:
    try:
        return math.exp(x)
    except OverflowError:
        return float("inf")


def logistic_table(spark, res: FitResult, z: float = P.Z_MODEL) -> DataFrame:
    """Per term: coefficient, odds ratio, Wald interval, p, N, events, convergence and status."""
    rows = [(*r, res.n, res.events, res.converged, res.status) for r in term_rows(res, z)]
    return spark.createDataFrame(rows, TERM_SCHEMA)


def diagnostics_table(spark, fits: dict[str, FitResult]) -> DataFrame:
    rows = [(name, r.status, r.n, r.events, r.converged, r.iterations, r.loglik, r.message) for name, r in fits.items()]
    return spark.createDataFrame(rows, "model string, status string, n bigint, events bigint, converged boolean, "
                                       "iterations bigint, loglik double, message string")


# --- multinomial --------------------------------------------------------------------------------------

def fit_multinomial(df: DataFrame, class_col: str, classes: Sequence[str], predictors: Sequence[str],
                    max_iter: int = P.MNLOGIT_MAX_ITER, min_class_rows: int = 0, tol: float = 1e-10) -> FitResult:
    """Baseline-category logit (first class is the reference) by Newton-Raphson over distributed sums."""
    terms = [CONST, *predictors]
    k = len(classes) - 1
    p = len(terms)
    cols = [F.col(f"`{class_col}`").alias("_cls")]
    for name in predictors:
        c = _c(name).cast("double")
        cols.append(F.when(~F.isnan(c), c).alias(name))
    design = cut_lineage(df.filter(_c(class_col).isin(*classes)).select(*cols).dropna())
    try:
        counts_row = design.agg(F.count(F.lit(1)).alias("n"),
                                *[F.count_if(F.col("_cls") == c).alias(f"n{i}") for i, c in enumerate(classes)]).first()
        n = int(counts_row["n"])
        class_n = [int(counts_row[f"n{i}"]) for i in range(len(classes))]
        res = FitResult(terms=terms, n=n, extra={"class_n": dict(zip(classes, class_n))})
        if n == 0 or min(class_n) == 0 or min(class_n) < min_class_rows:
            res.message = "a class has too few complete rows"
            return res
        means, sds = _scales(design, predictors)
        xs_def = _std_columns(predictors, means, sds)
        std = design.select(*[(F.col("_cls") == c).cast("double").alias(f"_y{i}") for i, c in enumerate(classes[1:])],
                            *[x.alias(f"_x{j}") for j, x in enumerate(xs_def)])
        b = np.zeros((k, p))
        for i in range(k):
            b[i, 0] = math.log(class_n[i + 1] / class_n[0])
        last_ll = None
        info = None
        xs = [f"_x{j}" for j in range(p)]
        ys = [f"_y{i}" for i in range(k)]
        etas = [f"_eta{i}" for i in range(k)]
        probs = [f"_p{i}" for i in range(k)]
        aggs = []
        for i in range(k):
            aggs += [f"sum(({ys[i]} - {probs[i]}) * _x{j}) AS g{i}_{j}" for j in range(p)]
        for i in range(k):
            for l in range(i, k):
                wt = f"{probs[i]} * (1.0D - {probs[i]})" if i == l else f"(-{probs[i]}) * {probs[l]}"
                aggs += [f"sum({wt} * _x{j} * _x{m}) AS h{i}_{l}_{j}_{m}" for j in range(p) for m in range(j, p)]
        ll_terms = " + ".join(f"{ys[i]} * {etas[i]}" for i in range(k))
        aggs.append(f"sum(({ll_terms}) - (_top + log(_den))) AS ll")
        denom = " + ".join(["exp(-_top)"] + [f"exp({e} - _top)" for e in etas])
        for it in range(1, max_iter + 1):
            # Linear predictors, then stable class probabilities, each projected once per row; the step
            # is SQL text so the JVM parses it in one call instead of one call per operator.
            with_b, _ = _with_coefficients(std, b.reshape(-1), "_b")
            rows = with_b.selectExpr(*ys, *xs, *[f"{_linear_sql(xs, 'b', i * p)} AS _eta{i}" for i in range(k)])
            rows = rows.selectExpr(*ys, *xs, *etas, f"greatest(0.0D, {', '.join(etas)}) AS _top")
            rows = rows.selectExpr(*ys, *xs, *etas, "_top", f"{denom} AS _den")
            rows = rows.selectExpr(*ys, *xs, *etas, "_top", "_den",
                                   *[f"exp({etas[i]} - _top) / _den AS {probs[i]}" for i in range(k)])
            row = rows.selectExpr(*aggs).first()
            grad = np.array([row[f"g{i}_{j}"] for i in range(k) for j in range(p)], dtype=float)
            info = np.zeros((k * p, k * p))
            for i in range(k):
                for l in range(i, k):
                    for j in range(p):
                        for m in range(j, p):
                            v = row[f"h{i}_{l}_{j}_{m}"]
                            for (r, c) in ((i * p + j, l * p + m), (i * p + m, l * p + j)):
                                info[r, c] = info[c, r] = v
            ll = float(row["ll"])
            try:
                step = np.linalg.solve(info, grad)
            except np.linalg.LinAlgError:
                res.status, res.message, res.iterations = "error", "singular information matrix", it
                return res
            res.iterations = it
            if last_ll is not None and abs(ll - last_ll) <= tol * (abs(ll) + 1.0) and np.max(np.abs(step)) < 1e-6:
                res.converged = True
                break
            b = b + step.reshape(k, p)
            last_ll = ll
            if not np.all(np.isfinite(b)):
                res.status, res.message = "error", "estimates diverged"
                return res
        res.loglik = last_ll
        t = _back_transform(means, sds)
        big_t = np.kron(np.eye(k), t)
        cov_std = np.linalg.inv(info)
        res.coef = (b @ t.T)
        res.cov = big_t @ cov_std @ big_t.T
        res.status = "fit"
        res.extra["contrasts"] = list(classes[1:])
        return res
    finally:
        design.unpersist()


MN_SCHEMA = "contrast string, term string, coef double, rrr double, ci_low double, ci_high double, p_value double, n bigint"


def multinomial_table(spark, res: FitResult, z: float = P.Z_MODEL) -> DataFrame:
    """Per contrast and term: coefficient, relative risk ratio, Wald interval, p and N."""
    rows = []
    if res.status == "fit":
        p = len(res.terms)
        se = np.sqrt(np.maximum(np.diag(res.cov), 0.0))
        for i, contrast in enumerate(res.extra["contrasts"]):
            for j, term in enumerate(res.terms):
                coef, s = float(res.coef[i, j]), float(se[i * p + j])
                pv = normal_two_sided_value(coef / s) if s > 0 else float("nan")
                rows.append((contrast, term, coef, _exp(coef), _exp(coef - z * s), _exp(coef + z * s), pv, res.n))
    return spark.createDataFrame(rows, MN_SCHEMA)


# --- two-group tests ------------------------------------------------------------------------------------

def welch_t_test(df: DataFrame, group_col: str, variables: Sequence[str], group1: str = P.SPONTANEOUS,
                 group2: str = P.INDUCED) -> DataFrame:
    """Two-sided unequal-variance t-test per variable, all variables from one aggregate."""
    g = _c(group_col)
    aggs = []
    for i, v in enumerate(variables):
        c = _c(v).cast("double")
        c = F.when(~F.isnan(c), c)
        for k, lv in ((1, group1), (2, group2)):
            x = F.when(g == lv, c)
            aggs += [F.count(x).alias(f"n{k}_{i}"), F.avg(x).alias(f"m{k}_{i}"), F.var_samp(x).alias(f"v{k}_{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, v in enumerate(variables):
        n1, n2 = F.col(f"n1_{i}").cast("double"), F.col(f"n2_{i}").cast("double")
        ok = (n1 >= 2) & (n2 >= 2)
        a1, a2 = F.col(f"v1_{i}") / n1, F.col(f"v2_{i}") / n2
        t = F.when(ok & ((a1 + a2) > 0), (F.col(f"m1_{i}") - F.col(f"m2_{i}")) / F.sqrt(a1 + a2))
        dof = F.when(ok & ((a1 + a2) > 0), (a1 + a2) * (a1 + a2) / (a1 * a1 / (n1 - 1) + a2 * a2 / (n2 - 1)))
        rows.append(F.struct(F.lit(v).alias("variable"), F.col(f"n1_{i}").cast("long").alias("n1"),
                             F.col(f"n2_{i}").cast("long").alias("n2"), t.alias("t"), dof.alias("df")))
    out = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("p_value", student_t_two_sided(F.col("t"), F.col("df")))


def chi_square_test(df: DataFrame, group_col: str, variables: Sequence[str],
                    groups: Sequence[str] | None = P.ONSET_LEVELS) -> DataFrame:
    """Pearson chi-square of category × group per variable, no continuity correction."""
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), _c(v).cast("string").alias("value")) for v in variables])
    base = df if groups is None else df.filter(_c(group_col).isin(*groups))
    long = (base.select(_c(group_col).cast("string").alias("grp"), F.explode(pairs).alias("p")).select("grp", "p.*")
            .filter(F.col("value").isNotNull() & F.col("grp").isNotNull()))
    counts = long.groupBy("variable", "value", "grp").agg(F.count(F.lit(1)).alias("o"))
    values = counts.select("variable", "value").distinct()
    grps = counts.select("variable", "grp").distinct()
    grid = values.join(grps, "variable")
    cells = grid.join(counts, ["variable", "value", "grp"], "left").withColumn("o", F.coalesce("o", F.lit(0)).cast("double"))
    rt = cells.groupBy("variable", "value").agg(F.sum("o").alias("rt"))
    ct = cells.groupBy("variable", "grp").agg(F.sum("o").alias("ct"))
    tot = cells.groupBy("variable").agg(F.sum("o").alias("tot"), F.countDistinct("value").alias("r"),
                                        F.countDistinct("grp").alias("c"))
    e = (cells.join(rt, ["variable", "value"]).join(ct, ["variable", "grp"]).join(tot, "variable")
         .withColumn("e", F.col("rt") * F.col("ct") / F.col("tot")))
    stat = e.groupBy("variable").agg(F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("statistic"),
                                     F.first("r").alias("r"), F.first("c").alias("c"))
    declared = spark.createDataFrame([(i, v) for i, v in enumerate(variables)], "_pos bigint, variable string")
    out = F.broadcast(declared).join(stat, "variable", "left")
    valid = F.coalesce(F.col("r"), F.lit(0)) >= 2
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("long")
    return out.select("variable", F.coalesce("r", F.lit(0)).cast("long").alias("categories"),
                      F.when(valid, F.col("statistic")).alias("statistic"), F.when(valid, dof).alias("dof"), "_pos") \
        .withColumn("p_value", chi_square_upper(F.col("statistic"), F.col("dof").cast("double"))) \
        .orderBy("_pos").drop("_pos")
