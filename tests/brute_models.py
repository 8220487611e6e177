"""Plain numpy versions of the growth models, one curve at a time, for tests."""

from __future__ import annotations

import math

import numpy as np

REG, MIX = 0.3, 0.8


def linear(x, y):
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    n = len(x)
    if n < 2:
        return "too_few_rows", None, None
    vx = x.var()
    if vx == 0:
        return "constant_time", None, None
    sy = y.std()
    c = ((x - x.mean()) * (y - y.mean())).mean()
    sx = math.sqrt(vx)
    slope = 0.0 if sy == 0 else math.copysign(max(abs(c) / sx - REG * MIX, 0.0), c) / (sx * (1 + REG * (1 - MIX) / sy))
    return "ok", y.mean() - slope * x.mean(), slope


def quadratic(x, y, iters=200000):
    """Coordinate descent on the standardized elastic-net objective until it stops moving."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    n = len(x)
    if n < 3:
        return "too_few_rows", None, None, None
    if x.var() == 0:
        return "constant_time", None, None, None
    f = np.stack([x, x * x], axis=1)
    if y.std() == 0:
        return "ok", y.mean(), 0.0, 0.0
    mu, sd = f.mean(0), f.std(0)
    z = (f - mu) / sd
    sy = y.std()
    yc = (y - y.mean()) / sy
    R = z.T @ z / n
    r = z.T @ yc / n
    d, t = REG * (1 - MIX) / sy, REG * MIX / sy
    A = R + d * np.eye(2)
    u = np.zeros(2)
    for _ in range(iters):
        old = u.copy()
        for j in range(2):
            rho = r[j] - A[j, 1 - j] * u[1 - j]
            u[j] = math.copysign(max(abs(rho) - t, 0.0), rho) / A[j, j]
        if np.max(np.abs(u - old)) < 1e-16:
            break
    b = u * sy / sd
    return "ok", y.mean() - b @ mu, b[0], b[1]


def poisson(x, y, max_iter=10, tol=1e-6):
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    n = len(x)
    if n < 2:
        return "too_few_rows", None, None, 0
    if x.var() == 0:
        return "constant_time", None, None, 0
    z = np.log(np.maximum(y, 0.1))
    sz = z.std()
    b = 0.0 if sz == 0 else ((x - x.mean()) * (z - z.mean())).mean() / (x.var() * (1 + REG / sz))
    a = z.mean() - b * x.mean()
    for it in range(1, max_iter + 1):
        eta = a + b * x
        w = np.exp(eta)
        zz = eta + y / w - 1
        W = w.sum()
        xw = (w * x).sum() / W
        zw = (w * zz).sum() / W
        v = (w * (x - xw) ** 2).sum() / W
        c = (w * (x - xw) * (zz - zw)).sum() / W
        nb = c / (v + REG)
        na = zw - nb * xw
        change = max(abs(na - a), abs(nb - b))
        a, b = na, nb
        if change < tol:
            return "ok", a, b, it
    return "not_converged", a, b, max_iter


def poisson_diagnostics(x, y, a, b):
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    mu = np.exp(a + b * x)
    W = mu.sum()
    xw = (mu * x).sum() / W
    v = (mu * (x - xw) ** 2).sum() / W
    se_b = math.sqrt(1 / (W * (v + REG)))
    se_a = math.sqrt((1 + xw * xw / (v + REG)) / W)

    def dev(yv, m):
        t = np.where(yv > 0, yv * np.log(np.where(yv > 0, yv, 1) / m), 0.0)
        return 2 * (t - (yv - m))

    d = dev(y, mu)
    nd = dev(y, np.full_like(y, y.mean()))
    aic = 4 - 2 * sum(yi * math.log(mi) - mi - math.lgamma(yi + 1) for yi, mi in zip(y, mu))
    return {"se_intercept": se_a, "se_slope": se_b, "deviance": d.sum(), "null_deviance": nd.sum(),
            "aic": aic, "residuals": np.sign(y - mu) * np.sqrt(np.maximum(d, 0))}
