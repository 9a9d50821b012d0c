"""Plain-Python versions of the statistics, written straight from the
textbook definitions, used as an independent check of the Spark jobs."""

from __future__ import annotations

import math
from statistics import NormalDist


def mean(xs):
    return sum(xs) / len(xs)


def var(xs):
    m = mean(xs)
    return sum((x - m) ** 2 for x in xs) / (len(xs) - 1)


def betainc(a, b, x):
    """Regularised incomplete beta by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - betainc(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1e-300 if abs(d) < 1e-300 else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = 1e-300 if abs(c) < 1e-300 else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0)


def gammaincc(a, x):
    """Upper regularised gamma Q(a, x) by series / continued fraction."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1 - a
    c = 1 / 1e-300
    d = 1 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def welch(a, b):
    u, w = var(a) / len(a), var(b) / len(b)
    t = (mean(a) - mean(b)) / math.sqrt(u + w)
    df = (u + w) ** 2 / (u * u / (len(a) - 1) + w * w / (len(b) - 1))
    return t, df, betainc(df / 2, 0.5, df / (df + t * t))


def midranks(values):
    order = sorted(values)
    first = {}
    count = {}
    for i, v in enumerate(order):
        first.setdefault(v, i)
        count[v] = count.get(v, 0) + 1
    return {v: first[v] + (count[v] + 1) / 2 for v in first}, count


def mann_whitney(a, b):
    ranks, count = midranks(list(a) + list(b))
    n1, n2 = len(a), len(b)
    u = sum(ranks[x] for x in a) - n1 * (n1 + 1) / 2
    ties = sum(t ** 3 - t for t in count.values())
    n = n1 + n2
    u_star = max(u, n1 * n2 - u)
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    if sigma == 0:
        return u, 1.0
    z = (u_star - n1 * n2 / 2 - 0.5) / sigma
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def kruskal(groups):
    pooled = [x for g in groups for x in g]
    ranks, count = midranks(pooled)
    n = len(pooled)
    s = sum(sum(ranks[x] for x in g) ** 2 / len(g) for g in groups)
    ties = sum(t ** 3 - t for t in count.values())
    h = (12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - ties / (n ** 3 - n))
    return h, gammaincc((len(groups) - 1) / 2, h / 2)


def anova(groups):
    n = sum(len(g) for g in groups)
    k = len(groups)
    m = sum(sum(g) for g in groups) / n
    ssb = sum(len(g) * (mean(g) - m) ** 2 for g in groups)
    ssw = sum(sum((x - mean(g)) ** 2 for x in g) for g in groups)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    d1, d2 = k - 1, n - k
    return f, betainc(d2 / 2, d1 / 2, d2 / (d2 + d1 * f))


def shapiro(xs):
    """Royston's (1995) W and p-value, with NormalDist for the normal scores."""
    x = sorted(xs)
    n = len(x)
    nd = NormalDist()
    m = [nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    big_m = sum(v * v for v in m)
    u = 1 / math.sqrt(n)

    def poly(c, z):
        return sum(ci * z ** i for i, ci in enumerate(c))

    an = m[-1] / math.sqrt(big_m) + poly([0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056], u)
    an1 = m[-2] / math.sqrt(big_m) + poly([0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633], u)
    phi = (big_m - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    a = [v / math.sqrt(phi) for v in m]
    a[0], a[1], a[-2], a[-1] = -an, -an1, an1, an
    mu_x = mean(x)
    w = sum(ai * xi for ai, xi in zip(a, x)) ** 2 / sum((xi - mu_x) ** 2 for xi in x)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        y = -math.log(gamma - math.log(1 - w))
        mu = poly([0.5440, -0.39978, 0.025054, -0.0006714], n)
        sigma = math.exp(poly([1.3822, -0.77857, 0.062767, -0.0020322], n))
    else:
        y = math.log(1 - w)
        mu = poly([-1.5861, -0.31082, -0.083751, 0.0038915], math.log(n))
        sigma = math.exp(poly([-0.4803, -0.082676, 0.0030302], math.log(n)))
    return w, 0.5 * math.erfc((y - mu) / (sigma * math.sqrt(2)))
