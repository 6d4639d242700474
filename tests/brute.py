"""A plain, one-candidate-at-a-time checker used to test the batched plans.

Works on small tables in pandas.  NULL and NaN are kept apart: NULL comes from
the Arrow validity mask, NaN is a value equal to itself.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

NULL = -1


def load(path, columns):
    table = pq.read_table(path, columns=columns)
    frame = {}
    raw = {}
    for c in columns:
        arr = table.column(c)
        nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False))
        values = arr.to_pandas()
        codes, _ = pd.factorize(values, use_na_sentinel=False)
        codes = codes.astype(np.int64)
        codes[nulls] = NULL
        frame[c] = codes
        raw[c] = (values, nulls, str(arr.type))
    return pd.DataFrame(frame), raw


def _groups(codes, lhs):
    return codes.groupby(list(lhs), sort=False, dropna=False).ngroup().to_numpy()


def exact(codes, raw, lhs, rhs, nulls="value"):
    g = _groups(codes, lhs)
    a = codes[rhs].to_numpy()
    if nulls == "ignore":
        keep = a != NULL
        g, a = g[keep], a[keep]
    pairs = pd.DataFrame({"g": g, "a": a}).drop_duplicates()
    return not pairs["g"].duplicated().any()


def _top_total(codes, lhs, rhs):
    g = _groups(codes, lhs)
    df = pd.DataFrame({"g": g, "a": codes[rhs].to_numpy()})
    counts = df.groupby(["g", "a"]).size().groupby(level=0)
    return counts.max(), counts.sum()


def soft(codes, raw, lhs, rhs, tau=Decimal("0.8")):
    top, total = _top_total(codes, lhs, rhs)
    return all(Decimal(int(t)) >= tau * Decimal(int(n)) for t, n in zip(top, total))


def soft_table(codes, raw, lhs, rhs, tau=Decimal("0.8")):
    top, total = _top_total(codes, lhs, rhs)
    return Decimal(int(top.sum())) >= tau * Decimal(int(total.sum()))


def _dec(x):
    return Decimal(float(x)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)


def delta(codes, raw, lhs, rhs, d=Decimal("0.1"), arithmetic="decimal"):
    values, nulls, typ = raw[rhs]
    g = _groups(codes, lhs)
    df = pd.DataFrame({"g": g, "v": values, "null": nulls})
    df = df[~df["null"]]
    for _, grp in df.groupby("g"):
        v = grp["v"]
        if typ.startswith("timestamp"):
            spread = (v.max() - v.min()).value // 1000  # microseconds
            if not spread < int(d * 60_000_000):
                return False
            continue
        vals = v.astype(float).to_numpy()
        nan = np.isnan(vals)
        if nan.any():
            if not nan.all():
                return False
            continue
        lo, hi = vals.min(), vals.max()
        if arithmetic == "float":
            if not (hi - lo < float(d)) and lo != hi:
                return False
        elif not (_dec(hi) - _dec(lo) <= d):
            return False
    return True


def at_most_two(codes, raw, lhs, rhs):
    g = _groups(codes, lhs)
    pairs = pd.DataFrame({"g": g, "a": codes[rhs].to_numpy()}).drop_duplicates()
    return pairs.groupby("g").size().max() <= 2 if len(pairs) else True


def all_holding(codes, raw, columns, test, max_lhs=3, rhs_ok=lambda c: True, **kw):
    out = set()
    for k in range(1, max_lhs + 1):
        for lhs in combinations(columns, k):
            for rhs in columns:
                if rhs not in lhs and rhs_ok(rhs) and test(codes, raw, lhs, rhs, **kw):
                    out.add((",".join(sorted(lhs)), rhs))
    return out


def minimal(holding):
    out = set()
    for lhs, rhs in holding:
        names = lhs.split(",")
        subsets = [",".join(sorted(s)) for k in range(1, len(names))
                   for s in combinations(names, k)]
        if not any((s, rhs) in holding for s in subsets):
            out.add((lhs, rhs))
    return out
