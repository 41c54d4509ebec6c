"""The n rows with the smallest key, without sending them through one task.

``orderBy(k).limit(n)`` lets every task pass on its n smallest rows and merges them all in a
single task. Here the n-th key is found instead: count rows per equal-width key bucket, keep
every bucket below the one that holds rank n, and refine inside that bucket until few
candidates are left. The result is then a plain filter ``key <= threshold`` that every task
applies on its own. Each refinement is one aggregate whose output is at most ``buckets`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidates among which the n-th key is looked up by sorting.
CANDIDATES = 100_000
# Buckets per refinement pass.
BUCKETS = 4096


def _bucket(k: Column, lo: float, hi: float, buckets: int) -> Column:
    """Equal-width bucket of ``k`` over [lo, hi]; weakly increasing in ``k``."""
    if hi == lo:
        return F.lit(0)
    if isinstance(lo, int) and isinstance(hi, int) and hi - lo < 2**62:
        # Offsets from lo are exact as longs; large ids lose their low digits as doubles.
        offset = (k - F.lit(lo)).cast("double")
        width = float(hi - lo)
    else:
        offset = k.cast("double") - F.lit(float(lo))
        width = float(hi) - float(lo)
    b = F.floor(offset / F.lit(width) * F.lit(float(buckets)))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")


def _threshold(keyed: DataFrame, key_cols: list[str], n: int, direct: int, buckets: int):
    """Largest key tuple among the n smallest rows of ``keyed`` (lexicographic order), or None
    if it has no more than n rows."""
    cond = F.lit(True)
    fixed: list = []  # values of leading key columns already pinned by refinement
    need = n
    level = 0
    narrowed = False
    while True:
        k = key_cols[level]
        st = keyed.where(cond).agg(F.count(F.lit(1)).alias("c"), F.min(k).alias("lo"), F.max(k).alias("hi")).first()
        count, lo, hi = st["c"], st["lo"], st["hi"]
        if not narrowed and count <= n:
            return None
        if count <= direct:
            order = [F.col(c) for c in key_cols]
            top = keyed.where(cond).orderBy(*order).limit(need)
            last = top.orderBy(*[o.desc() for o in order]).limit(1).first()
            return tuple(last[c] for c in key_cols)
        if lo == hi:
            # Every candidate shares this key value: pin it and order by the next key.
            fixed.append(lo)
            cond, narrowed = cond & (F.col(k) == F.lit(lo)), True
            level += 1
            if level >= len(key_cols):
                raise ValueError("key columns do not identify rows uniquely")
            continue
        hist = (
            keyed.where(cond)
            .groupBy(_bucket(F.col(k), lo, hi, buckets).alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min(k).alias("lo"), F.max(k).alias("hi"))
            .collect()
        )
        hist.sort(key=lambda r: r["b"])
        below = 0
        for r in hist:
            if below + r["c"] >= need:
                cond, narrowed = cond & F.col(k).between(r["lo"], r["hi"]), True
                need -= below
                break
            below += r["c"]


def smallest_rows(
    df: DataFrame,
    n: int,
    key: Column | str,
    tiebreak: str | None = None,
    direct: int = CANDIDATES,
    buckets: int = BUCKETS,
) -> DataFrame:
    """The ``min(n, rows)`` rows of ``df`` with the smallest ``(key, tiebreak)``.

    ``key`` may be an expression (a hash for random samples). ``(key, tiebreak)`` must be
    unique per row; ``tiebreak`` may be omitted when ``key`` is a unique column.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    key_col = F.col(key) if isinstance(key, str) else key
    if n == 0:
        return df.limit(0)
    keyed = df.select(key_col.alias("_k"), *([F.col(tiebreak).alias("_t")] if tiebreak else []))
    key_cols = ["_k"] + (["_t"] if tiebreak else [])
    thr = _threshold(keyed, key_cols, n, direct, buckets)
    if thr is None:
        return df
    if tiebreak:
        pred = (key_col < F.lit(thr[0])) | ((key_col == F.lit(thr[0])) & (F.col(tiebreak) <= F.lit(thr[1])))
    else:
        pred = key_col <= F.lit(thr[0])
    return df.where(pred)
