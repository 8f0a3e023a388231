"""Quadrant counts per group, computed on calendar-bounded data.

For each group, ``points`` are (x, y, n) and ``queries`` are (qx, qy); the
answer is the total n of points with x <= qx and y >= qy.  Inputs are
aggregated by Spark first (one row per distinct point and query), so a group
holds at most one row per pair of calendar days, whatever the number of
people or bookings behind it.  The count is a 2-D prefix sum over the
compressed coordinates, built in row blocks so memory stays bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

BLOCK_CELLS = 8_000_000


def quadrant_counts(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """points: grp, x, y, n; queries: grp, qx, qy -> grp, qx, qy, count."""
    out = queries[["grp", "qx", "qy"]].copy()
    out["count"] = np.zeros(len(out), dtype=np.int64)
    if len(points) == 0 or len(queries) == 0:
        return out
    xs = np.unique(points["x"].to_numpy())
    ys = np.unique(points["y"].to_numpy())
    px = np.searchsorted(xs, points["x"].to_numpy())
    py = np.searchsorted(ys, points["y"].to_numpy())
    pn = points["n"].to_numpy().astype(np.int64)
    order = np.argsort(px, kind="stable")
    px, py, pn = px[order], py[order], pn[order]
    qi = np.searchsorted(xs, queries["qx"].to_numpy(), side="right") - 1   # last x <= qx
    qj = np.searchsorted(ys, queries["qy"].to_numpy(), side="left")         # first y >= qy
    result = np.zeros(len(queries), dtype=np.int64)
    ny = len(ys)
    rows_per_block = max(1, BLOCK_CELLS // max(ny, 1))
    running = np.zeros(ny, dtype=np.int64)        # sum over all earlier x rows, per y
    for start in range(0, len(xs), rows_per_block):
        stop = min(start + rows_per_block, len(xs))
        lo, hi = np.searchsorted(px, start), np.searchsorted(px, stop)
        block = np.zeros((stop - start, ny), dtype=np.int64)
        np.add.at(block, (px[lo:hi] - start, py[lo:hi]), pn[lo:hi])
        cum = np.cumsum(block, axis=0) + running
        running = cum[-1].copy()
        # suffix over y: count of points with y >= qy
        suffix = np.cumsum(cum[:, ::-1], axis=1)[:, ::-1]
        sel = (qi >= start) & (qi < stop) & (qj < ny)
        result[sel] = suffix[qi[sel] - start, qj[sel]]
    out["count"] = result
    return out


def quadrant_min(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """points: grp, x, y, v; queries: grp, qx, qy -> grp, qx, qy, vmin: the
    smallest v of points with x <= qx and y >= qy (null when none)."""
    big = np.iinfo(np.int64).max
    out = queries[["grp", "qx", "qy"]].copy()
    result = np.full(len(queries), big, dtype=np.int64)
    if len(points) and len(queries):
        xs = np.unique(points["x"].to_numpy())
        ys = np.unique(points["y"].to_numpy())
        px = np.searchsorted(xs, points["x"].to_numpy())
        py = np.searchsorted(ys, points["y"].to_numpy())
        pv = points["v"].to_numpy().astype(np.int64)
        order = np.argsort(px, kind="stable")
        px, py, pv = px[order], py[order], pv[order]
        qi = np.searchsorted(xs, queries["qx"].to_numpy(), side="right") - 1
        qj = np.searchsorted(ys, queries["qy"].to_numpy(), side="left")
        ny = len(ys)
        rows_per_block = max(1, BLOCK_CELLS // max(ny, 1))
        running = np.full(ny, big, dtype=np.int64)
        for start in range(0, len(xs), rows_per_block):
            stop = min(start + rows_per_block, len(xs))
            lo, hi = np.searchsorted(px, start), np.searchsorted(px, stop)
            block = np.full((stop - start, ny), big, dtype=np.int64)
            np.minimum.at(block, (px[lo:hi] - start, py[lo:hi]), pv[lo:hi])
            cum = np.minimum(np.minimum.accumulate(block, axis=0), running)
            running = cum[-1].copy()
            suffix = np.minimum.accumulate(cum[:, ::-1], axis=1)[:, ::-1]
            sel = (qi >= start) & (qi < stop) & (qj < ny)
            result[sel] = suffix[qi[sel] - start, qj[sel]]
    out["vmin"] = pd.array(np.where(result == big, None, result), dtype="Int64")
    return out


def quadrant_members(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """points: grp, x, y, n, named, v; queries: grp, qx, qy -> grp, qx, qy,
    count, lowest: the total n and, of the ``named`` points, the smallest v
    (a number or text; null when none)."""
    out = quadrant_counts(points, queries)
    named = points[points["named"].astype(bool)]
    values, codes = np.unique(named["v"].to_numpy(), return_inverse=True)
    lowest = quadrant_min(named.assign(v=codes), queries)["vmin"]
    out["lowest"] = pd.Series([None if pd.isna(i) else values[i] for i in lowest], index=out.index, dtype=object)
    return out
