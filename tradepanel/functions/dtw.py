"""Dynamic time warping kernels used inside Spark tasks.

Recurrence, for x of length n and y of length m (1-based)::

    D[0, 0] = 0,  D[i, 0] = D[0, j] = inf
    D[i, j] = (x_i - y_j)^2 + min(D[i-1, j], D[i, j-1], D[i-1, j-1])
    dtw(x, y) = sqrt(D[n, m])

Cells on one anti-diagonal (i + j constant) depend only on the two previous
anti-diagonals, so each diagonal is one vectorised NumPy step for a batch of
pairs.  Points are stored next to each other across the batch, so a diagonal
is one unbroken stretch of memory, and batches are small enough for the
processor's cache.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

DISTANCE_BYTES = 2 << 20  # working memory of one batch of distances, about a processor core's cache
LINE = 8  # doubles in a cache line


def _room(*shape: int) -> np.ndarray:
    """Doubles starting on a cache line, so that slices of rows of whole cache lines are read faster."""
    size = int(np.prod(shape))
    room = np.empty(size + LINE)
    start = -(room.ctypes.data // 8) % LINE
    return room[start : start + size].reshape(shape)


def _columns(pairs: int) -> int:
    """Columns for so many pairs: whole cache lines, unless that takes over a quarter more memory."""
    full = -(-pairs // LINE) * LINE
    return full if 4 * full <= 5 * pairs else pairs


def _padded(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Series as columns of one zero-padded matrix, with their lengths; empty series may fill up its last columns."""
    lengths = np.zeros(_columns(len(series)), dtype=np.int64)
    lengths[: len(series)] = [len(x) for x in series]
    batch = _room(int(lengths.max(initial=0)), len(lengths))
    batch[:] = 0.0
    for b, x in enumerate(series):
        batch[: len(x), b] = x
    return batch, lengths


def _batch_rows(longest: int) -> int:
    """Pairs that one batch of distances can hold within DISTANCE_BYTES."""
    rows = DISTANCE_BYTES // (40 * (longest + 1))  # five buffers of doubles
    return rows // LINE * LINE if rows > LINE else max(1, rows)


def _fill_diagonal(k: int, x, y_rev, prev2, prev1, cur, best) -> None:
    """Write the costs of diagonal ``k`` of every pair's matrix into ``cur``.

    All arrays have one column per pair.  ``y_rev`` is upside down, so the y
    values of a diagonal, in increasing i, are one slice of it.  A diagonal
    reads its two predecessors only inside their own cells and one cell on
    either side, so only those two edge cells are reset.
    """
    n, m = len(x), len(y_rev)
    lo, hi = max(1, k - m), min(n, k - 1)
    cur[lo - 1] = np.inf
    cur[hi + 1 : hi + 2] = np.inf
    w = best[: hi - lo + 1]
    np.minimum(prev1[lo - 1 : hi], prev1[lo : hi + 1], out=w)
    np.minimum(w, prev2[lo - 1 : hi], out=w)
    cell = cur[lo : hi + 1]
    np.subtract(x[lo - 1 : hi], y_rev[m - k + lo : m - k + hi + 1], out=cell)
    np.multiply(cell, cell, out=cell)
    cell += w


def _first_diagonals(n: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal 0, which holds D[0, 0], diagonal 1, which is all boundary, and room for the next."""
    prev2, prev1, cur = (_room(n + 1, size) for _ in range(3))
    for diagonal in (prev2, prev1, cur):
        diagonal[:] = np.inf
    prev2[0] = 0.0
    return prev2, prev1, cur


def dtw_distances(xs: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """DTW distance of every series in ``xs`` to ``y`` (no warping band); infinity for empty series."""
    return np.sqrt(dtw_costs(xs, y))


LOOK_EVERY = 32  # diagonals between two looks for series that can stop


def dtw_costs(xs: list[np.ndarray], y: np.ndarray, limits: np.ndarray | None = None) -> np.ndarray:
    """Squared DTW distance of every series in ``xs`` to ``y``; infinity where it is found to exceed the limit.

    Series may differ in length; shorter ones are padded, which cannot change
    their result because a cell depends only on cells with smaller indexes.

    Three diagonal buffers are reused in turn.  Every path crosses one of two
    neighbouring diagonals and costs never fall along it, so a series stops
    once both lie above its limit.
    """
    y = np.asarray(y, dtype=np.float64)
    m = len(y)
    out = np.full(len(xs), np.inf)
    if m == 0 or not xs:
        return out
    limits = np.full(len(xs), np.inf) if limits is None else limits
    rows = _batch_rows(max(len(x) for x in xs))
    if len(xs) > rows:
        return np.concatenate([dtw_costs(xs[at : at + rows], y, limits[at : at + rows]) for at in range(0, len(xs), rows)])
    batch, lengths = _padded(xs)
    n = len(batch)
    if n == 0:
        return out
    width = len(lengths)
    y_rev, best = _room(m, width), _room(n, width)
    y_rev[:] = y[::-1, None]
    prev2, prev1, cur = _first_diagonals(n, width)
    limits = np.concatenate([limits, np.full(width - len(xs), -np.inf)])
    finish = np.where(lengths > 0, lengths + m, 0)  # diagonal holding D[n_b, m]
    ends = set(finish.tolist())
    series = np.arange(width)
    bounded = np.isfinite(limits).any()
    for k in range(2, n + m + 1):
        _fill_diagonal(k, batch, y_rev, prev2, prev1, cur, best)
        if k in ends:
            done = np.nonzero(finish == k)[0]
            out[series[done]] = cur[lengths[done], done]
        prev2, prev1, cur = prev1, cur, prev2
        if bounded and k % LOOK_EVERY == 0:
            before = prev2[max(1, k - 1 - m) : min(n, k - 2) + 1].min(0, initial=np.inf)
            latest = prev1[max(1, k - m) : min(n, k - 1) + 1].min(0)
            going = (np.minimum(before, latest) <= limits) & (finish > k)
            if not going.any():
                break
            width = _columns(int(going.sum()))
            if width < 0.75 * len(going):  # worth moving the others together
                keep = np.argsort(~going, kind="stable")[:width]
                finish = np.where(going, finish, 0)
                lengths, finish, series, limits = (a[keep] for a in (lengths, finish, series, limits))
                batch, y_rev, prev2, prev1 = (np.take(a, keep, 1, out=_room(len(a), width), mode="clip") for a in (batch, y_rev, prev2, prev1))
                cur, best = _room(n + 1, width), _room(n, width)
    return out


def _range_bound(xs: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """At most the squared DTW distance to ``y``: every point of one series meets some point within the other's range."""
    def outside(points: np.ndarray, low: float, high: float) -> float:
        over = np.maximum(points - high, low - points)
        return float(np.square(np.maximum(over, 0)).sum())

    if not len(y):
        return np.full(len(xs), np.inf)
    low, high = y.min(), y.max()
    bounds = [max(outside(x, low, high), outside(y, x.min(), x.max())) if len(x) else np.inf for x in xs]
    return np.array(bounds) * (1 - 1e-9)  # summed in another order than along a path


def nearest(
    xs: list[np.ndarray], centroids: list[np.ndarray], likely: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of every series, its distance, and how many distances were computed to the end.

    Ties go to the lowest number.  A centroid is passed over where the range
    of its values alone puts it farther away than the best so far, and left
    midway where the path does.  ``likely`` names a centroid for each series to
    be measured first (any other number: none); it saves work and changes no result.
    """
    cluster, cost, finished = np.zeros(len(xs), np.int64), np.full(len(xs), np.inf), 0
    bounds = [_range_bound(xs, c) for c in centroids]
    likely = np.full(len(xs), -1) if likely is None else likely
    order = sorted(range(len(centroids)), key=lambda c: bounds[c].sum())
    for c, first in [(c, True) for c in order] + [(c, False) for c in order]:
        possible = np.flatnonzero((bounds[c] <= cost) & ((likely == c) == first))
        if not len(possible):
            continue
        found = dtw_costs([xs[i] for i in possible], centroids[c], cost[possible])
        finished += int(np.isfinite(found).sum())
        better = (found < cost[possible]) | ((found == cost[possible]) & (c < cluster[possible]))
        cost[possible[better]], cluster[possible[better]] = found[better], c
    return cluster, np.sqrt(cost), finished


def dtw_distance(x: np.ndarray, y: np.ndarray) -> float:
    return float(dtw_distances([np.asarray(x, dtype=np.float64)], y)[0])


def _diagonals(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Accumulated costs stored by anti-diagonal: ``A[i + j, i] = D[i, j]``.

    Each diagonal is one contiguous row, so every step is a slice, not a gather.
    """
    n, m = len(x), len(y)
    a = np.full((n + m + 1, n + 1), np.inf)
    a[0, 0] = 0.0
    for k in range(2, n + m + 1):
        lo, hi = max(1, k - m), min(n, k - 1)
        if lo > hi:
            continue
        best = np.minimum(np.minimum(a[k - 1, lo - 1 : hi], a[k - 1, lo : hi + 1]), a[k - 2, lo - 1 : hi])
        a[k, lo : hi + 1] = (x[lo - 1 : hi] - y[k - hi - 1 : k - lo][::-1]) ** 2 + best
    return a


def cost_matrix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The full accumulated-cost matrix D of shape (n + 1, m + 1)."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    a = _diagonals(x, y)
    i, j = np.meshgrid(np.arange(len(x) + 1), np.arange(len(y) + 1), indexing="ij")
    return a[i + j, i]


def warping_path(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Optimal alignment of x (index i) and y (index j), 0-based, from the start.

    Traced back from the last cell; on ties the diagonal step is preferred,
    then the step in x, then the step in y.
    """
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    i, j = len(x), len(y)
    if i == 0 or j == 0:
        return []
    a = _diagonals(x, y)
    path = [(i - 1, j - 1)]
    while (i, j) != (1, 1):
        if i == 1:
            j -= 1
        elif j == 1:
            i -= 1
        else:
            k = i + j
            diag, up, left = a[k - 2, i - 1], a[k - 1, i - 1], a[k - 1, i]
            if diag <= up and diag <= left:
                i, j = i - 1, j - 1
            elif up <= left:
                i -= 1
            else:
                j -= 1
        path.append((i - 1, j - 1))
    path.reverse()
    return path


def barycenter_sums(centroid: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centroid point, the sum and count of member points aligned to it."""
    sums = np.zeros(len(centroid))
    counts = np.zeros(len(centroid))
    for i, j in warping_path(centroid, member):
        sums[i] += member[j]
        counts[i] += 1
    return sums, counts


def batch_barycenter_sums(centroid: np.ndarray, members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``barycenter_sums`` added over a batch of members aligned to one centroid."""
    centroid = np.asarray(centroid, dtype=np.float64)
    n = len(centroid)
    _, point, value = aligned_points([centroid] * len(members), members)
    return np.bincount(point, weights=value, minlength=n), np.bincount(point, minlength=n).astype(np.float64)


KEEP_EVERY = 32  # diagonals from one kept pair of them to the next


@lru_cache(maxsize=1)
def _room_to_keep(size: int) -> np.ndarray:
    """Room for kept diagonals, used again by every batch; what is never written takes no memory."""
    return _room(size)


def aligned_points(xs: list[np.ndarray], ys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every cell of the optimal warping path of each pair (xs[b], ys[b]).

    Returns three equal-length arrays: the pair b, the index i into xs[b], and
    the value ys[b][j] aligned to it, one entry per path cell (the cells of
    ``warping_path``).  Pairs with an empty side have no cells.

    The forward pass runs along anti-diagonals and keeps two neighbouring
    ones in every KEEP_EVERY.  The paths are then traced back from one kept
    two to the next: a path moves at most one i per diagonal, so only a few
    cells before its present one are computed again.  Each pair may have its
    own x, so members of different clusters share one batch.
    """
    kept = np.array([b for b in range(len(xs)) if len(xs[b]) and len(ys[b])], dtype=np.int64)
    found = [(kept[:0], kept[:0], np.zeros(0))]
    n = max((len(xs[b]) for b in kept), default=0)
    m = max((len(ys[b]) for b in kept), default=0)
    rows = min(_batch_rows(n), max(1, len(kept)))
    needed = ((n + m) // KEEP_EVERY + 1) * 2 * (n + 1) * _columns(rows)
    room = _room_to_keep(1 << needed.bit_length())
    for at in range(0, len(kept), rows):
        part = kept[at : at + rows]
        x, x_len = _padded([np.asarray(xs[b], dtype=np.float64) for b in part])
        y, y_len = _padded([np.asarray(ys[b], dtype=np.float64) for b in part])
        for owner, point, value in _traced_back(x, x_len, y, y_len, _kept_diagonals(x, y, room)):
            found.append((part[owner], point, value))
    owner, point, value = (np.concatenate(column) for column in zip(*found))
    return owner, point, value


def _kept_diagonals(x: np.ndarray, y: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Costs on diagonals s - 1 and s of every pair, for s = 1, 1 + KEEP_EVERY, ..."""
    (n, size), m = x.shape, len(y)
    shape = ((n + m - 2) // KEEP_EVERY + 1, 2, n + 1, size)
    diagonals = room[: np.prod(shape)].reshape(shape)
    y_rev, best = _room(m, size), _room(n, size)
    y_rev[:] = y[::-1]
    prev2, prev1, cur = _first_diagonals(n, size)
    for k in range(2, n + m + 1):
        if (k - 2) % KEEP_EVERY == 0:
            diagonals[(k - 2) // KEEP_EVERY] = prev2, prev1
        _fill_diagonal(k, x, y_rev, prev2, prev1, cur, best)
        prev2, prev1, cur = prev1, cur, prev2
    return diagonals


def _traced_back(x, x_len, y, y_len, diagonals):
    """The path cells of all pairs (pair, index into x, y value), from the last kept diagonals to the first.

    A stretch holds the costs of KEEP_EVERY diagonals after two kept ones,
    for the window of i that a path can reach from its present cell, which
    is the window's last.  Every cell has the number of the move that leads to it
    from the cell before it on the path; in the two kept diagonals there is none, so paths wait there.
    """
    size, depth = x.shape[1], KEEP_EVERY
    width = depth + 2
    margin = np.full((width, size), np.inf)  # points before the first: no path comes from there
    after = np.zeros((2 * width, size))
    x, y_back = np.concatenate([margin, x]), np.concatenate([margin, y, after])
    pairs = np.arange(size)
    window = np.arange(width)[:, None]
    i, k = x_len.copy(), x_len + y_len  # present cell of each path: its i and its diagonal
    costs = np.full((depth + 2, width, size), np.inf)
    row, column = width * size, size
    moves = np.full(costs.shape, 3, dtype=np.int8)
    back = np.array([row, row + column, 2 * row + column, 0])  # by move, the distance in memory: in y, in x, in both, none
    best = np.empty((width, size))
    path = np.empty((depth, size), dtype=np.int64)
    for q in range(len(diagonals) - 1, -1, -1):
        s = 1 + q * depth
        active = k > s
        first = i - width + 1  # the window's first i
        at = first + window
        costs[:2] = np.take_along_axis(diagonals[q], np.maximum(at, 0)[None], axis=1)
        mine = np.take_along_axis(x, at - 1 + width, axis=0)
        j = s - 1 - first - window[:depth]  # met by the first i in reach and those behind it, on every diagonal
        other = np.take_along_axis(y_back, np.clip(j - 1 + width, 0, len(y_back) - 1), axis=0)
        for t in range(2, depth + 2):  # the window's first t points are out of reach from there on
            cell, move, least = costs[t, t:], moves[t, t:], best[t:]
            diag, up, left = costs[t - 2, t - 1 : -1], costs[t - 1, t - 1 : -1], costs[t - 1, t:]
            np.minimum(up, left, out=least)
            both = diag <= least
            np.add((up <= left) | both, both, out=move, dtype=np.int8)
            np.minimum(least, diag, out=least)
            np.subtract(mine[t:], other[: width - t], out=cell)
            np.multiply(cell, cell, out=cell)
            cell += least
        place = np.where(active, (k - s + 1) * row + (width - 1) * column, 0) + pairs
        for step in range(depth):
            path[step] = place
            place = place - back.take(moves.take(place))
        step, owner = np.nonzero(path >= 2 * row)
        cells = path[step, owner]
        point = first[owner] + cells % row // column
        diagonal = cells // row + s - 1
        yield owner, point - 1, y[diagonal - point - 1, owner]
        i = np.where(active, first + place % row // column, i)
        k = np.where(active, place // row + s - 1, k)
