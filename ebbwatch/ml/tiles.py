"""NumPy kernels for nearest-neighbour search on a bounded batch of points.

``seekers`` are the query points and ``members`` are their candidate neighbours.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round distances to this many decimals so that floating-point error doesn't affect tie-breaking.
DISTANCE_DECIMALS = 9
_STRIDE = 128
_MARGIN = 1e-5


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(points)).reshape(len(points), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 0
    )


def nearest_in_tile(seekers: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Find each query point's ``count`` nearest neighbours, excluding itself. Ties are broken by smallest ID."""
    members = members.sort_by("user_id")
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(seekers) and len(members):
        queries = _to_matrix(seekers["point"])
        candidates = _to_matrix(members["point"])
        self_indices = np.asarray(
            pc.index_in(
                seekers["user_id"], members["user_id"].combine_chunks()
            ).fill_null(-1)
        )
        for start in range(0, len(queries), _STRIDE):
            # The fast matrix product only shortlists candidates; their distances are then computed directly.
            approx_sq_distances = _squared_distances(
                queries[start : start + _STRIDE], candidates
            )
            kth = min(count, len(candidates) - 1)
            threshold = (
                np.partition(approx_sq_distances, kth, axis=1)[:, [kth]] * (1 + _MARGIN)
                + _MARGIN
            )
            rows, columns = np.nonzero(approx_sq_distances <= threshold)
            not_self = self_indices[rows + start] != columns
            rows = rows[not_self] + start
            columns = columns[not_self]
            distances = np.linalg.norm(
                queries[rows] - candidates[columns], axis=1
            ).round(DISTANCE_DECIMALS)
            order = np.lexsort((columns, distances, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
            results.append((rows[top_k], columns[top_k], distances[top_k]))
    rows, columns, distances = map(np.concatenate, zip(*results))
    ids = {
        "user_id": seekers["user_id"].take(rows),
        "neighbour_id": members["user_id"].take(columns),
    }
    return pa.table({**ids, "distance": distances})


def nearest_within_radius(seekers: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Like ``nearest_in_tile``, but keep only matches within each query point's ``radius``."""
    queries = _to_matrix(seekers["point"])
    candidates = _to_matrix(members["point"])
    radius = np.asarray(seekers["radius"]) + _MARGIN
    scale = max(np.abs(queries).max(), np.abs(candidates).max(), 1)
    queries = queries / scale
    candidates = candidates / scale
    # A float32 matrix product prunes nearly all pairs. The slack exceeds its worst-case rounding error.
    float32_info = np.finfo(np.float32)
    slack = 1 - 2 * (candidates.shape[1] + 4) * float(float32_info.eps)
    left = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
    right = np.column_stack([candidates, (candidates**2).sum(1) * -slack / 2]).astype(
        np.float32
    )
    min_products = ((queries**2).sum(1) * slack - (radius / scale) ** 2) / 2 - float(
        float32_info.tiny
    )
    results = []
    for start in range(0, len(left), 4 * _STRIDE):
        products = left[start : start + 4 * _STRIDE] @ right.T
        thresholds = min_products[start : start + 4 * _STRIDE]
        rows = np.flatnonzero(products.max(axis=1) >= thresholds)
        candidate_mask = (products[rows] >= thresholds[rows, None]).any(axis=0)
        results.append(
            nearest_in_tile(
                seekers.take(rows + start), members.filter(candidate_mask), count
            )
        )
    matches = pa.concat_tables(results)
    query_indices = np.asarray(
        pc.index_in(matches["user_id"], seekers["user_id"].combine_chunks()), int
    )
    return matches.filter(np.asarray(matches["distance"]) <= radius[query_indices])


def pack_block(rows: pa.Table) -> pa.Table:
    """Serialise rows into one ``block``, with ``low`` and ``high`` bounds on the norm of points within their radii."""
    rows = rows.select(["user_id", "point", "radius"]).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write_table(rows)
    norms = np.linalg.norm(_to_matrix(rows["point"]), axis=1)
    padded_radii = np.asarray(rows["radius"]) + _MARGIN * (1 + norms)
    bounds = {
        "low": [(norms - padded_radii).min()],
        "high": [(norms + padded_radii).max()],
    }
    return pa.table({**bounds, "block": [sink.getvalue().to_pybytes()]})


def match_blocks(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Run ``nearest_within_radius`` on each pair of serialised query and candidate blocks."""
    for batch in batches:
        for block_pair in zip(*batch.columns):
            seekers, members = (
                pa.ipc.open_stream(block.as_buffer()).read_all() for block in block_pair
            )
            yield from nearest_within_radius(
                seekers, members, count
            ).combine_chunks().to_batches()


def assign_to_nearest_centre(rows: pa.Table, centres: pa.Table) -> pa.Table:
    """Set each row's ``cell`` to the ``child`` value of its nearest centre."""
    centres = centres.sort_by("child")
    centre_points = _to_matrix(centres["point"])
    # Shift the origin to one of the centres to preserve precision for tightly clustered points.
    nearest = _squared_distances(
        _to_matrix(rows["point"]) - centre_points[0], centre_points - centre_points[0]
    ).argmin(axis=1)
    return rows.set_column(
        rows.column_names.index("cell"), "cell", centres["child"].take(nearest)
    )
