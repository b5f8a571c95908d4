"""Tests for block-wise exact nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.ml import neighbours, tiles
from ebbwatch.sources.storage import materialise


def _make_points_table(vectors):
    return pa.table(
        {
            "user_id": [f"{i:04d}" for i in range(len(vectors))],
            "point": vectors.tolist(),
        }
    )


def test_exact_search_does_not_replicate_points_to_every_cell(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(500, 40))
    materialised_dfs = []
    monkeypatch.setattr(
        neighbours,
        "materialise",
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    actual = neighbours.nearest_neighbours(
        spark.createDataFrame(_make_points_table(vectors)), cell_points=100
    ).collect()
    expected = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort(axis=1)[
        :, 1:6
    ]
    assert [
        int(row.neighbour_id) for row in sorted(actual)
    ] == expected.ravel().tolist()
    assert max(
        df.count() for df in materialised_dfs if "point" in df.columns
    ) <= neighbours.TREES_AT_ONCE * len(vectors)


@pytest.mark.parametrize(("offset", "scale"), [(0, 1), (1000, 0.01), (0, 1e25)])
def test_single_precision_search_keeps_matches_on_radius_boundary(offset, scale):
    points = _make_points_table(
        offset + scale * np.random.default_rng(1).normal(size=(600, 30))
    )
    expected = tiles.nearest_in_tile(points, points, 1)
    assert (
        tiles.nearest_within_radius(
            points.append_column("radius", expected["distance"]), points, 1
        )
        == expected
    )
    assert (
        len(
            tiles.nearest_within_radius(
                points.append_column("radius", [np.zeros(600)]), points, 1
            )
        )
        == 0
    )
