"""Principal axes against numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from lexstats.operators import axes
from lexstats.plans.tables import table
from lexstats.plans.vector_tables import vector_principal_axes


def _check(vectors: dict, rows: list) -> None:
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.axis):
        found[r.group_key].append(r)
    for key, members in vectors.items():
        if len({len(v) for v in members}) != 1 or len({tuple(v) for v in members}) == 1 or not members[0]:
            assert key not in found
            continue
        cov = np.atleast_2d(np.cov(np.array(members).T, bias=True))
        values = np.linalg.eigvalsh(cov)[::-1]
        kept = [v for v in values[:3] if v > 1e-9 * values.sum()]
        assert [r.axis for r in found[key]] == list(range(1, len(kept) + 1))
        d = np.array([r.direction for r in found[key]])
        assert np.allclose([r.variance for r in found[key]], kept, rtol=1e-6, atol=1e-9 * values[0])
        assert np.allclose([r.share for r in found[key]], np.array(kept) / values.sum(), atol=1e-6)
        assert np.abs(d @ cov - np.array(kept)[:, None] * d).max() <= 1e-6 * values[0]
        assert np.allclose(d @ d.T, np.eye(len(kept)), atol=1e-6)
    assert set(found) <= set(vectors)


@pytest.mark.parametrize("scale", ["tables_small", "tables_odd"])
def test_axes_of_the_weight_vectors(spark, request, scale):
    folder = request.getfixturevalue(scale)
    vectors = defaultdict(list)
    for r in table(spark, folder, "weight_vectors").collect():
        if r.vec is not None and np.isfinite(r.vec).all():
            vectors[r.group_key].append(r.vec)
    _check(vectors, vector_principal_axes(spark, folder).collect())


def test_axes_far_from_zero(spark):
    rng = np.random.default_rng(4)
    vectors = {
        "far": (1e6 + rng.normal(size=(700, 5)) * [5, 3, 1, 0.1, 0]).tolist(),
        "equal": [[0.1, 0.7]] * 30,
        "ragged": [[1.0], [1.0, 2.0]],
        "flat": [[float(i), 2.0 * i] for i in range(9)],
        "one": [[3.0, 4.0]],
        "empty": [[], []],
    }
    rows = [(k, v) for k, members in vectors.items() for v in members] + [("far", None), ("far", [float("nan")] * 5), ("flat", [float("inf"), 0.0])]
    _check(vectors, axes.principal_axes(spark.createDataFrame(rows, "group_key string, vec array<double>").repartition(5), "group_key").collect())
