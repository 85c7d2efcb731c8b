"""Links and components against a comparison of all pairs."""

import numpy as np
import pytest

import eventide.llm.vector_join as join


def brute_force(rows, cosine):
    ok = [label is not None and v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)
          and any(v) for _, v, label in rows]
    unit = [np.array(v, float) / np.linalg.norm(v) if good else None for (_, v, _), good in zip(rows, ok, strict=True)]
    near = lambda i, j: (ok[i] and ok[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
                         and unit[i] @ unit[j] >= cosine)
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if near(i, j):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for (v, _, _), n, g in zip(rows, links, group, strict=True):
        ids = [r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None]
        least = min(ids) if ids else None
        out.append((v, n, least, v is not None and v == least))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell,rows_a_block", [(4096, 4096), (20, 15)])
def test_equals_all_pairs(spark, monkeypatch, cell, rows_a_block):
    monkeypatch.setattr(join, "CELL", cell)
    monkeypatch.setattr(join, "OWN_ROWS", rows_a_block)
    monkeypatch.setattr(join, "OTHER_ROWS", 2 * rows_a_block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    rows = []
    for i in range(400):
        v = (centres[rng.integers(40)] + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])) * rng.choice([1, 5])
        rows.append((i, v.astype(np.float32).tolist(), int(rng.integers(3))))
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 8, 1), (503, [float("nan")] * 8, 1), (504, [None, 1.0], 1),
             (505, rows[0][1], None), (506, [1.0, 2.0], 1), (507, [2.0, 4.0], 1), (508, [float("inf"), 1.0], 1),
             (3, rows[3][1], rows[3][2]), (3, rows[9][1], rows[9][2]), (None, rows[5][1], rows[5][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = [tuple(r) for r in join.vector_links(table.repartition(3)).collect()]
    assert sorted(got, key=str) == brute_force(rows, 0.93)


def test_empty_table(spark):
    assert join.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
