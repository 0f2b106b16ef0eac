"""Whitened components against a plain eigen-decomposition of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kpiforge.llm import whitening


@pytest.mark.parametrize("values", [
    np.arange(1, 40.0), 2.0 ** -np.arange(30), np.repeat([3.0, 2, 1], 4), np.ones(5), np.array([7.0]),
    np.array([1.0, 2, 3]), np.append(np.arange(1, 6.0), np.zeros(20)), np.zeros(3)])
def test_components_rebuild_the_matrix(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.components((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * max(1, values.max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors * found @ vectors.T, matrix, atol=1e-13 * max(1, values.max()))


def test_rows_match_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((400, 5)) @ draw.standard_normal((5, 5))).astype(np.float32)
    rows = [(i, v, 0.5) for i, v in enumerate(vectors.tolist())]
    bad = [None, [], [1.0] * 4, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5]
    repeated = rows[:50]
    table = spark.createDataFrame(rows + repeated + [(1000 + i, v, 0.1) for i, v in enumerate(bad)],
                                  "vec_id int, embedding array<float>, whitened double").repartition(5)
    model = whitening.fit(table)
    got = {row["vec_id"]: row for row in whitening.whiten(table, model, 3).collect()}
    assert got.keys() == set(range(400))
    assert whitening.whiten(table, model, 3).count() == 450

    x = np.floor(64.0 * vectors.astype(float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    result = np.array([got[i]["whitened"] for i in range(400)])
    assert np.allclose(result * np.sign((result * expected).sum(0)), expected, atol=1e-9)
    assert [got[i]["deviation"] for i in range(400)] == ((n * x - sums) ** 2).sum(1).tolist()
    assert model.n == n and model.identity_error < 1e-12
    assert np.isclose(model.total, values.sum())


def test_the_result_does_not_depend_on_partitions(spark):
    rows = spark.range(300).selectExpr("id vec_id", "array(sin(id), cos(id * 3), sin(id * id)) embedding")
    one, many = whitening.fit(rows.coalesce(1)), whitening.fit(rows.repartition(13))
    assert (one.vectors == many.vectors).all() and (one.values == many.values).all()


def test_tables_without_spread(spark):
    schema = "vec_id int, embedding array<float>"
    none = spark.createDataFrame([(1, None)], schema)
    assert whitening.fit(none) is None
    assert whitening.whiten(none, None, 4).isEmpty()
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit(equal)
    assert {(row["deviation"], tuple(row["whitened"])) for row in whitening.whiten(equal, model, 4).collect()} == {(0, ())}


def test_a_distance_too_great_for_a_long_is_null(spark):
    rows = spark.createDataFrame([(1, [1e9, 0.0]), (2, [0.0, 0.0])], "vec_id int, embedding array<double>")
    found = whitening.whiten(rows, whitening.fit(rows), 2).collect()
    assert [row["deviation"] for row in found] == [None, None]
    assert sorted(row["whitened"][0] for row in found) == pytest.approx([-1, 1])
