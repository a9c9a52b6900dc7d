"""Address scores against a direct solution of the equations that define them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coinweave.operators.importance import address_importance


def solved(spends, payments):
    """The scores as the solution of one linear system, with what gets stuck spread over all addresses."""
    usable = lambda v: v is not None and 0 < v < float("inf")
    names = sorted({a for a, _, _ in spends} | {a for _, a, _ in payments})
    txs = sorted({x for _, x, _ in spends} | {x for x, _, _ in payments})
    give, get = np.zeros((len(txs), len(names))), np.zeros((len(names), len(txs)))
    for a, x, v in spends:
        give[txs.index(x), names.index(a)] += v if usable(v) else 0
    for x, a, v in payments:
        get[names.index(a), txs.index(x)] += v if usable(v) else 0
    give, get = (m / np.where(m.sum(axis=0) > 0, m.sum(axis=0), 1) for m in (give, get))
    flow = get @ give
    stuck = 1 - flow.sum(axis=0)
    n = len(names)
    score = np.linalg.solve(np.eye(n) - 0.85 * (flow + np.outer(np.ones(n), stuck) / n), np.full(n, 0.15))
    return dict(zip(names, score))


@pytest.mark.parametrize("seed", range(3))
def test_scores_solve_the_equations(spark, seed):
    rng = random.Random(seed)
    values = [1.0, 2.5, 1e-8, 300.0, 0.0, -1.0, float("nan"), float("inf"), None]
    weights = [9, 9, 3, 3, 1, 1, 1, 1, 1]
    edge = lambda a, b: (a, b, rng.choices(values, weights)[0])
    spends = [edge(f"addr:{rng.randrange(12)}", f"tx:{rng.randrange(15)}") for _ in range(40)]
    payments = [edge(f"tx:{rng.randrange(18)}", rng.choice(["addr:0", f"addr:{rng.randrange(20)}"])) for _ in range(40)]
    schema = "src string, dst string, value double"
    rows = address_importance(spark.createDataFrame(spends, schema), spark.createDataFrame(payments, schema)).collect()
    expected = solved(spends, payments)
    assert len(rows) == len(expected)
    assert {r.address: r.score for r in rows} == pytest.approx(expected, rel=1e-3)
    assert sum(r.score for r in rows) == pytest.approx(len(rows))


def test_no_edges(spark):
    none = spark.createDataFrame([], "src string, dst string, value double")
    assert address_importance(none, none).collect() == []
    lone = spark.createDataFrame([("addr:a", "tx:1", 0.0)], none.schema)
    assert [tuple(r) for r in address_importance(lone, none).collect()] == [("addr:a", 1.0)]
