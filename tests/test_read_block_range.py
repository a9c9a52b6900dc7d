"""Fetching a height range with a caller-supplied fetcher: stop at the first failure, keep the
heights below it."""

from __future__ import annotations

import json

from coinweave.plans import store


def make_node():
    """A fetcher built inside the test so that it is shipped to the executors by value."""

    def fake_node(height: int) -> str:
        # Made up for the test: a node that serves heights below 6 and fails from there on.
        if height >= 6:
            raise ConnectionError(f"height {height} not available")
        return '{"height": %d, "hash": "h%d"}' % (height, height)

    return fake_node


def test_keeps_prefix_before_first_failure(spark):
    got = store.read_block_range(spark, make_node(), 0, 9, batch_size=3)
    rows = sorted((r.height, json.loads(r.body)["hash"]) for r in got.collect())
    assert rows == [(h, f"h{h}") for h in range(6)]


def test_full_range_and_dry_run(spark):
    got = store.read_block_range(spark, make_node(), 1, 4, batch_size=10)
    assert sorted(r.height for r in got.collect()) == [1, 2, 3, 4]
    assert store.read_block_range(spark, make_node(), 0, 99, dry_run=True).first().blocks == 100
