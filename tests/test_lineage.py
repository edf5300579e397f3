"""Lineage closure against a breadth-first search over the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from meshlake.operators import contracts as con
from meshlake.plans import catalog_jobs


def _bfs_closure(edges: set[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """Least number of edges from every source to every file it reaches (itself only via a cycle)."""
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    closure = {}
    for src in list(out):
        seen = {}
        queue = deque((d, 1) for d in out[src])
        while queue:
            node, depth = queue.popleft()
            if node in seen:
                continue
            seen[node] = depth
            queue.extend((d, depth + 1) for d in out.get(node, ()))
        closure.update({(src, node): depth for node, depth in seen.items()})
    return closure


def _closure_rows(df) -> dict[tuple[str, str], int]:
    rows = df.collect()
    assert len(rows) == len({(r.file_path, r.ancestor_file) for r in rows}), "one row per pair"
    return {(r.file_path, r.ancestor_file): r.depth for r in rows}


def test_closure_of_built_graph(spark):
    # A chain a->b->c->d, a diamond e->{b,f}->c, a cycle x->y->z->x, a self-loop s, repeated edges,
    # a topic edge and an unresolved contract edge (both ignored).
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("e", "b"), ("e", "f"), ("f", "c"), ("x", "y"),
             ("y", "z"), ("z", "x"), ("s", "s"), ("a", "b"), ("a", "b")]
    rows = [(s, "contract", d) for s, d in edges] + [("a", "topic", None), ("g", "contract", None)]
    lineage = spark.createDataFrame(rows, "file_path string, kind string, upstream_file string")
    got = _closure_rows(con.lineage_closure(lineage))
    assert got == _bfs_closure(set(edges))
    assert got[("x", "x")] == 3 and got[("s", "s")] == 1 and got[("e", "d")] == 3


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_closure_of_catalog(spark, request, tables):
    base = request.getfixturevalue(tables)
    lineage = catalog_jobs.contract_lineage(spark, base)
    edges = {
        (r.file_path, r.upstream_file)
        for r in lineage.where("kind = 'contract' AND upstream_file IS NOT NULL").collect()
    }
    assert _closure_rows(catalog_jobs.lineage_closure(spark, base)) == _bfs_closure(edges)
