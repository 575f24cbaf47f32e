"""Graph operators against brute-force versions computed in Python on small inputs."""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import functions as F

from migrawave import jobs
from migrawave.operators.graph import connected_components, transitive_closure
from migrawave.sources.tables import Sources


def brute_closure(edges):
    children = defaultdict(set)
    for a, b in edges:
        children[a].add(b)
    out = {}
    for start in list(children):
        seen = {}
        queue = deque((c, 1) for c in children[start])
        while queue:
            node, depth = queue.popleft()
            if node in seen:
                continue
            seen[node] = depth
            queue.extend((c, depth + 1) for c in children.get(node, ()))
        for node, depth in seen.items():
            out[(start, node)] = depth
    return out


def brute_components(links):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for node, group in links:
        if node is None or group is None:
            continue
        parent.setdefault(node, node)
        by_group[group].append(node)
    for nodes in by_group.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in parent:
        comp[find(n)].append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_closure_with_cycle_and_repeated_edges(spark):
    edges = [(1, 2), (2, 3), (2, 3), (3, 1), (3, 4), (10, 11), (5, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {(r.ancestor, r.descendant): r.depth for r in transitive_closure(df).collect()}
    assert got == brute_closure(edges)
    assert got[(1, 1)] == 3 and got[(5, 5)] == 1


def test_components_chain_and_star(spark):
    links = [("p9", 1), ("p8", 1), ("p8", 2), ("p7", 2), ("p7", 3), ("p1", 3), ("x", 4), (None, 4), ("y", None), ("hub", 5), ("z", 5)]
    df = spark.createDataFrame(links, "node string, group long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_components(links)


def test_product_tree_closure_job_matches_brute_force(spark, small_dir):
    src = Sources(spark, small_dir)
    edges = {
        (r.parent_ident, r.ident)
        for r in src.scan("product", columns=["ident", "parent_ident"]).collect()
        if r.parent_ident is not None and r.ident is not None
    }
    got = {(r.ancestor, r.descendant): r.depth for r in jobs.product_tree_closure(spark, small_dir).collect()}
    assert got == brute_closure(sorted(edges))


def test_party_groups_job_matches_brute_force(spark, small_dir):
    src = Sources(spark, small_dir)
    links = [(r.ref_party_ident, r.prod_ident) for r in src.scan("party_role", columns=["prod_ident", "ref_party_ident"]).collect()]
    expected = brute_components(links)
    out = jobs.party_groups(spark, small_dir).collect()
    assert {r.party_id: r.group_id for r in out} == expected
    sizes = defaultdict(int)
    for g in expected.values():
        sizes[g] += 1
    assert all(r.group_size == sizes[r.group_id] for r in out)


def test_long_chain_is_closed_completely(spark):
    links = spark.createDataFrame([(i, i) for i in range(40)] + [(i + 1, i) for i in range(39)], "node int, group int")
    assert {r.component for r in connected_components(links).collect()} == {0}
