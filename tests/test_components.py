import random

from paywatch.operators.components import connected_components


def test_components_are_named_by_their_smallest_node(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]  # a long chain
    edges += [(2000, 2001 + i) for i in range(200)] + [(5000, 5000)]  # a star, and a node with itself
    smallest = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= (smallest[a], smallest[b]) != (low, low)
            smallest[a] = smallest[b] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: c for n, c in smallest.items() if n != 5000}
    assert len(found) == len({r.node for r in found})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
