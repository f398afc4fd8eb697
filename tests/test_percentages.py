"""Percentages of money are rounded once."""
from tillcraft.operators.components import connected_components


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1000)] + [(5000, 5000 + i) for i in range(1, 300)] + [(9000, 9000), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1001)}, **{5000 + i: 5000 for i in range(300)}, 9000: 9000}
