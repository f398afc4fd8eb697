"""Supplier companies against a plain walk over shared names, on made-up suppliers."""

from tillcraft.operators.companies import supplier_companies


def test_companies_follow_chains_of_names(spark):
    names = [(10 + i, f"Maker  {i}") for i in range(40)] + [(11 + i, f" maker {i} ") for i in range(40)]  # one long chain
    names += [(1, "Élan"), (2, "Elan"), (3, "ÉLAN"), (4, None), (5, None), (6, "  "), (7, "\t"), (8, "Élan."), (3, "Other"), (9, "other"),
              (None, "Élan"), (1, "Élan")]
    feed = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(names)], "product_id long, supplier_id long, supplier_name string")
    found = {r.supplier_id: tuple(r)[1:] for r in supplier_companies(feed.repartition(4)).collect()}
    assert found == {**{i: (10, "Maker  0", 41) for i in range(10, 51)}, 1: (1, "Élan", 3), 3: (1, "Élan", 3), 9: (1, "Élan", 3),
                     2: (2, "Elan", 1), 4: (4, None, 1), 5: (5, None, 1), 6: (6, "  ", 1), 7: (7, "\t", 1), 8: (8, "Élan.", 1)}
