"""Connected components, also along chains longer than any fixed number of rounds."""

from ledgerweave.operators.graph import connected_components


def test_components(spark):
    links = [(i, i + 1) for i in range(260)] + [(1000, 1000 + i) for i in range(1, 40)] + [(7, 7), (5000, None), (2001, 2000)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect())
    assert got == {**{i: 0 for i in range(261)}, **{1000 + i: 1000 for i in range(40)}, 2000: 2000, 2001: 2000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
