"""Row numbering in file order equals a plain global row_number, for any
bucket size and partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tripforge.operators import gold

files = st.sampled_from(["a", "b", "c/d", "é", "B"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(files, st.integers(0, 50), st.integers(1, 3), st.integers(1, 3)),
                min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 8), st.integers(1, 4))
def test_numbering_matches_global_order(spark, recs, bucket_rows, parts):
    df = spark.createDataFrame(recs, "silver_file string, source_row long, "
                                     "PULocationID long, DOLocationID long").repartition(parts)
    got = {(r.silver_file, r.source_row): r.pos
           for r in gold.number_rows(df, bucket_rows=bucket_rows).collect()}
    ordered = sorted(recs, key=lambda t: (t[0].encode("utf-8"), t[1]))
    assert got == {(f, r): i + 1 for i, (f, r, _, _) in enumerate(ordered)}
    ids = {(r.PULocationID, r.DOLocationID): r.location_id
           for r in gold.location_dimension(df, bucket_rows=bucket_rows).collect()}
    want = {}
    for i, (_, _, pu, do) in enumerate(ordered):
        want.setdefault((pu, do), i + 1)
    assert ids == want


