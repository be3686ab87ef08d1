"""The chunked ordered scans equal a brute-force scan, however the rows are chunked."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.scan import max_before, previous_in_key, running_sum

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]),       # key 1 is hot
              st.integers(0, 6),                          # order value, with many ties
              st.integers(0, 50)),                        # value
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy, chunks=st.integers(1, 7))
def test_previous_in_key(spark, rows, chunks):
    # distinct order values per key, so "previous" is unambiguous
    seen, data = set(), []
    for k, o, v in rows:
        if (k, o) not in seen:
            seen.add((k, o))
            data.append((k, o, v))
    df = spark.createDataFrame(data, "k long, o long, v long")
    got = {(r.k, r.o): r.prev for r in previous_in_key(df, ["k"], ["o"], "v", "prev", chunks).collect()}
    want = {}
    for k, o, _ in data:
        earlier = [(o2, v2) for k2, o2, v2 in data if k2 == k and o2 < o]
        want[(k, o)] = max(earlier)[1] if earlier else None
    assert got == want


@SETTINGS
@given(rows=rows_strategy, chunks=st.integers(1, 7))
def test_max_before_and_running_sum(spark, rows, chunks):
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = sorted((r.o, r.v, r.best) for r in max_before(df, "o", "v", "best", chunks).collect())
    want = sorted((o, v, max([v2 for _, o2, v2 in rows if o2 < o], default=None)) for _, o, v in rows)
    assert got == want
    sums = sorted((r.o, r.total) for r in running_sum(df.select("o", "v"), ["o"], "v", "total", chunks).collect())
    # ties share a chunk and are summed in some order: compare the total at each order value
    last = {}
    for o, total in sums:
        last[o] = max(last.get(o, 0), total)
    assert last == {o: sum(v for _, o2, v in rows if o2 <= o) for o in {o for _, o, _ in rows}}
