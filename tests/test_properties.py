"""Properties of the extract modes on generated rows, checked against a brute-force filter."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.runs import RunContext
from quarry.operators.extract import extract_frame
from quarry.spec import SourceSpec, TableSpec

BASE = dt.datetime(2024, 2, 10)
# Times near the day edges around the cut-off, and nulls.
times = st.one_of(
    st.none(),
    st.builds(
        lambda d, s: BASE + dt.timedelta(days=d, seconds=s),
        st.integers(0, 6),
        st.sampled_from([0, 1, 3600, 86399]),
    ),
    st.builds(lambda d: BASE + dt.timedelta(days=d, microseconds=-1), st.integers(0, 7)),
)
rows_st = st.lists(st.tuples(st.integers(0, 5), times), max_size=25)
run_days = st.integers(0, 7).map(lambda d: (BASE + dt.timedelta(days=d)).strftime("%Y-%m-%dT02:30:00.000000"))


def _extract(spark, df, run, extract_type, date_type):
    src = SourceSpec(0, "Src", "p", "d", extract_type=extract_type, date_type=date_type)
    entry = TableSpec(0, 1, "t", "k, ts", (), "DATE(ts)")
    return Counter((r["k"], r["ts"]) for r in extract_frame(spark, df, src, entry, run).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_st, rundate=run_days)
def test_modes_equal_brute_force_and_split_the_rows(spark, rows, rundate):
    run = RunContext.of(rundate)
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz")
    cut = run.cutoff
    want = {
        ("full", None): Counter(rows),
        ("daily", "equal"): Counter(r for r in rows if r[1] is not None and r[1].date() == cut),
        ("daily", "less_than"): Counter(r for r in rows if r[1] is not None and r[1].date() < cut),
        ("daily", "bigger_equal"): Counter(r for r in rows if r[1] is not None and r[1].date() >= cut),
    }
    got = {mode: _extract(spark, df, run, *mode) for mode in want}
    assert got == want
    # History and since split the dated rows; the day lies inside since.
    undated = Counter(r for r in rows if r[1] is None)
    assert got[("daily", "less_than")] + got[("daily", "bigger_equal")] + undated == got[("full", None)]
    assert not got[("daily", "equal")] - got[("daily", "bigger_equal")]
