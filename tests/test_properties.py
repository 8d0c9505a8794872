"""Property tests on generated inputs."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.relational import merge_left

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("change_id long, account long, op string, entry_id long, text string, amount string, client string, "
          "changed_at timestamp_ntz")

amounts = st.one_of(st.decimals(min_value=-999, max_value=999, places=2).map(str), st.sampled_from(["", "x", " 1 "]))
changes = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["add", "delete"]), st.integers(0, 5), amounts,
                             st.integers(0, 50)), max_size=40)


keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys, keys)
def test_merge_left_matches_pandas_merge(spark, lk, rk):
    left = pd.DataFrame({"k": lk, "x": range(len(lk))}, dtype=object)
    right = pd.DataFrame({"k": rk, "y": range(len(rk))}, dtype=object)
    expect = left.merge(right, on="k", how="left")
    got = merge_left(spark.createDataFrame([(k, int(x)) for k, x in zip(lk, range(len(lk)))], "k string, x long"),
                     spark.createDataFrame([(k, int(y)) for k, y in zip(rk, range(len(rk)))], "k string, y long"),
                     ["k"], rows_per_task=2)
    norm = sorted(((None if pd.isna(k) else k, int(x), None if pd.isna(y) else int(y))
                   for k, x, y in expect.itertuples(index=False, name=None)), key=repr)
    assert norm == sorted(((r.k, r.x, r.y) for r in got.collect()), key=repr)


# made-up markup fragments for the test, combined at random into malformed pages
FRAGMENTS = ["<p>", "</p>", "<b>", "</b>", "<div class=\"ad\">", "</div>", "<h1>", "</h1>", "<i>", "</i>",
             "<nav>", "</nav>", "<a href=\"/x\">", "<a href>", "</a>", "<script>", "</script>", "<!-- c -->",
             "<article>", "</article>", "&amp;", "&bogus", "&#x41;", "<", ">", "text", " ", "\n", "<br/>",
             "<title>", "</title>", "<![CDATA[x]]>", "<?pi?>", "<!DOCTYPE html>", "<li>", "<ul>", "</ul>"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_extraction_never_fails_on_malformed_pages(parts):
    from quarry.operators.html import Field, extract_record, path
    fields = (Field("h1", path(("//", "h1"))), Field("nav", path(("//", "nav"), ("//", "a")), "attr:href", True),
              Field("links", path(("//", ("a", "area"))), "attr:href", True, True),
              Field("art", path(("//", "article")), "raw"), Field("all", path(("//", "p")), "string", True))
    out = extract_record("".join(parts), fields, "https://example.org/a/b")
    assert out[0] is None or isinstance(out[0], str)
    assert all(isinstance(v, list) for v in (out[1], out[2], out[4]))
    assert out[3] is None or "<article" not in out[3]
