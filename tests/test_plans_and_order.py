"""Switch combinations, result order and physical-plan properties."""

import itertools

import pytest

from quarry.functions.codes import code_key
from quarry.plans import permissions, provisioning, workforce
from quarry.sources.tables import scan_table


def test_all_switch_combinations_are_monotone(spark, sf001):
    sec, ra = scan_table(spark, sf001, "securables"), scan_table(spark, sf001, "role_assignments")
    combos = list(itertools.product([False, True], repeat=3))
    rows = {c: set(tuple(r) for r in permissions.site_permissions_report(sec, ra, *c).collect()) for c in combos}
    for a, b in itertools.product(combos, repeat=2):
        if all(x <= y for x, y in zip(a, b)):
            assert rows[a] <= rows[b], (a, b)
    assert len(rows[(True, True, True)]) > len(rows[(False, False, False)])


def test_reports_start_each_collection_with_administrators(spark, sf001):
    sec, ra = scan_table(spark, sf001, "securables"), scan_table(spark, sf001, "role_assignments")
    out = permissions.site_permissions_full(sec, ra).collect()
    roots = sec.where("parent_id is null").count()
    starts = [i for i, r in enumerate(out) if r.object == "Site Collection"]
    assert len(starts) == roots and starts[0] == 0


def _key(v):
    return (v is not None, None if v is None else v.rstrip(" ").upper())


@pytest.mark.parametrize("job", [workforce.org_chart_operations, workforce.org_chart_safety])
def test_org_charts_sorted_by_name(spark, sf001, job):
    names = [r.name for r in job(spark, sf001).collect()]
    assert names == sorted(names, key=_key)


def test_roster_sorted_by_supervisor_id(spark, sf001):
    ids = [r.first_supervisor_id for r in workforce.employee_roster_job(spark, sf001).collect()]
    assert ids == sorted(ids, key=lambda v: (v is not None, v))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def provisioning_feed(spark, root):
    return provisioning.provisioning_feed(*[scan_table(spark, root, n) for n in (
        "worker", "employee", "job_position", "payroll_assignment", "payroll_group", "worker_attribute")])


def root_permissions(spark, root):
    return permissions.site_permissions(scan_table(spark, root, "securables"), scan_table(spark, root, "role_assignments"))


def test_code_key_folds_case_and_trailing_blanks(spark):
    df = spark.createDataFrame([(" a ",), ("A  ",), (" A",), ("a",)], "c string")
    # Leading blanks count: " A" and "A" stay different codes.
    assert sorted(r[0] for r in df.select(code_key("c")).collect()) == [" A", " A", "A", "A"]


def test_workers_are_filtered_before_their_joins(spark, sf001):
    plan = provisioning_feed(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "job_class" in line and "DRV" in line]
    assert any("group_code" not in line and "level2" not in line for line in filters), plan


def test_access_index_is_not_sorted(spark, sf001):
    plan = permissions.user_access_index_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
