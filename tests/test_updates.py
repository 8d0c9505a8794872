"""Update cleanup and replacements against plain walks over the catalogue."""

import os

import pytest

from quarry.operators.pointers import reached_from, steps_from
from quarry.plans.updates import ACTIONS, update_cleanup, update_replacements
from quarry.sources.tables import scan_table

COLUMNS = "update_id long, title string, expired boolean, declined boolean, obsolete boolean, supersedes long, requires long"


def walk(start, links):
    """Nodes that a start leads to, in order, each once."""
    out, at = [], links.get(start)
    while at is not None and at not in out:
        out.append(at)
        at = links.get(at)
    return out


def cleaned_by_hand(rows):
    """Counts per action, and the ids and marks of the remaining updates."""
    known = {r.update_id: r for r in rows}
    follow = {name: {r.update_id: r[name] for r in rows if r[name] in known and r[name] != r.update_id}
              for name in ("supersedes", "requires")}
    superseded = {x for r in rows if not r.expired and not r.declined for x in walk(r.update_id, follow["supersedes"]) if x != r.update_id}
    needed = {x for r in rows if not r.obsolete for x in walk(r.update_id, follow["requires"])}
    expired = [r for r in rows if r.expired and not r.declined]
    replaced = [r for r in rows if not r.expired and not r.declined and r.update_id in superseded]
    purged = [r for r in rows if r.obsolete]
    gone = {r.update_id for r in purged if r.update_id not in needed}
    marked = {r.update_id for r in [*expired, *replaced]}
    return ({ACTIONS[0]: (len(expired), len(expired), 0), ACTIONS[1]: (len(replaced), len(replaced), 0),
             ACTIONS[2]: (len(purged), len(gone), len(purged) - len(gone))},
            {r.update_id: bool(r.declined) or r.update_id in marked for r in rows if r.update_id not in gone})


def check(spark, catalogue, folder):
    counts, kept = cleaned_by_hand(catalogue.collect())
    report = update_cleanup(catalogue, folder)
    assert {r.action: (r.found, r.processed, r.failed) for r in report.collect()} == counts
    assert {r.update_id: r.declined for r in spark.read.parquet(folder).collect()} == kept
    return counts


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_cleanup_equals_a_walk(spark, request, scratch, name):
    counts = check(spark, scan_table(spark, request.getfixturevalue(name), "update_catalogue"), os.path.join(scratch, "kept"))
    assert all(found for found, _, _ in counts.values()) and counts[ACTIONS[2]][2]


def test_cycles_and_missing_updates(spark, scratch):
    f, t = False, True
    rows = [(1, "a", f, f, t, 3, None), (2, "b", f, f, f, 1, 1), (3, "c", t, f, f, 2, 3),  # 1 -> 3 -> 2 -> 1
            (4, "d", None, None, None, 4, 99), (5, "e", f, f, t, 98, 6), (6, "f", f, t, t, None, 5),  # 5 and 6 need each other
            (7, "g", f, f, f, 8, 6), (8, "h", t, f, f, 9, None), (9, "i", f, f, f, 8, None)]
    catalogue = spark.createDataFrame(rows, COLUMNS)
    check(spark, catalogue, os.path.join(scratch, "kept"))
    alone = spark.createDataFrame([(1, "a", f, f, f, 2, None), (2, "b", t, f, f, 1, None)], COLUMNS)
    assert [tuple(r) for r in update_replacements(alone).collect()] == [(2, 1, "a", 1)]
    assert update_replacements(catalogue.limit(0)).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from quarry.operators import pointers
    tables = []
    monkeypatch.setattr(pointers, "materialize", lambda df, name, real=pointers.materialize: tables.append(name) or real(df, name))
    links = spark.range(300).selectExpr("id as node", "id + 1 as next")
    starts = spark.createDataFrame([(0,), (200,)], "node long")
    assert sorted(map(tuple, reached_from(starts, links).collect())) == [(i, 0, 200 if i > 200 else 0) for i in range(1, 301)]
    assert len(tables) < 24
    assert sorted(map(tuple, steps_from(starts, links).collect())) == sorted(
        [(0, i, i) for i in range(1, 301)] + [(200, i, i - 200) for i in range(201, 301)])
