"""Region plans, index repair and withdrawn deliveries against plain Python and against full recomputation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellflow.operators.regions import split_ranges
from cellflow.operators.temporal import as_of, running_sum
from cellflow.plans import upkeep
from cellflow.plans.mutation_log import applied_table
from cellflow.plans.student_table import birthplace_index
from cellflow.session import work_dir
from cellflow.sources.sinks import publish, read_published
from cellflow.sources.tables import read_table


@pytest.mark.parametrize("sizes,regions", [
    ([5] * 100, 16), ([0] * 20, 4), ([1, 2, 3], 16), ([], 3), ([1000] + [1] * 50, 8), ([1] * 50 + [1000], 8),
    ([1] * 20 + [500] + [1] * 20 + [700, 0, 0, 3], 10), ([random.Random(3).randint(0, 90) for _ in range(400)], 7)])
def test_ranges_are_even(spark, sizes, regions):
    df = spark.createDataFrame([(f"k{i:05d}", n) for i, n in enumerate(sizes)], "k string, n long").repartition(5)
    got = sorted(split_ranges(df, "k", "n", regions).collect())
    assert [r.region for r in got] == list(range(1, min(regions, len(sizes)) + 1))
    at = 0
    for r in got:
        part = sizes[at:at + r["keys"]]
        assert r.start_key == f"k{at:05d}" and r["size"] == sum(part)
        assert sum(part) <= sum(sizes) / regions + max(part) or len(sizes) <= regions
        at += len(part)
    assert at == len(sizes)


def test_region_plan_covers_the_table(spark, sf_small):
    plan = upkeep.region_split_plan(spark, sf_small).collect()
    cells = read_table(spark, sf_small, "student_cells").distinct()
    students, size = cells.agg(F.count_distinct("row_key"), F.sum(F.octet_length("value"))).first()
    assert len(plan) == 16 and sum(r.students for r in plan) == students and sum(r.bytes for r in plan) == size


def test_time_buckets_change_nothing(spark):
    rnd = random.Random(5)
    moves = [(rnd.choice("ab"), rnd.randint(-30, 30), rnd.randint(-3, 3)) for _ in range(200)]
    versions = [(rnd.choice(["a", "b", None]), rnd.choice([None, *range(-30, 30)]), i, f"v{i}") for i in range(40)]
    asked = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None, *range(-40, 40)])) for i in range(120)]
    totals = {(k, t): sum(v for k2, t2, v in moves if k2 == k and t2 <= t) for k, t, _ in moves}
    want = {}
    for i, key, at in asked:
        fit = [(s, n, v) for k, s, n, v in versions if None not in (k, s, at) and k == key and s <= at]
        want[i] = max(fit)[2] if fit else None
    for width in (1, 7, 1000):
        df = spark.createDataFrame(moves, "k string, t long, v long")
        assert {(r.k, r.t): r.total for r in running_sum(df, ["k"], "t", "v", width=width).collect()} == totals
        found = as_of(spark.createDataFrame(asked, "id int, k string, t long"), "t",
                      spark.createDataFrame(versions, "k string, s long, n int, v string"), "s", "k", "v", ["n"], width)
        assert sorted((r.id, r.v) for r in found.collect()) == sorted(want.items())


def pairs(df):
    return {(r.index_value, r.row_key) for r in df.collect()}


def test_mended_index_fits_the_table(spark, odd_dir):
    cells, changes = read_table(spark, odd_dir, "student_cells"), read_table(spark, odd_dir, "cell_changes")
    table = applied_table(cells, changes)
    right = pairs(birthplace_index(table))
    root = f"{work_dir(spark, 'test-index')}/index"
    publish(spark, spark.createDataFrame([("Nowhere", "x"), (None, "y"), *sorted(right, key=str)[3:]],
                                         "index_value string, row_key string"), root)
    found = defaultdict(set)
    for r in upkeep.mend_index(spark, root, table).collect():
        found[r.problem].add((r.index_value, r.row_key))
    assert found == {"stale": {("Nowhere", "x"), (None, "y")}, "missing": set(sorted(right, key=str)[:3])}
    assert pairs(read_published(spark, root)) == right
    assert upkeep.mend_index(spark, root, table).count() == 0


def test_index_that_only_grew(spark, odd_dir):
    cells, changes = read_table(spark, odd_dir, "student_cells"), read_table(spark, odd_dir, "cell_changes")
    puts = changes.where("op = 'put' AND family = 'basic_info' AND qualifier = 'birthplace' AND value IS NOT NULL")
    neglected = pairs(birthplace_index(cells)) | {(bytes(r.value).decode("utf-8", "replace"), r.row_key) for r in puts.collect()}
    right = pairs(birthplace_index(applied_table(cells, changes)))
    got = {tuple(r) for r in upkeep.birthplace_index_repair(spark, odd_dir).collect()}
    assert got == {(*p, "stale") for p in neglected - right} | {(*p, "missing") for p in right - neglected}


@pytest.mark.parametrize("delivery", [None, 1, -5])
def test_withdrawn_delivery(spark, odd_dir, delivery):
    def state(changes):
        return {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in applied_table(cells, changes).collect()}

    cells, changes = read_table(spark, odd_dir, "student_cells"), read_table(spark, odd_dir, "cell_changes")
    rows = read_table(spark, odd_dir, "change_deliveries").collect()
    chosen = max(r.delivery_id for r in rows) if delivery is None else delivery
    gone = [r.seq for r in rows if r.delivery_id == chosen]
    with_it, without = state(changes), state(changes.where(~F.col("seq").isin(gone)))
    want = {(*k, with_it.get(k), without.get(k)) for k in with_it.keys() | without.keys() if with_it.get(k) != without.get(k)}
    got = {tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)
           for r in upkeep.delivery_withdrawal(spark, odd_dir, delivery).collect()}
    assert got == want


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    places = read_table(spark, odd_dir, "places")
    root = work_dir(spark, "test-places")
    upkeep.clean_birthplaces(spark, read_table(spark, odd_dir, "student_cells"), places, f"{root}/a", f"{root}/a-unlisted")
    once = read_published(spark, f"{root}/a", "table")
    again = upkeep.clean_birthplaces(spark, once, places, f"{root}/b", f"{root}/b-unlisted")
    assert again.where(~F.col("cleaned").eqNullSafe(F.col("birthplace"))).count() == 0
    assert once.exceptAll(read_published(spark, f"{root}/b", "table").select(*once.columns)).count() == 0
