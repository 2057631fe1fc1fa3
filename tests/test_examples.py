"""Small worked examples: the classic inputs of wide-column, pair and collection operations."""

import pytest
from pyspark.sql import functions as F

from cellflow.functions.bytes import decode_utf8
from cellflow.operators import aggregates as AG
from cellflow.operators import cells as C
from cellflow.operators import filters as FL
from cellflow.operators import index as IX
from cellflow.operators import mutations as MU
from cellflow.operators import ordering as OR
from cellflow.operators import relational as R
from cellflow.operators import text as TX
from cellflow.sources.lines import parse_readings


def L8(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


CELL_SCHEMA = "row_key string, family string, qualifier string, ts long, value binary"

# Student rows, names and addresses below are made up for the tests; one student has no name.
STUDENTS = [
    ("pupil-21", "Orla Tamblyn", "F", 17, "paints boats", "Quarry Row"),
    ("pupil-22", "Sixten", "M", 23, "builds kites", "Ferry Lane"),
    ("pupil-23", "Mabel Tamblyn", "F", 19, "", "Bell Court"),
    ("pupil-24", None, "M", 41, "reads maps", "Ferry Lane"),
    ("pupil-25", "Juno Abara", "F", 35, "bakes bread", "Quarry Row"),
    ("pupil-26", "Tam", "M", 23, "keeps bees", "Mill End"),
    ("pupil-27", "Idris", "M", 30, "sings", "Mill End"),
]


@pytest.fixture(scope="module")
def table(spark):
    rows = []
    for key, name, gen, age, desc, add in STUDENTS:
        if name is not None:
            rows.append((key, "basic_info", "name", 1, name.encode()))
        rows.append((key, "basic_info", "gen", 1, gen.encode()))
        rows.append((key, "basic_info", "age", 1, L8(age)))
        rows.append((key, "more_info", "desc", 1, desc.encode()))
        rows.append((key, "more_info", "add", 1, add.encode()))
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value binary")


def keys(df):
    return sorted({r.row_key[-2:] for r in df.select("row_key").collect()})


def test_table_has_a_cell_for_each_known_value(table):
    assert table.count() == 7 * 5 - 1


def test_range_scan_half_open(table):
    assert keys(C.range_scan(table, "pupil-22", "pupil-25")) == ["22", "23", "24"]


def test_value_contains_returns_cells(table):
    hits = FL.value_contains(table, "BE").select("row_key", "qualifier").collect()
    assert sorted((r.row_key[-2:], r.qualifier) for r in hits) == [("23", "add"), ("23", "name"), ("26", "desc")]


def test_row_filter_keeps_rows_without_column(table):
    test = FL.contains_ignore_case(decode_utf8("value"), "TAM")
    out = FL.row_filter_by_column(table, "basic_info", "name", test)
    assert keys(out) == ["21", "23", "24", "26"]
    assert out.count() == 4 * 5 - 1


def test_filter_list_same_cell(table):
    out = FL.filter_all(table, [FL.family_matches("basic_info"), F.col("qualifier") == "name"],
                        [FL.value_matches("blyn")])
    assert keys(out) == ["21", "23"]


def test_value_equals_and_compare(table):
    assert keys(FL.value_equals(table, b"Tam", "basic_info", "name")) == ["26"]
    assert keys(FL.value_compare(table, "greater", L8(30), "basic_info", "age")) == ["24", "25"]


def test_unknown_comparison_rejected(table):
    with pytest.raises(ValueError):
        FL.value_compare(table, "like", b"x")


def test_newest_version_before_value_test(spark):
    cells = spark.createDataFrame([("r", "f", "q", 1, b"holm"), ("r", "f", "q", 2, b"other")],
                                  "row_key string, family string, qualifier string, ts long, value binary")
    assert FL.value_contains(cells, "HOLM").count() == 0


def changes_df(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, op string, row_key string, family string, qualifier string, value binary, "
              "check_family string, check_qualifier string, check_op string, check_value binary")


def test_conditional_puts_see_earlier_ones(spark):
    """A desk is claimed while free, a claim on a taken desk fails, and bids must beat the stored one."""
    cells = spark.createDataFrame([("desk", "bids", "best", 7, b"m")], CELL_SCHEMA)
    late = 2 ** 60  # numbers that a float can't hold
    claim = ("check_put", "desk", "use", "owner")
    ch = changes_df(spark, [
        (late + 1, *claim, b"kit", "use", "owner", "equal", None),
        (late + 3, *claim, b"ula", "use", "owner", "equal", None),
        (late + 5, *claim, b"", "use", "owner", "equal", b"kit"),
        (late + 6, "check_put", "desk", "bids", "best", b"mm", "bids", "best", "greater", b"mm"),
        (late + 7, "check_put", "desk", "bids", "best", b"z", "bids", "best", "greater", b"ma"),
        (late + 8, "check_put", "desk", "log", "last", b"sold", "bids", "best", "equal", b"mm"),
    ])
    written, flags = MU.ordered_apply(cells, ch)
    assert {r.seq - late: r.applied for r in flags.collect()} == {1: True, 3: False, 5: True, 6: True, 7: False, 8: True}
    assert {(r.qualifier, r.ts - late, bytes(r.value)) for r in written.collect()} == {
        ("owner", 5, b""), ("best", 6, b"mm"), ("last", 8, b"sold")}


def test_appends_follow_seq_and_increments_add_up(spark):
    letters = "quiet harbour"
    cells = spark.createDataFrame([("sum", "n", "text", 1, b"12"), ("sum", "n", "big", 1, L8(2 ** 62))], CELL_SCHEMA)
    none = (None,) * 4
    spelled = [(i, "append", "word", "w", "spelling", c.encode(), *none) for i, c in enumerate(letters)]
    added = [(100 + i, "increment", "sum", "n", q, L8(i), *none) for i in range(1, 10) for q in ("text", "big", "new")[i % 3:][:1]]
    ch = changes_df(spark, spelled[::-1] + added + spelled[:4] + added[:4])
    assert [bytes(r.value) for r in MU.append(cells, ch).collect()] == [letters.encode()]
    inc = {r.qualifier: (r.value, r.status) for r in MU.increment(cells, ch).collect()}
    assert inc == {"text": (None, "not_a_counter"), "big": (2 ** 62 + 1 + 4 + 7, "ok"), "new": (2 + 5 + 8, "ok")}


def test_changes_contain_reads_only_changes(spark):
    ch = changes_df(spark, [(1, "put", "r", "basic_info", "name", b"ben", None, None, None, None)])
    out = {r.seq: r.contains for r in MU.changes_contain(ch, "basic_info", "name", b"ben").collect()}
    assert out == {1: True}
    out = {r.seq: r.contains for r in MU.changes_contain(ch, "basic_info", "age", b"30").collect()}
    assert out == {1: False}


def test_index_stats(spark):
    """Forty students by rule: each lives in one of four places; some moved, some scores can't be read."""
    cells, scores = [], {}
    for i in range(40):
        place, score = f"isle {i % 4}", round((i * 37 % 23 - 11) * 1.5, 1)
        if i % 5 == 0:
            cells.append((f"p{i}", "basic_info", "birthplace", 1, b"left behind"))
        cells.append((f"p{i}", "basic_info", "birthplace", 2, place.encode()))
        readable = i % 4 != 3 and i % 7 != 0
        cells.append((f"p{i}", "basic_info", "fractional", 1, f" {score} ".encode()))
        if not readable:
            cells.append((f"p{i}", "basic_info", "fractional", 2, b"?"))
        scores.setdefault(place, []).extend([score] if readable else [])
    cells = spark.createDataFrame(cells, CELL_SCHEMA)
    index = IX.index_build(cells, "basic_info", "birthplace")
    assert index.count() == 40
    stats = {r.birthplace: tuple(r)[1:] for r in IX.indexed_stats(index, cells, "basic_info", "fractional").collect()}
    assert stats.keys() == scores.keys() and stats["isle 3"] == (10, 0, None, None, None)
    for place in ("isle 0", "isle 1", "isle 2"):
        s = scores[place]
        assert stats[place] == (10, len(s), max(s), min(s), pytest.approx(sum(s) / len(s), abs=1e-5))
    with pytest.raises(ValueError):
        IX.indexed_stat(index, cells, "isle 1", "median", "basic_info", "fractional")
    assert IX.indexed_stat(index, cells, "left behind", "max", "basic_info", "fractional").count() == 0


def test_set_operations(spark):
    a = spark.createDataFrame([(v,) for v in [40, 12, 12, 31, 31, 31, 58]], "v int")
    b = spark.createDataFrame([(v,) for v in [12, 40, 40, 77, 90]], "v int")
    assert sorted(r.v for r in R.intersection(a, b).collect()) == [12, 40]
    assert sorted(r.v for r in R.subtract(a, b, ["v"]).collect()) == [31, 31, 31, 58]
    assert R.cross_join(a, b).count() == 35
    assert AG.reduce_sum(a, "v").first().total == 215
    assert AG.fold_sum(a.where("v > 100"), "v", 7.0).first().total == 7.0
    assert AG.reduce_sum(a.where("v > 100"), "v").first().total is None
    assert tuple(AG.global_mean(spark.range(4, 9).toDF("v"), "v").first()) == (30.0, 5, 6.0)


def test_cross_join_has_no_size_limit(spark):
    assert R.cross_join(spark.range(2).toDF("a"), spark.range(100_500).toDF("b")).count() == 201_000


def test_sums_take_readings_of_any_length(spark):
    lines = spark.createDataFrame([("a", n, f"1990-->{r}") for n, r in enumerate(["0.1", "0.2", "1" + "0" * 24, "-1" + "0" * 24])],
                                  "src_file string, line_no long, line string")
    valid = parse_readings(lines)
    assert AG.reduce_sum(valid, "reading_dec", rest="reading_rest").first().total == 0.3
    assert tuple(AG.global_mean(valid, "reading_dec", rest="reading_rest").first())[:2] == (0.3, 4)
    assert AG.combine_by_key(valid, "src_file", "year", "reading_dec", rest="reading_rest").first().n == 4


def test_hot_keys_of_joins_are_split(spark):
    """One key holds half of the loans; the plan that ran has to deal it out."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        loans = spark.range(200_000).selectExpr("if(id % 2 = 0, 7, id) as k", "uuid() as title").repartition(8)
        people = spark.range(200_000).groupBy(F.col("id").alias("k")).agg(F.max("id").alias("name"))
        for joined in (R.inner_join(people, loans, "k"), R.right_join(people, loans.withColumnRenamed("k", "who"), "k", "who")):
            assert len(joined.collect()) == 200_000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_pairs(spark):
    pairs = spark.createDataFrame([(8, "reed", 4), (8, "oar", 2), (5, "lamp", 3), (5, "rope", 1), (5, "oar", 9), (6, "kiln", 5)],
                                  "k int, v string, o int")
    cat = {r.k: r.text for r in AG.concat_by_key(pairs, "k", "v", ["o"], "####").collect()}
    assert cat == {8: "oar####reed", 5: "rope####lamp####oar", 6: "kiln"}
    grp = {r.k: r["values"] for r in AG.group_by_key(pairs, "k", "v", ["o"]).collect()}
    assert grp == {8: ["oar", "reed"], 5: ["rope", "lamp", "oar"], 6: ["kiln"]}
    first = OR.take_first(pairs.repartition(3), 3, ["k", "o"]).orderBy("pos").collect()
    assert [r.v for r in first] == ["rope", "lamp", "oar"]


def test_combine_by_key(spark):
    rows = [("spring", "wren", 14), ("spring", "wren", 6), ("spring", "heron", 250), ("autumn", "wren", 80),
            ("autumn", "crane", 9), ("autumn", "crane", 31)]
    df = spark.createDataFrame(rows, "src string, k string, v int")
    got = {r.k: (r.total, r.n) for r in AG.combine_by_key(df, "src", "k", "v").collect()}
    assert got == {"wren": (100.0, 3), "heron": (250.0, 1), "crane": (40.0, 2)}


def test_priority_sort_and_positions(spark):
    df = spark.createDataFrame([("low", 3), ("high", 90), ("other", 1), ("middle", 40)], "k string, v int")
    out = OR.sort_by_priority(df, "k", ["low", "middle", "high"], tiebreak=["v"]).orderBy("pos").collect()
    assert [r.k for r in out] == ["high", "middle", "low", "other"]
    assert [r.pos for r in out] == [1, 2, 3, 4]


def test_partitions_are_physical(spark):
    df = spark.createDataFrame([(k, str(k)) for k in range(1, 7)], "k int, v string")
    placed = OR.partition_by_bounds(df, "k", [4])
    got = sorted((r.k, r.partition, r.pid) for r in placed.withColumn("pid", F.spark_partition_id()).collect())
    assert all(p == pid for _, p, pid in got)
    assert [k for k, p, _ in got if p == 0] == [1, 2, 3]


def test_word_normalisation(spark):
    lines = spark.createDataFrame([("(DLT), “A” why? .",), ("\tTabbed  word ",)], "line string")
    got = {r.word: r["count"] for r in TX.word_count(lines, "line").collect()}
    assert got == {"dlt)": 1, "a": 1, "why?": 1, "": 1, "tabbed": 1, "word": 1}


def test_single_space_tokens(spark):
    lines = spark.createDataFrame([(1, "a b a "), (2, ""), (3, "   "), (4, " x\ty  z ")], "n int, line string")
    got = [(r.n, r.token_no, r.token) for r in TX.tokens(lines, "line", keep=["n"]).orderBy("n", "token_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (2, 1, ""), (4, 1, ""), (4, 2, "x\ty"), (4, 3, ""),
                   (4, 4, "z")]
