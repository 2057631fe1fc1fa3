"""Caller-supplied functions must agree with the native jobs computing the same thing."""

from pyspark.sql import functions as F

from cellflow.plans import custom, notes, readings, student_lines


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_key_extractor_matches_parser(spark, odd_dir):
    got = custom.custom_map(spark, odd_dir).where(F.col("stu_num").isNotNull())
    want = student_lines.delimited_ingest(spark, odd_dir).select("src_file", "line_no", "stu_num")
    assert rows(got) == rows(want)


def test_flat_map_words_match_word_count(spark, odd_dir):
    got = custom.custom_flat_map(spark, odd_dir).groupBy("word").count()
    assert rows(got) == rows(notes.word_count(spark, odd_dir))


def test_custom_aggregate_matches_native(spark, odd_dir):
    got = custom.custom_aggregate(spark, odd_dir)
    combined = readings.combine_by_key(spark, odd_dir)
    top = readings.yearly_max_reading(spark, odd_dir)
    want = combined.join(top, "year").select("year", "total", "n", "mean", "max_reading")
    g = {r.year: r for r in got.collect()}
    w = {r.year: r for r in want.collect()}
    assert g.keys() == w.keys()
    for y in w:
        assert g[y].n == w[y].n
        assert abs(g[y].total - w[y].total) < 1e-6
        assert abs(g[y].mean - w[y].mean) < 1e-9
        assert g[y].max_reading == w[y].max_reading


def test_global_aggregate(spark):
    from cellflow.operators.custom import custom_aggregate

    df = spark.createDataFrame([(v,) for v in range(1, 10)], "v int").repartition(3)
    out = custom_aggregate(df, [], lambda: (0, 0), lambda s, r: (s[0] + r["v"], s[1] + 1),
                           lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda s: (s[0], s[1], s[0] / s[1]),
                           "total long, n long, mean double").collect()
    assert [tuple(r) for r in out] == [(45, 9, 5.0)]


def test_functions_see_exact_values(spark, monkeypatch):
    """Longs beyond the reach of floats, nulls, bytes and times arrive as they are, also through the aggregate."""
    from cellflow.operators import custom as cu

    monkeypatch.setattr(cu, "HELD_KEYS", 2)
    schema = "k long, v long, b binary, t timestamp"
    big = 2 ** 60 + 1
    rows = [(big, big, b"x", None), (big, None, None, None), (None, 5, b"", None), (3, -big, b"y", None)] * 3
    df = spark.createDataFrame(rows, schema).repartition(2)
    seen = cu.custom_map(df, lambda r: (repr((r["k"], r["v"], r["b"], r["t"])),), "seen string").collect()
    assert sorted(r.seen for r in seen) == sorted(map(repr, rows))
    assert cu.custom_filter(df, lambda r: r["v"] is None).collect() == [(big, None, None, None)] * 3
    keyed = cu.custom_key_by(df, lambda r: r["v"] and r["v"] + 1, "long", "next").select("next").distinct().collect()
    assert {r.next for r in keyed} == {big + 1, None, 6, 1 - big}
    sums = cu.custom_aggregate(df, ["k"], lambda: 0, lambda s, r: s + (r["v"] or 0), lambda a, b: a + b,
                               lambda s: (s,), "k long, total long").collect()
    assert {(r.k, r.total) for r in sums} == {(big, 3 * big), (None, 15), (3, -3 * big)}
