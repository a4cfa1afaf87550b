import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.operators.records import (
    add_values, coerce_sql_types, project_columns, wrap_lines,
)


def test_project_columns_fills_missing_with_typed_nulls(spark):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    out = project_columns(df, ["y", "z", "x"], {"z": "double"})
    assert out.columns == ["y", "z", "x"]
    assert out.schema["z"].dataType.simpleString() == "double"
    assert out.first() == (1, None, "a")
    with pytest.raises(ValueError):
        project_columns(df, [])


def test_coerce_sql_types_binds_by_code(spark):
    df = spark.createDataFrame(
        [("2018-05-22", "2018-05-22 11:08:22.777888999", "11:08:22", "12", "x", "1.5")],
        "d string, ts string, t string, n string, s string, dbl string")
    out = coerce_sql_types(df, {"d": 91, "ts": 93, "t": 92, "n": 4, "s": 12, "dbl": 8}).first()
    assert out.d == dt.date(2018, 5, 22)
    assert (out.ts.hour, out.ts.minute, out.ts.second, out.ts.microsecond) == (11, 8, 22, 777888)
    assert out.t == "11:08:22"
    assert out.n is None and out.dbl is None   # only temporal columns accept text
    assert out.s == "x"
    bad = spark.createDataFrame([("25:00:00", "2018-02-30")], "t string, d string")
    assert coerce_sql_types(bad, {"t": 92, "d": 91}).first() == (None, None)


def test_add_values_and_wrap_lines(spark):
    df = spark.createDataFrame([("l1",), ("",)], "value string")
    out = add_values(wrap_lines(df, "feed"), {"ip": "10.0.0.1"}).collect()
    assert [(bytes(r.value), r.topic, r.ip, r.key) for r in out] == \
        [(b"l1", "feed", "10.0.0.1", None), (b"", "feed", "10.0.0.1", None)]


def test_changelog_from_update_log(spark):
    from logloom.sinks.tables import changelog_from_updates, latest_per_key
    log = spark.createDataFrame(
        [("a", 0, 1), ("a", 2, 3), ("b", 1, 5), ("a", 3, 4)], "k string, batch_id long, n long")
    rows = changelog_from_updates(log, ["k"], ["n"]).orderBy("k", "batch_id", "is_add").collect()
    assert [(r.k, r.batch_id, r.is_add, r.n) for r in rows] == [
        ("a", 0, True, 1), ("a", 2, False, 1), ("a", 2, True, 3), ("a", 3, False, 3),
        ("a", 3, True, 4), ("b", 1, True, 5)]
    assert sorted(tuple(r) for r in latest_per_key(log, ["k"]).collect()) == [("a", 3, 4), ("b", 1, 5)]


def test_window_helpers(spark):
    import pandas as pd
    from logloom.operators.joins import one_row_per_key
    from logloom.operators.records import with_processing_time
    from logloom.operators.windows import apply_per_window, fold_values, ordered_values
    df = spark.createDataFrame([(1, 3, 10), (1, 1, 20), (2, 5, 7), (1, 2, -4)], "w int, o int, v long")
    vals = {r.w: list(r.values) for r in ordered_values(df, ["w"], "o", "v").collect()}
    assert vals == {1: [20, -4, 10], 2: [7]}
    summed = ordered_values(df, ["w"], "o", "v").select(
        "w", fold_values(F.col("values"), lambda a, x: a + x).alias("s")).collect()
    assert {r.w: r.s for r in summed} == {1: 26, 2: 7}

    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"w": [int(pdf["w"].iloc[0])], "n": [len(pdf)]})
    got = apply_per_window(df, ["w"], count_rows, "w int, n long").collect()
    assert {r.w: r.n for r in got} == {1: 3, 2: 1}
    assert with_processing_time(df).select("proc_time").first()[0] is not None
    dim = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (2, "z", 1)], "id int, name string, ver int")
    assert sorted(tuple(r) for r in one_row_per_key(dim, "id", "ver").collect()) == [(1, "y", 2), (2, "z", 1)]
