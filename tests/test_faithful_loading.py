"""Loading keeps every value as written, or fails."""

import pytest

from helpmatch.sources.loading import current_table, load_tables, load_undeclared_tables
from helpmatch.sources.tables import read_table


def _csv(folder, name, text):
    (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_quotes_commas_and_line_breaks_inside_fields(spark, tmp_path):
    source = _csv(tmp_path, "city", 'id,name\n001,"Say ""hi"", Bo"\n002,"two\nlines"\n003,\n')
    counts = load_tables(spark, source, str(tmp_path / "out"), ("city",)).collect()
    assert [tuple(r) for r in counts] == [("city", 3)]
    rows = {r["id"]: r["name"] for r in current_table(spark, str(tmp_path / "out"), "city").collect()}
    assert rows == {"001": 'Say "hi", Bo', "002": "two\nlines", "003": None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_value_of_the_wrong_type_fails_the_load(spark, tmp_path, ansi):
    source = _csv(tmp_path, "volunteer_assignment", "request_id,volunteer_id\nmany,v1\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="cannot be read as"):
            load_tables(spark, source, str(tmp_path / "out"), ("volunteer_assignment",))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("row", ["01,Oslo, Norway", "02", "0,01,Oslo, Norway", "0,02"])
def test_a_row_with_a_field_too_many_or_too_few_fails_the_load(spark, tmp_path, row):
    """Also behind a row-number column, which is dropped."""
    header = "Unnamed: 0,id,name" if row.startswith("0,") else "id,name"
    good = "1,03,Bergen" if row.startswith("0,") else "03,Bergen"
    source, out = _csv(tmp_path, "city", f"{header}\n{good}\n{row}\n"), str(tmp_path / "out")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_tables(spark, source, out, ("city",))
    (tmp_path / "city.csv").rename(tmp_path / "town.csv")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_undeclared_tables(spark, source, out, ["town"])
    _csv(tmp_path, "city", f"{header}\n{good}\n")
    assert load_tables(spark, source, out, ("city",)).collect()[0]["row_count"] == 1


def test_an_unreadable_dataset_fails_the_load(spark, tmp_path):
    (tmp_path / "volunteer_range.parquet").mkdir()
    source = _csv(tmp_path, "city", "id,name\n001,A\n")
    with pytest.raises(Exception, match="(?i)infer"):
        load_tables(spark, source, str(tmp_path / "out"))


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "help_request.parquet"))
    with pytest.raises(ValueError, match="missing columns"):
        read_table(spark, str(tmp_path), "help_request")


def test_undeclared_tables_find_types_that_keep_every_value(spark, tmp_path):
    (tmp_path / "goods.csv").write_text(
        "code,n,price,day,at,flag,mixed,none\n"
        "007,1,2.50,2024-01-02,2024-01-02 03:04:05,true,1,\n"
        "012,-3,10,2024-02-29,2024-01-02 03:04:06,false, x ,\n"
        "012,,,,,,,\n")
    profile = load_undeclared_tables(spark, str(tmp_path), str(tmp_path / "out"), ["goods"])
    assert [tuple(r) for r in profile.orderBy("position").collect()] == [
        ("goods", name, i + 1, kind, 3, nulls) for i, (name, kind, nulls) in enumerate([
            ("code", "STRING", 0), ("n", "BIGINT", 1), ("price", "DOUBLE", 1), ("day", "DATE", 1),
            ("at", "TIMESTAMP_NTZ", 1), ("flag", "BOOLEAN", 1), ("mixed", "STRING", 1),
            ("none", "STRING", 3)])]
    assert {r["mixed"] for r in spark.table("goods").collect()} == {"1", " x ", None}
    for names in (["goods", "absent"], ["volunteer"]):
        with pytest.raises(ValueError):
            load_undeclared_tables(spark, str(tmp_path), str(tmp_path / "out"), names)
