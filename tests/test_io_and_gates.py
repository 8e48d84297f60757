"""Loading and the identity-code gate."""

import os

import pytest

from helpmatch.operators.registration import InvalidIdentityCodes, enforce_id_check
from helpmatch.schema import SCHEMAS
from helpmatch.operators import scoring
from helpmatch.sources.loading import VERSION_LOG, current_table, load_tables, read_warehouse
from helpmatch.sources.tables import read_tables
from helpmatch.sources.tables import read_table

from tests.conftest import rows_of


def test_load_parquet_folder_keeps_every_row(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "odd")
    if not os.path.isdir(sf):
        sf = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "warehouse")
    first = dict(load_tables(spark, sf, target).collect())
    assert set(first) == set(SCHEMAS)
    for name, count in first.items():
        assert count == spark.read.parquet(os.path.join(sf, f"{name}.parquet")).count()
        assert current_table(spark, target, name).schema == read_table(spark, sf, name).schema
        assert spark.table(name).count() == count
    # Loading again replaces instead of appending, and keeps the earlier version's files.
    assert dict(load_tables(spark, sf, target).collect()) == first
    for name, count in first.items():
        assert current_table(spark, target, name).count() == count
    log = spark.read.parquet(os.path.join(target, VERSION_LOG))
    versions = {r[0]: r[1] for r in log.groupBy("table_name").count().collect()}
    assert versions == {name: 2 for name in first}
    assert all(os.path.isdir(r["path"].removeprefix("file:")) for r in log.collect())


def test_jobs_run_on_the_loaded_warehouse(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "warehouse")
    load_tables(spark, sf, target).collect()
    load_tables(spark, sf, target).collect()
    loaded = read_warehouse(spark, target)
    assert rows_of(scoring.top_candidates(loaded)) == rows_of(scoring.top_candidates(read_tables(spark, sf)))


def test_replacing_a_table_replaces_its_schema(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    target = str(tmp_path / "warehouse")
    (src / "city.csv").write_text("id,name\n001,Alpha\n")
    load_tables(spark, str(src), target, names=("city",))
    # A later export of the same table with an extra column and another row.
    (src / "city.csv").write_text("id,name,extra\n002,Beta,x\n003,Gamma,y\n")
    load_tables(spark, str(src), target, names=("city",))
    now = current_table(spark, target, "city")
    assert now.columns == ["id", "name"]
    assert rows_of(now) == [("002", "Beta"), ("003", "Gamma")]


def test_load_csv_keeps_text_and_drops_row_numbers(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "city.csv").write_text("index,id,name\n0,001, Alpha \n1,072,Beta\n2,072,Beta\n")
    target = str(tmp_path / "warehouse")
    assert dict(load_tables(spark, str(src), target, names=("city",)).collect()) == {"city": 3}
    stored = current_table(spark, target, "city")
    assert stored.columns == ["id", "name"]
    assert rows_of(stored) == [("001", " Alpha "), ("072", "Beta"), ("072", "Beta")]


def test_load_fails_on_a_value_that_cannot_be_cast(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "request_location.csv").write_text("request_id,city_id\n1,001\nx,002\n")
    with pytest.raises(Exception):
        load_tables(spark, str(src), str(tmp_path / "w"), names=("request_location",))


def test_id_gate(spark, tmp_path):
    # Identity codes below are made up for the test.
    good = [("111111-111C", None, None, "A", None, None, 1)]
    bad = good + [("111111-111D", None, None, "B", None, None, 2)]
    schema = SCHEMAS["volunteer"]
    clean = enforce_id_check(spark.createDataFrame(good, schema), str(tmp_path / "a"))
    assert clean.written and clean.rejected.count() == 0
    assert spark.read.parquet(str(tmp_path / "a" / "volunteer")).count() == 1

    failed = enforce_id_check(spark.createDataFrame(bad, schema), str(tmp_path / "b"))
    assert not failed.written and not (tmp_path / "b").exists()
    assert rows_of(failed.rejected) == [("111111-111D", "checksum")]
    with pytest.raises(InvalidIdentityCodes):
        enforce_id_check(spark.createDataFrame(bad, schema), str(tmp_path / "c"), strict=True)

    kept = enforce_id_check(spark.createDataFrame(bad, schema), str(tmp_path / "d"), "quarantine")
    assert rows_of(spark.read.parquet(str(tmp_path / "d" / "volunteer")).select("id")) == [("111111-111C",)]
    assert rows_of(kept.rejected) == [("111111-111D", "checksum")]
