"""Cleaned link tables, pseudonyms, the skill forecast and the stream of filled requests."""

import hashlib
import hmac
import os

import pyarrow.parquet as pq
import pytest

from helpmatch.operators.cleaning import LINK_TABLES, clean_link_tables
from helpmatch.operators.forecast import forecast_skill_need
from helpmatch.operators.privacy import pseudonymise_tables
from helpmatch.plans import jobs
from helpmatch.sources.tables import read_tables
from helpmatch.streaming import filled_requests

from tests.conftest import duck, rows_of, sql_rows
from tests.worked_example import d, example_tables, ts


def test_link_tables_are_repaired(spark, tmp_path):
    t = example_tables(
        spark,
        request_skill=[(1, "rescue", 4, 3), (1, "Rescue ", 4, 3), (1, "Rescue", 4, 3), (9, "Cook", 1, 1)],
        skill_assignment=[("v1", "Rescue"), ("v1", "RESCUE"), ("v2", "cook"), ("v3", "Cook"), ("v9", "cook")],
        volunteer_range=[("v1", "001"), ("v1", "001"), ("v1", "999")],
        interest_assignment=[])
    done = clean_link_tables(t, str(tmp_path / "out"))
    counts = {r[0]: tuple(r[1:]) for r in done.counts.collect()}
    assert set(counts) == set(LINK_TABLES)
    assert counts["request_skill"] == (4, 1, 2, 2, 1)
    assert counts["skill_assignment"] == (5, 1, 2, 1, 3)
    assert counts["volunteer_range"] == (3, 1, 0, 1, 1)
    assert counts["interest_assignment"] == counts["volunteer_assignment"] == (0, 0, 0, 0, 0)
    assert rows_of(done.tables.request_skill) == [(1, "Rescue", 4, 3)]
    assert rows_of(done.tables.skill_assignment) == [("v1", "Rescue"), ("v2", "Cook"), ("v3", "Cook")]
    bad = spark.read.parquet(str(tmp_path / "out/quarantine/volunteer_range"))
    assert rows_of(bad) == [("v1", "999", "unknown city_id")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_cleaning_twice_changes_nothing(spark, data_dir, tmp_path, folder):
    t = read_tables(spark, os.path.join(data_dir, folder))
    once = clean_link_tables(t, str(tmp_path / "once"))
    for _, read, quarantined, _, repeated, written in once.counts.collect():
        assert read == quarantined + repeated + written
    again = clean_link_tables(once.tables, str(tmp_path / "again"))
    for _, read, quarantined, respelled, repeated, written in again.counts.collect():
        assert (quarantined, respelled, repeated, written) == (0, 0, 0, read)


def test_pseudonyms_match_in_all_tables_and_hide_the_secret(spark, tmp_path):
    secret = "made up for this test"
    t = example_tables(spark, volunteer_range=[("v1", "001"), ("v9", "001"), (None, "002")])
    done = pseudonymise_tables(t, str(tmp_path / "a"), secret)

    def person(code):
        return hmac.new(secret.encode(), code.encode(), hashlib.sha256).hexdigest()

    assert {r["person"] for r in done.applications.collect()} == {person(v) for v in ("v1", "v2", "v3")}
    first = done.applications.where("id = 1").first()
    assert (first["birth_year"], first["city_id"], first["travel_readiness"]) == (1990, "001", 100)
    ranges = spark.read.parquet(str(tmp_path / "a/volunteer_range"))
    assert {tuple(r) for r in ranges.collect()} == {
        (person("v1"), "001"), (person("v9"), "001"), (None, "002")}
    people = spark.read.parquet(str(tmp_path / "a/volunteer"))
    assert people.columns == ["person", "birth_year", "city_id", "travel_readiness"]
    other = pseudonymise_tables(t, str(tmp_path / "b"), "another one")
    assert not {r["person"] for r in other.applications.collect()} & {
        r["person"] for r in done.applications.collect()}
    with pytest.raises(ValueError):
        pseudonymise_tables(t, str(tmp_path / "c"), "")


def test_forecast_beats_repeating_last_year(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = read_tables(spark, folder)
    forecast = forecast_skill_need(t, "2024-01-01")
    assert forecast.where("expected_need is null or expected_need < 0").isEmpty()
    con = duck(folder)
    con.register("forecast", forecast.toPandas())
    con.execute("""CREATE VIEW came AS
        SELECT skill_name, CAST(date_trunc('month', start_date) AS DATE) AS month, sum(min_need) AS need
        FROM request_skill JOIN help_request r ON r.id = request_id GROUP BY ALL""")
    ours, repeated, rows, skills = con.execute("""
        SELECT sum(abs(expected_need - coalesce(c.need, 0))),
               sum(abs(coalesce(l.need, 0) - coalesce(c.need, 0))), count(*), count(DISTINCT f.skill_name)
        FROM forecast f LEFT JOIN came c ON c.skill_name = f.skill_name AND c.month = CAST(f.month AS DATE)
        LEFT JOIN came l ON l.skill_name = f.skill_name
                        AND l.month = CAST(f.month AS DATE) - INTERVAL 1 YEAR""").fetchone()
    assert ours < repeated
    assert rows == 12 * skills
    past = t.replace(help_request=t.help_request.where("start_date < '2024-01-01'"))
    assert rows_of(forecast_skill_need(past, "2024-01-01")) == rows_of(forecast)


def test_forecast_follows_level_and_season(spark):
    """500 people are needed every January of two years, 100 in every other month."""
    months = [(12 * (y - 2022) + m, m, y) for y in (2022, 2023) for m in range(1, 13)]
    t = example_tables(
        spark, help_request=[(i, "x", 1, 1, 1, d(m, 5, y), None, None) for i, m, y in months]
        + [(99, "old", 1, 1, 1, d(1, 1, 2020), None, None)],
        request_skill=[(i, "Rescue", 10, 1) for i, m, _ in months for _ in range(50 if m == 1 else 10)]
        + [(99, "Weaving", None, 1)])
    got = {(r["skill_name"], r["month"].month): r["expected_need"]
           for r in forecast_skill_need(t, "2024-01-01").collect()}
    assert len(got) == 24
    assert got["Rescue", 1] > 1.4 * got["Rescue", 2] > 0
    assert got["Weaving", 1] == 0


def test_forecast_from_a_short_history_or_none(spark):
    t = example_tables(spark)
    short = forecast_skill_need(t, "2024-08-01")
    assert {(r["skill_name"], r["expected_need"]) for r in short.collect()} == {
        ("Rescue", 13 / 3), ("FirstAid", 1 / 3), ("Driving", 1 / 3)}
    assert forecast_skill_need(t, "2020-01-01").isEmpty()


def test_requests_fill_up_alike_however_the_stream_is_cut(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    want = sql_rows(duck(folder), filled_requests.FILLED_REQUESTS_SQL)
    assert want
    assert rows_of(jobs.filled_requests_stream(spark, folder)) == want
    table = pq.read_table(os.path.join(folder, "volunteer_application.parquet"))
    half = table.num_rows // 2
    source, run = tmp_path / "source", str(tmp_path / "run")
    source.mkdir()
    for name, part in (("later", table.slice(half)), ("earlier", table.slice(0, half))):
        pq.write_table(part, str(source / f"{name}.parquet"))
        filled_requests.start_first_applications(
            spark, str(source), f"{run}/checkpoint", f"{run}/sink").awaitTermination()
    requests = read_tables(spark, folder).help_request
    assert rows_of(filled_requests.current_filled_requests(spark, requests, f"{run}/sink")) == want


def test_equal_times_of_different_volunteers_count_separately(spark):
    t = example_tables(
        spark, help_request=[(1, "x", 1, 2, 1, None, None, d(5, 1)), (2, "y", 1, 4, 1, None, None, None)],
        volunteer_application=[(1, 1, "v1", ts(5, 3), True), (2, 1, "v2", ts(5, 3), True),
                               (3, 1, "v1", ts(5, 2), False), (4, 1, "v3", ts(5, 9), True),
                               (5, 2, "v1", ts(5, 3), True)])
    first = filled_requests.first_applications(t.volunteer_application)
    assert [tuple(r) for r in filled_requests.filled_requests(t.help_request, first).collect()] == [
        (1, ts(5, 3), -2)]
