"""Streams equal their batch forms, also across a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest

from helpmatch.operators import changes, trends
from helpmatch.plans import jobs
from helpmatch.session import RECOMMENDED_CONF
from helpmatch.sources.tables import read_tables
from helpmatch.streaming import bursts, common, filled_requests, monthly, need_changes
from helpmatch.streaming.common import stored_batches, write_batch_version

from tests.conftest import duck, rows_of, sql_rows


def _split_into_files(source, folder, parts):
    """Write the rows of ``source`` as ``parts`` files, out of their stored order."""
    table = pq.read_table(source)
    n = table.num_rows
    step = (n + parts - 1) // parts
    order = list(range(parts))[::-1]
    for i, p in enumerate(order):
        pq.write_table(table.slice(p * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_monthly_stream_resumes_without_double_counting(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.001")
    src = tmp_path / "apps"
    src.mkdir()
    _split_into_files(os.path.join(sf, "volunteer_application.parquet"), str(src), 4)
    ckpt, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    first = monthly.start_monthly_applications(spark, str(src), ckpt, sink, max_files_per_trigger=1)
    first.awaitTermination()
    # Stop; then a late file arrives (rows already counted, delivered again as new
    # applications) and the query restarts from its checkpoint.
    late = pq.read_table(os.path.join(sf, "volunteer_application.parquet")).slice(0, 400)
    pq.write_table(late, str(src / "late-000.parquet"))
    second = monthly.start_monthly_applications(spark, str(src), ckpt, sink)
    second.awaitTermination()
    got = dict(rows_of(monthly.current_monthly_applications(spark, sink)))
    want = dict(rows_of(trends.applications_per_month(read_tables(spark, sf))))
    late_rows = late.to_pandas()
    late_valid = late_rows[late_rows["is_valid"].eq(True)]
    for stamp in late_valid["modified"]:
        month = None if stamp is None or str(stamp) == "NaT" else stamp.month
        want[month] = want.get(month, 0) + 1
    assert got == want


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@pytest.fixture(params=["default", "rocksdb"])
def state_store(spark, request):
    """Run a stream on Spark's default state store and on the recommended RocksDB one."""
    keys = (STATE_STORE, CHANGELOG)
    old = {k: spark.conf.get(k, None) for k in keys}
    if request.param == "rocksdb":
        for k in keys:
            spark.conf.set(k, RECOMMENDED_CONF[k])
    yield request.param
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_head_count_stream_equals_batch(spark, data_dir, tmp_path, state_store):
    sf = os.path.join(data_dir, "odd")
    if not os.path.isdir(sf):
        sf = os.path.join(data_dir, "sf0.01")
    t = read_tables(spark, sf)
    src = tmp_path / "feed"
    src.mkdir()
    _split_into_files(os.path.join(sf, "need_change.parquet"), str(src), 3)
    # The same events delivered again in a later file.
    pq.write_table(pq.read_table(os.path.join(sf, "need_change.parquet")).slice(0, 50),
                   str(src / "redelivered.parquet"))
    ckpt, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    for _ in range(2):  # a second start finds nothing new and changes nothing
        need_changes.start_head_counts(spark, str(src), t.help_request, t.request_skill, ckpt, sink,
                                       max_files_per_trigger=1).awaitTermination()
    got = rows_of(need_changes.current_head_counts(spark, t.help_request, sink))
    want = rows_of(changes.requests_after_changes(t).select("id", "number_of_volunteers"))
    assert got == want


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write_batch_version(spark.createDataFrame([(1, 10)], "month int, n bigint"), sink, 0)
    write_batch_version(spark.createDataFrame([(1, 12)], "month int, n bigint"), sink, 1)
    # Batch 1 replayed after a failure: the new attempt sits beside the old one.
    write_batch_version(spark.createDataFrame([(1, 12)], "month int, n bigint"), sink, 1)
    assert len(os.listdir(os.path.join(sink, "g0", "batch_id=1"))) == 2
    got = rows_of(stored_batches(spark, sink).select("batch_id", "month", "n"))
    assert got == [(0, 1, 10), (1, 1, 12)]


def test_jobs_resume_on_their_run_folder(spark, data_dir, tmp_path):
    sf, run = os.path.join(data_dir, "sf0.001"), str(tmp_path / "run")
    for _ in range(2):
        got = rows_of(jobs.applications_per_month_stream(spark, sf, run))
        assert got == rows_of(trends.applications_per_month(read_tables(spark, sf)))
    assert stored_batches(spark, f"{run}/sink").select("batch_id").distinct().count() == 1


def test_half_written_attempts_are_not_read(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write_batch_version(spark.range(3), sink, 0)
    spark.range(1).write.parquet(f"{sink}/g0/batch_id=0/attempt=b")  # a later one that never finished
    assert stored_batches(spark, sink).count() == 3


def test_bursts_do_not_depend_on_how_the_stream_is_cut(spark, data_dir, tmp_path, monkeypatch):
    # Generations of two batches, so that stored slots are merged several times on the way.
    monkeypatch.setattr(common, "BATCHES_PER_GENERATION", 2)
    sf = os.path.join(data_dir, "sf0.01")
    src = tmp_path / "apps"
    src.mkdir()
    table = pq.read_table(os.path.join(sf, "volunteer_application.parquet"))
    order = table.to_pandas().sample(frac=1, random_state=1).index.to_numpy()  # neighbours in time come apart
    for i in range(5):
        pq.write_table(table.take(order[i::5]), str(src / f"part-{i}.parquet"))
    ckpt, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    first = bursts.start_slots(spark, str(src), ckpt, sink, available_now=False, max_files_per_trigger=1)
    first.processAllAvailable()
    first.stop()
    bursts.start_slots(spark, str(src), ckpt, sink).awaitTermination()  # a restart counts nothing twice
    got = rows_of(bursts.current_bursts(spark, sink))
    assert got == sql_rows(duck(sf), bursts.APPLICATION_BURSTS_SQL) and got
    assert sorted(os.listdir(sink)) == ["g0", "g1", "g2"]
    assert {r[0] for r in stored_batches(spark, sink).select("batch_id").distinct().collect()} == {-1, 4}


def test_applications_exactly_a_gap_apart_are_two_bursts(spark):
    rows = [(1, f"2024-03-31 {t}") for t in (
        "00:59:59.999999", "02:59:59.999999", "04:59:59.999998", "04:59:59.999998")] + [(2, None)]
    apps = spark.createDataFrame(rows, "request_id bigint, modified string").selectExpr(
        "request_id", "cast(modified as timestamp_ntz) modified")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")  # where 3 a.m. does not exist that day
    try:
        found = bursts.bursts(bursts.slots(apps), min_applications=1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r["burst_start"].hour, r["applications"]) for r in found) == [(0, 1), (2, 3)]


def test_generations_keep_heads_and_first_applications(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "BATCHES_PER_GENERATION", 2)
    sink = str(tmp_path / "heads")
    for batch, count in enumerate([5, None, 7, 8, None]):
        write_batch_version(spark.createDataFrame([(1, count), (10 + batch, batch)], "id long, number_of_volunteers long"),
                            sink, batch, need_changes.latest_head_counts)
    requests = spark.createDataFrame([(i, 99) for i in (1, 10, 12, 14, 20)], "id long, number_of_volunteers long")
    assert rows_of(need_changes.current_head_counts(spark, requests, sink)) == [
        (1, None), (10, 0), (12, 2), (14, 4), (20, 99)]
    sink = str(tmp_path / "first")
    for batch, day in enumerate([3, 2, 4, 1, 5]):
        write_batch_version(spark.createDataFrame([(1, "v", day)], "request_id long, volunteer_id string, modified int"),
                            sink, batch, filled_requests.earliest)
    assert rows_of(filled_requests.earliest(stored_batches(spark, sink))) == [(1, "v", 1)]
