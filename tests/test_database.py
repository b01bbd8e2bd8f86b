"""Micro-batches in database tables (an in-process database, no server): keys, deletes, replays, crashes and restarts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventide.plans import app_events, traffic
from eventide.streaming import database, jobs
from eventide.streaming.database import Database, DatabaseTable
from tests.sql_check import  normalized, same_rows
from tests.streaming_replay import split_into_files


@pytest.fixture
def target(tmp_path):
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true", "counts", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, connections=2, group=2)


def rows_of(table, spark):
    return sorted((tuple(r) for r in table.read(spark).collect()), key=str)


def test_rows_are_inserted_updated_and_deleted_by_key(spark, target):
    table = DatabaseTable(target, ["url", "part"], deleted="gone")
    schema = "url string, part int, score long, gone boolean"
    # Keys that differ in case, trailing spaces, length or nulls alone.
    keys = [("a", 1), ("A", 1), ("a ", 1), ("a", None), (None, 1), ("", 1), ("\u00e9", 1), ("e\u0301", 1), ("x" * 40_000, 1), ("x" * 40_001, 1)]
    table.write_batch(spark.createDataFrame([(*k, n, False) for n, k in enumerate(keys)], schema).repartition(4), 0)
    assert rows_of(table, spark) == sorted(((*k, n) for n, k in enumerate(keys)), key=str)
    change = spark.createDataFrame([("a", 1, 50, False), ("A", 1, 0, True), ("new", 2, 7, None), ("absent", 2, 7, True)], schema)
    for _ in range(2):  # the second time changes nothing
        table.write_batch(change, 1)
        assert rows_of(table, spark) == sorted([("a", 1, 50), ("new", 2, 7), *((*k, n) for n, k in enumerate(keys) if n > 1)], key=str)
    table.write_batch(change.withColumn("score", change.score + 1), 1)
    assert ("a", 1, 50) in rows_of(table, spark)


def test_jobs_create_their_tables_at_the_same_time(spark, target):
    schema = spark.createDataFrame([("a", 1)], "word string, n long").schema
    for round_ in range(5):
        database = target._replace(url=target.url.replace(";create", f"-{round_};create"))
        DatabaseTable(database)._drop(spark, "none")  # the database itself is there
        with ThreadPoolExecutor(8) as threads:
            jobs_ = [threads.submit(DatabaseTable(database._replace(table=f"t{k % 4}")).create, spark, schema) for k in range(8)]
        assert [job.result() for job in jobs_] == [None] * 8
        assert DatabaseTable(database._replace(table="t3")).read(spark).isEmpty()


@pytest.mark.parametrize("step", ["_stage", "_apply", "_drop", "commit"])
def test_a_crash_between_two_steps_loses_and_repeats_nothing(spark, target, monkeypatch, step):
    table, batch = DatabaseTable(target), spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "word string, n long").repartition(3)
    table.write_batch(batch, 0)

    def crash_after(method):
        def run(*args):
            method(*args)
            raise RuntimeError("crash")
        return run
    with monkeypatch.context() as broken:
        if step == "commit":  # the transaction ends before its last statement
            statement = DatabaseTable._run
            broken.setattr(DatabaseTable, "_run", staticmethod(
                lambda connection, sql, *values: 1 / 0 if sql.startswith('INSERT INTO "counts"') else statement(connection, sql, *values)))
        else:
            broken.setattr(DatabaseTable, step, crash_after(getattr(DatabaseTable, step)))
        with pytest.raises((RuntimeError, ZeroDivisionError)):
            table.write_batch(batch, 1)
    table.write_batch(batch, 1)
    assert rows_of(table, spark) == [("a", 1)] * 4 + [("b", 2)] * 2


def test_a_task_that_ran_twice_counts_once(spark, target, monkeypatch):
    table, batch = DatabaseTable(target), spark.createDataFrame([("a",), ("a",), ("b",)], "word string").repartition(2)
    stage = DatabaseTable._stage

    def twice(self, df, query, batch_id, name):
        stage(self, df, query, batch_id, name)
        with monkeypatch.context() as again:  # the same rows once more, into the same stage
            again.setattr(DatabaseTable, "_drop", lambda *_: None)
            again.setattr(DatabaseTable, "_run", staticmethod(lambda *_: 0))
            stage(self, df, query, batch_id, name)
    monkeypatch.setattr(DatabaseTable, "_stage", twice)
    table.write_batch(batch, 0)
    assert rows_of(table, spark) == [("a",), ("a",), ("b",)]


def test_message_load_goes_on_after_a_restart(spark, data_root, tmp_path, target):
    data = f"{data_root}/odd"
    source = {"access_messages": split_into_files(spark, f"{data}/access_messages.parquet", str(tmp_path / "src"), "kafka_time", 4)}
    query = jobs.exactly_once_message_load(spark, source, target, str(tmp_path / "ckpt"), {"processingTime": "0 seconds"}, max_files=1)
    query.processAllAvailable()
    query.stop()
    jobs.exactly_once_message_load(spark, source, target, str(tmp_path / "ckpt"), max_files=1).awaitTermination()
    got, want = DatabaseTable(target, ["message_id"]).read(spark), app_events.exactly_once_message_load(spark, data)
    stable = [c for c in want.columns if c != "load_time"]
    assert same_rows(normalized(got.select("message_id").collect()), normalized(want.select("message_id").collect())) and set(stable) <= set(got.columns)


def test_alerts_are_appended(spark, data_root, tmp_path, target):
    data = f"{data_root}/odd"
    source = {"sightings": split_into_files(spark, f"{data}/sightings.parquet", str(tmp_path / "src"), "ingest_time", 3), "speed_limits": f"{data}/speed_limits.parquet"}
    jobs.overspeed_alerts(spark, source, target, str(tmp_path / "ckpt"), max_files=1).awaitTermination()
    want = traffic.overspeed_alerts(spark, data)
    assert same_rows(normalized(DatabaseTable(target).read(spark).select(*want.columns).collect()), normalized(want.collect()))


def test_database_is_chosen_by_its_address(monkeypatch):
    from eventide.streaming import cli
    seen = []

    class Query:
        def awaitTermination(self):
            pass
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: None)
    monkeypatch.setitem(cli.JOBS, "overspeed_alerts", lambda spark, sources, sink, *_, **__: seen.append(sink) or Query())
    base = ["overspeed_alerts", "--source", "sightings=/s", "--checkpoint", "/c", "--sink"]
    cli.main([*base, "jdbc:x:y", "--property", "user=me"])
    cli.main([*base, "/out"])
    assert seen == [database.Database("jdbc:x:y", "overspeed_alerts", {"user": "me"}), "/out"]
