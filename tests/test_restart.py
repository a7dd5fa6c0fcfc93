"""Resuming the loader: batched and per-file application agree; a rerun
after the 'done' events changes nothing."""

from pyspark.sql import functions as F

from strata.operators.headers import header_checks
from strata.plans import restart
from strata.sources import tables

from .conftest import data_dir
from .oracle import _norm

D = data_dir("sf0.01")


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def _seeded_log(spark, name):
    root = tables.work_dir(spark, name)
    log_path = f"{root}/load_log"
    tables.append_table(tables.input_table(spark, D, "load_log").select(*restart.LOG_COLUMNS), log_path)
    return root, log_path


def test_batched_and_per_file_agree_and_rerun_is_a_no_op(spark):
    feed, files = tables.input_table(spark, D, "txn_feed"), tables.input_table(spark, D, "feed_files")
    bronze = f"{D}/bronze_txn.parquet"
    root_a, log_a = _seeded_log(spark, "restart-batched")
    root_b, log_b = _seeded_log(spark, "restart-each")
    a = restart.apply_pending(spark, feed, files, bronze, log_a, f"{root_a}/bronze")
    b = restart.apply_pending(spark, feed, files, bronze, log_b, f"{root_b}/bronze", one_file_at_a_time=True)
    assert _rows(a) == _rows(b)

    pending = restart.pending_files(files, tables.input_table(spark, D, "load_log")).count()
    events = tables.read_table(spark, log_b).groupBy("event").count().collect()
    counts = {r["event"]: r["count"] for r in events}
    assert counts.get("done", 0) >= pending - counts.get("failed", 0)

    # Only files with a rejected header stay pending; a rerun skips them
    # and leaves Bronze as it is.
    still = header_checks(restart.pending_files(files, tables.read_table(spark, log_b)))
    assert still.where(F.col("status") == "accepted").count() == 0
    again = restart.apply_pending(spark, feed, files, f"{root_b}/bronze", log_b, f"{root_b}/bronze_again", one_file_at_a_time=True)
    assert _rows(again) == _rows(b)


def test_stop_before_the_done_events_applies_nothing_twice(spark, monkeypatch):
    feed, files = tables.input_table(spark, D, "txn_feed"), tables.input_table(spark, D, "feed_files")
    root, log = _seeded_log(spark, "restart-stopped")
    tables.input_table(spark, D, "bronze_txn").write.parquet(f"{root}/bronze")
    append = tables.append_table

    def stop_at_done(df, path):
        if df.where("event = 'done'").isEmpty():
            append(df, path)
        else:
            raise KeyboardInterrupt

    monkeypatch.setattr(tables, "append_table", stop_at_done)
    try:
        restart.apply_pending(spark, feed, files, f"{root}/bronze", log)
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    stopped = _rows(tables.read_table(spark, f"{root}/bronze"))
    assert len(stopped) > tables.input_table(spark, D, "bronze_txn").count()
    assert _rows(restart.apply_pending(spark, feed, files, f"{root}/bronze", log)) == stopped
