"""Reports on past loads from made-up progress rows: repeats, gaps, runs that broke off."""

import datetime as dt

from shoplens.operators.monitoring import load_runs

SCHEMA = "run_id long, event string, reported_at timestamp, batch_id long, num_input_rows long, batch_duration_ms long, source_total long, ledger_total long"


def test_runs_with_repeated_missing_and_lost_reports(spark):
    def at(minutes):
        return dt.datetime(2026, 3, 1, 10) + dt.timedelta(minutes=minutes)

    rows = [
        (1, "started", at(0), None, None, None, None, None), (1, "progress", at(1), 0, 100, 10_000, 500, 100),
        (1, "progress", at(2), 1, 300, 10_000, 500, 400), (1, "progress", at(2), 1, 300, 10_000, 500, 400),
        (1, "progress", at(4), 3, 0, 5_000, 500, None), (1, "terminated", at(60), None, None, None, None, None),
        (2, "started", at(3), None, None, None, None, None), (2, "progress", at(5), 0, 50, 1_000, 50, 50),
        (3, "started", at(61), None, None, None, None, None)]
    found = {r["run_id"]: r for r in load_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    assert (one["batches"], one["missing"], one["rows"], one["rows_per_second"], one["median_rate"], one["lag"]) == (3, 1, 400, 20.0, 30.0, 100)
    assert [found[k]["finished"] for k in (1, 2, 3)] == [True, False, False]
    assert [found[k]["running"] for k in (1, 2, 3)] == [1, 2, 1]
    assert found[3]["batches"] is None
    assert load_runs(spark.createDataFrame([], SCHEMA)).count() == 0
