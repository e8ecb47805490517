"""The report kept from new batches equals a full one, whether days are run one by one or caught up."""

from __future__ import annotations

from sluice.plans import running_report as rr
from sluice.session import new_run_dir
from sluice.sources import tables


def test_daily_runs_equal_catching_up_and_read_new_batches_only(spark, tiny):
    readings, batches = tables.readings(spark, tiny), tables.batches(spark, tiny)
    time = rr.report_time("landed_at").alias("report_time")
    times = [row.report_time.astimezone() for row in batches.select(time).distinct().orderBy("report_time").limit(3).collect()]
    received = batches.where(time <= times[-1]).checkpoint()
    daily, at_once = (f"{new_run_dir(spark, 'test-report')}/report" for _ in range(2))
    read = [rr.update_report(readings, batches, daily, moment) for moment in times]
    assert all(read) and sum(read) == received.count()
    assert rr.update_report(readings, batches, daily, times[-1]) == read[-1]  # a rerun reads its own day again
    assert rr.update_report(readings.limit(0), received, daily, "2030-01-01T08:00:00") == 0
    assert rr.update_report(readings, batches, at_once, times[-1]) == received.count()
    reports = [sorted(map(repr, rr.read_reports(spark, root).collect())) for root in (daily, at_once)]
    assert reports[0] == reports[1] and len(reports[0]) == len(times)
