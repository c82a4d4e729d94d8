"""The streamed monthly history against a recomputation of every prefix."""

from __future__ import annotations

import pytest

from paysift.streaming import salary, salary_history

from tests.helpers import records

MONTH = 31 * 86400


def followed(spark, waves, scratch):
    for wave in waves:
        wave.write.mode("append").parquet(f"{scratch}/landing")
        query = salary_history.start_salary_history(
            spark, salary.salary_record_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint",
            trigger={"availableNow": True}, state_partitions=2)
        query.awaitTermination()
        assert query.exception() is None
    return [tuple(r) for r in salary_history.current_history(spark, f"{scratch}/out").orderBy("month").collect()]


@pytest.mark.parametrize("late", [False, True])
def test_the_maximum_falls_and_restarts_and_late_records_change_nothing(spark, scratch, late):
    rows = [(1, 1, 50, 0), (1, 2, 60, MONTH), (2, 1, 40, 3 * MONTH), (1, 1, 90, 3 * MONTH), (2, 1, 70, 5 * MONTH), (2, 1, 45, 5 * MONTH),
            (3, 5, -10, -1), (2, 9, 1, 10**12)]
    waves = [rows[:3], rows[3:]] if not late else [rows[4:], rows[:4]]
    got = followed(spark, [records(spark, wave) for wave in waves], scratch)
    # Nobody is kept after February; employee 2 leaves with the last record, whose time is no date.
    assert got == [(197001, 50), (197004, 40), (197006, 70), (999999, 0)]
