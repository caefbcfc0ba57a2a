"""A resumable import reads its lines a bounded number of times, however many objects wait."""

from __future__ import annotations

import datetime

from hireflow.plans import incremental


def test_many_objects_are_finished_in_few_groups(spark, tmp_path):
    # Rows made up for the test: one hire per object.
    day = datetime.datetime(2024, 1, 1)
    files = spark.createDataFrame([(i, f"landing/{i:03}/hired_employees.csv", 30, day) for i in range(40)],
                                  "file_id long, path string, size_bytes long, modified_at timestamp_ntz")
    lines = spark.createDataFrame([(i, 1, f"{i % 30},Ann {i},2021-02-01T00:00:00Z,1,1") for i in range(40)],
                                  "file_id long, line_no long, line string")
    state = str(tmp_path / "state")
    assert incremental.run_incremental_import(spark, files, lines, state, objects_per_group=1, max_objects=1, newest_first=True) == 39
    assert incremental.run_incremental_import(spark, files, lines, state, objects_per_group=2) == 0
    finished = incremental.finished_objects(spark, state)
    assert finished.count() == 40
    assert finished.select("finished_at").distinct().count() <= 1 + 8
    assert sorted((r.id, r.name) for r in incremental.incremental_table(spark, state).collect()) == [(i, f"Ann {i}") for i in range(30)]
