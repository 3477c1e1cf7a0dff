"""The merge plan and its resumable delivery."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from handmade import hand_entries
from tracklab.plans import merge
from tracklab.schemas import WRITE_PROGRESS


def _progress(spark, rows):
    return spark.createDataFrame(rows, WRITE_PROGRESS)


def test_plan_properties(spark):
    e = hand_entries(spark)
    plan = merge.merge_library(e, limit=4, batch_size=2, base_name="M").collect()
    assert sorted(r["position"] for r in plan) == list(range(1, 7))
    assert len({r["id"] for r in plan}) == 6
    sizes = {}
    for r in plan:
        sizes[r["part"]] = sizes.get(r["part"], 0) + 1
        assert r["batch"] == r["part_position"] // 2
    assert max(sizes.values()) <= 4
    batches = merge.assign_batches(e, limit=4, batch_size=2).orderBy("part", "batch").collect()
    assert [list(r["ids"]) for r in batches] == [["t1", "t6"], ["t3", "t2"], ["t5", "t4"]]


def test_pending_writes(spark):
    e = hand_entries(spark)
    prog = _progress(
        spark,
        [
            ("M", 1, 1, dt.datetime(2021, 1, 1), False, None),
            ("M", 1, 3, dt.datetime(2021, 1, 2), None, "HTTP 429"),
            ("M", 2, 9, dt.datetime(2021, 1, 1), True, None),
            ("M", 7, 9, dt.datetime(2021, 1, 1), True, None),
            ("M ", 1, 4, dt.datetime(2021, 1, 3), True, None),
        ],
    )
    got = {r["part"]: (r["planned"], r["delivered"], r["remaining"]) for r in merge.pending_writes(e, prog, "M", limit=4).collect()}
    assert got == {1: (4, 3, 1), 2: (2, 2, 0)}


def test_resume_sends_only_the_rest(spark, tmp_out):
    e = hand_entries(spark)
    prog = _progress(spark, [("M", 1, 2, dt.datetime(2021, 1, 1), False, None)])
    pending = merge.resumable_export(e, prog, "M", limit=4, batch_size=2)
    assert sorted((r["part"], r["part_position"]) for r in pending.collect()) == [(1, 2), (1, 3), (2, 0), (2, 1)]
    merge.deliver(pending, f"{tmp_out}/target", f"{tmp_out}/progress", updated_at=dt.datetime(2021, 2, 1))
    # Sending the same batches again counts them once.
    merge.deliver(pending, f"{tmp_out}/target", f"{tmp_out}/progress", updated_at=dt.datetime(2021, 2, 2))
    target = merge.delivered_rows(spark, f"{tmp_out}/target", f"{tmp_out}/progress")
    assert sorted((r["part"], r["part_position"]) for r in target.collect()) == [(1, 2), (1, 3), (2, 0), (2, 1)]
    log = prog.unionByName(spark.read.parquet(f"{tmp_out}/progress").select(*WRITE_PROGRESS.fieldNames()))
    assert merge.resumable_export(e, log, "M", limit=4, batch_size=2).count() == 0
    done = {r["part"]: r["remaining"] for r in merge.pending_writes(e, log, "M", limit=4).collect()}
    assert done == {1: 0, 2: 0}


def test_run_stopped_midway_resends_nothing_logged(spark, tmp_out, monkeypatch):
    e = hand_entries(spark)
    nothing = _progress(spark, [])
    pending = merge.resumable_export(e, nothing, "M", limit=4, batch_size=1)
    steps = []

    def stop_at_third(*columns):
        steps.append(columns)
        if len(steps) == 3:
            raise KeyboardInterrupt
        return read(*columns)

    read = spark.read.schema
    reader = type(spark.read)
    monkeypatch.setattr(reader, "schema", lambda self, schema: stop_at_third(schema))
    with pytest.raises(KeyboardInterrupt):
        merge.deliver(pending, f"{tmp_out}/target", f"{tmp_out}/progress")
    monkeypatch.undo()
    log = spark.read.parquet(f"{tmp_out}/progress")
    assert sorted((r["part"], r["tracks_added"], r["complete"]) for r in log.collect()) == [(1, 1, False), (1, 2, False), (2, 1, False), (2, 2, True)]
    rest = merge.resumable_export(e, log.select(*WRITE_PROGRESS.fieldNames()), "M", limit=4, batch_size=1)
    assert sorted((r["part"], r["part_position"]) for r in rest.collect()) == [(1, 2), (1, 3)]
    merge.deliver(rest, f"{tmp_out}/target", f"{tmp_out}/progress")
    assert merge.delivered_rows(spark, f"{tmp_out}/target", f"{tmp_out}/progress").count() == 6


def test_stopped_run_is_ignored(spark, tmp_out):
    e = hand_entries(spark)
    prog = _progress(spark, [("M", 1, 0, dt.datetime(2021, 1, 1), False, None)])
    pending = merge.resumable_export(e, prog, "M", limit=4, batch_size=2)
    # A run that wrote its data but stopped before logging progress.
    pending.select("target_name", "part", "batch", "part_position", "id").write.partitionBy("part", "batch").parquet(
        f"{tmp_out}/target/run=stopped"
    )
    merge.deliver(pending, f"{tmp_out}/target", f"{tmp_out}/progress", updated_at=dt.datetime(2021, 2, 1))
    assert merge.delivered_rows(spark, f"{tmp_out}/target", f"{tmp_out}/progress").count() == 6


def test_write_parts_one_folder_per_part(spark, tmp_out):
    e = hand_entries(spark)
    plan = merge.merge_library(e, limit=4, base_name="M")
    merge.write_parts(plan, f"{tmp_out}/parts")
    back = merge.read_parts(spark, f"{tmp_out}/parts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, plan.collect()))
    assert spark.read.parquet(f"{tmp_out}/parts/part=2").count() == 2


def test_dedup_sample_is_the_plan_prefix(spark, sf001):
    from tracklab.sources.catalog import read_table

    e = read_table(spark, sf001, "playlist_entries")
    sample = [tuple(r) for r in merge.dedup_sample(e, 20).orderBy("position").collect()]
    plan = merge.merge_library(e, base_name="M").filter(F.col("position") <= 20).orderBy("position")
    assert sample == [tuple(r) for r in plan.select("position", "id", "name", "artist").collect()]


def test_parts_of_a_step_are_written_by_several_tasks(spark, tmp_out):
    pending = spark.range(40).selectExpr("'M' AS target_name", "cast(id AS int) + 1 AS part", "0 AS part_position", "0 AS batch", "cast(id AS string) AS id")
    merge.deliver(pending, f"{tmp_out}/target", f"{tmp_out}/progress")
    delivered = merge.delivered_rows(spark, f"{tmp_out}/target", f"{tmp_out}/progress")
    assert sorted(r["part"] for r in delivered.collect()) == list(range(1, 41))
    # File names begin with "part-" and the number of the task that wrote them.
    files = spark.read.parquet(f"{tmp_out}/target").select(F.col("_metadata.file_name").substr(1, 10).alias("task"))
    assert files.distinct().count() > 1
