"""Replays of quarantined readings; the miswritten ids are made up for the tests."""

import pytest

from cellpulse import schemas
from cellpulse.operators.curation import conform
from cellpulse.plans import common, curated_table, quarantine
from cellpulse.sources import sinks


def test_replay_moves_repaired_rows_once(spark, scratch_dir, monkeypatch):
    topo = spark.createDataFrame([("CELL000001", "ENB1", "North", "LTE", "B1")],
                                 "cell_id string, enb_id string, market string, carrier_technology string, carrier_band string")
    ids = [(" cell000001\t", 85.0), (" cell000001\t", 85.0), ("Cell000002", 10.0), ("cell 1", 10.0), (None, 10.0), ("cell000001", 101.0)]
    rows = (spark.createDataFrame(ids, "cell_id string, dl_prb_utilization_pct float")
            .selectExpr("*", "timestamp '2024-03-04 10:00:00' collection_timestamp", "99f availability_pct", "'FORMAT' dq_failure_reason"))
    before = conform(rows, schemas.QUARANTINE)
    sinks.replace(before, f"{scratch_dir}/quarantine/0")

    def breaks_off(*_):
        raise RuntimeError("made up for the test: lost before the quarantine is written")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(curated_table, "rebuild_kpis", breaks_off)
        quarantine.replay(spark, topo, scratch_dir)
    for _ in range(2):
        quarantine.replay(spark, topo, scratch_dir)
        table = curated_table.read_curated(spark, scratch_dir)
        assert sorted((r.cell_id, r.enb_id, r.market, r.is_saturated, r.is_outage, r.dq_passed) for r in table.collect()) == [
            ("CELL000001", "ENB1", "North", True, True, True)] * 2 + [("CELL000002", None, None, False, True, True)]
        left = quarantine.read_quarantine(spark, scratch_dir)
        wanted = before.where("cell_id is null or cell_id in ('cell 1', 'cell000001')")
        assert left.columns == before.columns and sorted(map(str, left.collect())) == sorted(map(str, wanted.collect()))
        assert quarantine.newest_version(spark, scratch_dir) == 1


def test_every_rejected_row_is_reported(spark, small_dir):
    found = quarantine.replay_quarantine(spark, small_dir)
    rejected = common.curation_rows(spark, small_dir).where("dq_failure_reason is not null")
    assert found.count() == rejected.count() > 0
    assert found.where("moved <> (cell_id is not null) or moved and is_outage is null").isEmpty()
    assert found.where("moved and cell_id <> upper(trim(translate(quarantined_cell_id, '\t', ' ')))").isEmpty()
