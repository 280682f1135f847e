import json
import os

import pytest
from pyspark.sql import functions as F

from casefunnel import schemas
from casefunnel.plans import loaders, patches, payments, sync
from casefunnel.sources import crm
from casefunnel.sources.snapshots import committed_versions, read_snapshot, write_snapshot
from casefunnel.sources.tables import read_crm_export, read_table
from tests.oracle import spark_rows


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_matter_sync_twice_changes_nothing_and_keeps_owned_columns(spark, sf0001, scratch_dir):
    landed = loaders.matters(spark, sf0001)
    root, q = os.path.join(scratch_dir, "matters"), os.path.join(scratch_dir, "quarantine")
    first = sync.run_matter_sync(spark, landed, root, q)
    assert first["version"] == 0 and first["loaded"] > 0
    assert read_snapshot(spark, q).count() == first["rejected"]
    v0 = read_snapshot(spark, root)
    # Trust deposits own one column; a later sync must keep it.
    pays = loaders.payments(spark, sf0001)
    out = patches.run_trust_deposits(spark, pays, root)
    patched = read_snapshot(spark, root)
    cols = [c for c in patched.columns if c != "iolta_deposits_total"]
    _same(patched.select(*cols), v0.select(*cols))
    assert out["updated"] == patched.where("iolta_deposits_total is not null").count()
    sync.run_matter_sync(spark, landed, root, q)
    _same(read_snapshot(spark, root), patched)
    assert committed_versions(spark, root) == [0, 1, 2]


def test_empty_intake_batch_is_a_no_op(spark, sf0001, scratch_dir):
    landed = loaders.intakes(spark, sf0001)
    root = os.path.join(scratch_dir, "intakes")
    assert sync.run_intake_sync(spark, landed, root)["version"] == 0
    assert sync.run_intake_sync(spark, landed.limit(0), root) == {"version": None, "loaded": 0}
    assert committed_versions(spark, root) == [0]
    sync.run_intake_sync(spark, landed, root)
    _same(read_snapshot(spark, root), read_snapshot(spark, root, 0))


def test_address_repair_and_id_backfill_touch_only_their_columns(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "submissions")
    base = loaders.table(spark, sf001, "submissions")
    write_snapshot(base, root)
    intakes = loaders.intakes(spark, sf001)
    r1 = patches.run_repair_addresses(spark, intakes, root)
    after = read_snapshot(spark, root)
    assert r1["repaired"] > 0
    keep = [c for c in base.columns if c not in patches.ADDRESS_COLUMNS]
    _same(after.select(*keep), base.select(*keep))
    changed = after.exceptAll(base.select(*after.columns)).count()
    assert changed == r1["repaired"]
    patches.run_repair_addresses(spark, intakes, root)
    _same(read_snapshot(spark, root), after)
    b = patches.run_backfill_crm_ids(spark, loaders.qualifications(spark, sf001), root)
    assert b["updated"] > 0
    final = read_snapshot(spark, root)
    keep = [c for c in base.columns if c not in ("crm_intake_id", "crm_account_id")]
    _same(final.select(*keep), after.select(*keep))


def test_landing_writes_table_and_quarantine_as_one_version(spark, sf0001, scratch_dir):
    raw = loaders.table(spark, sf0001, "crm_intakes")
    t, q = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    out = payments.run_landing(raw, "crm_intakes", t, q)
    typed = read_snapshot(spark, t, out["version"])
    rejected = read_snapshot(spark, q, out["version"])
    assert typed.count() + rejected.count() == raw.select("id", "extracted_at").distinct().count()
    assert rejected.where(F.col("reason") == "missing created_date").count() == rejected.count()


def test_payments_landed_as_json_lines_equal_the_parquet_export(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "crm_payments")
    lines = os.path.join(scratch_dir, "payments")
    raw.write.json(lines)
    landed = read_crm_export(spark, lines, schemas.CRM_PAYMENTS_RAW)
    _same(crm.type_payments(landed).drop("other_fields"), crm.type_payments(raw))


@pytest.mark.parametrize("kind", ["crm_payments", "crm_intakes", "crm_matters"])
def test_broken_lines_and_new_fields_can_be_found_after_landing(spark, scratch_dir, kind):
    """Made-up lines: a good one with two fields that the CRM has added, its copy, and three bad ones."""
    good = {"id": "r1", "created_date": "2025-01-02T03:04:05.000+0000", "extracted_at": "2025-02-01T00:00:00.000Z"}
    new = good | {"region": "South", "score": {"value": 7}}
    wrong_type = good | {"id": "r2", "extracted_at": [1]}
    bad = ['{"id": "r3", "extra', "no json", json.dumps(wrong_type)]
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as file:
        file.write("\n".join([json.dumps(new), "", *bad, json.dumps(new), json.dumps(good | {"id": "r4"})]))
    table, rejected = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "rejected")
    payments.run_landing(read_crm_export(spark, folder, schemas.RAW_SCHEMAS[kind]), kind, table, rejected)
    landed = read_snapshot(spark, table)
    score = F.variant_get("other_fields", "$.score.value", "int")
    assert sorted(map(tuple, landed.select("id", score).collect())) == [("r1", 7), ("r4", None)]
    set_aside = read_snapshot(spark, rejected).collect()
    assert sorted(row.line for row in set_aside) == sorted(bad)
    assert {row.reason for row in set_aside} == {"unreadable line"}
