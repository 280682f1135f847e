import datetime as dt
import os

import pyarrow.parquet as pq

from casefunnel.plans import loaders, patches, sync
from casefunnel.schemas import CRM_MATTERS_RAW, CRM_PAYMENTS_RAW, INTAKE_COLUMNS, MATTER_SYNC_COLUMNS
from casefunnel.sources.crm import land_payments
from casefunnel.streaming.deposits import TrustDepositStream
from casefunnel.streaming.landing import PaymentLanding
from casefunnel.streaming.sync import IntakeStreamSync, MatterStreamSync
from tests.oracle import spark_rows


def split_arrivals(src: str, out_dir: str, parts: int, order: str) -> list[str]:
    """Write a table as ``parts`` files whose arrival order differs from
    extract order: newest extracts first, or rows dealt round-robin so that
    landed copies arrive far apart."""
    table = pq.read_table(src)
    n = table.num_rows
    if order == "newest_first":
        idx = sorted(range(n), key=lambda i: table["extracted_at"][i].as_py(), reverse=True)
        chunks = [idx[k * n // parts:(k + 1) * n // parts] for k in range(parts)]
    else:
        chunks = [list(range(k, n, parts)) for k in range(parts)]
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for k, rows in enumerate(chunks):
        p = os.path.join(out_dir, f"part-{k:03d}.parquet")
        pq.write_table(table.take(rows), p)
        paths.append(p)
    return paths


def stage(paths, live_dir, upto):
    os.makedirs(live_dir, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(live_dir, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_matter_stream_out_of_order_with_restart(spark, sf0001, scratch_dir):
    paths = split_arrivals(f"{sf0001}/crm_matters.parquet", f"{scratch_dir}/all", 4, "newest_first")
    live = f"{scratch_dir}/live"
    job = MatterStreamSync(f"{scratch_dir}/matters")
    stage(paths, live, 2)
    job.run(spark, live, max_files=1)
    stage(paths, live, 4)
    MatterStreamSync(f"{scratch_dir}/matters").run(spark, live, max_files=1)
    want = sync.sync_matters(loaders.matters(spark, sf0001)).select(*MATTER_SYNC_COLUMNS)
    _same(job.table(spark), want)
    rejected = job.quarantine(spark)
    assert rejected.count() == rejected.select("id", "extracted_at").distinct().count()


def test_intake_stream_out_of_order(spark, sf0001, scratch_dir):
    paths = split_arrivals(f"{sf0001}/crm_intakes.parquet", f"{scratch_dir}/all", 5, "newest_first")
    live = f"{scratch_dir}/live"
    stage(paths, live, 5)
    job = IntakeStreamSync(f"{scratch_dir}/intakes")
    job.run(spark, live, max_files=1)
    want = sync.sync_intakes(loaders.intakes(spark, sf0001)).select(*INTAKE_COLUMNS)
    _same(job.table(spark), want)


def test_payment_landing_copies_far_apart_and_replayed_batch(spark, sf0001, scratch_dir):
    paths = split_arrivals(f"{sf0001}/crm_payments.parquet", f"{scratch_dir}/all", 4, "round_robin")
    live = f"{scratch_dir}/live"
    stage(paths, live, 4)
    job = PaymentLanding(f"{scratch_dir}/payments")
    job.run(spark, live, max_files=1)
    raw = spark.read.parquet(f"{sf0001}/crm_payments.parquet")
    typed, rejected = land_payments(raw)
    _same(job.table(spark), typed)
    _same(job.quarantine(spark), rejected)
    PaymentLanding(f"{scratch_dir}/payments").run(spark, live)
    _same(job.table(spark), typed)


def test_a_batch_stopped_before_its_commit_runs_again(spark, sf0001, scratch_dir):
    """Without the note that a batch is done, Spark passes the same batch to the job once more."""
    paths = split_arrivals(f"{sf0001}/crm_matters.parquet", f"{scratch_dir}/all", 3, "round_robin")
    live = f"{scratch_dir}/live"
    stage(paths, live, 3)
    job = MatterStreamSync(f"{scratch_dir}/matters")
    job.run(spark, live, max_files=1)
    before = spark_rows(job.table(spark))
    done = f"{scratch_dir}/matters/_checkpoint/table/commits"
    last = max(int(name) for name in os.listdir(done) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{done}/{name}")
    job.run(spark, live, max_files=1)
    assert os.path.exists(f"{done}/{last}") and spark_rows(job.table(spark)) == before


def test_trust_deposits_stream_with_late_payments(spark, sf0001, scratch_dir):
    m = split_arrivals(f"{sf0001}/crm_matters.parquet", f"{scratch_dir}/m_all", 3, "newest_first")
    p = split_arrivals(f"{sf0001}/crm_payments.parquet", f"{scratch_dir}/p_all", 3, "round_robin")
    ml, pl = f"{scratch_dir}/m_live", f"{scratch_dir}/p_live"
    stage(m, ml, 3)
    stage(p, pl, 1)
    job = TrustDepositStream(f"{scratch_dir}/deposits")
    job.run(spark, ml, pl, max_files=1)
    stage(p, pl, 3)
    TrustDepositStream(f"{scratch_dir}/deposits").run(spark, ml, pl, max_files=1)
    want = patches.trust_deposits(sync.sync_matters(loaders.matters(spark, sf0001)),
                                  loaders.payments(spark, sf0001))
    _same(job.table(spark), want)
    stored = job.matters_table(spark)
    assert stored.count() == sync.sync_matters(loaders.matters(spark, sf0001)).count()
    _same(stored.join(want.select("id"), "id", "left_semi").select("id", "open_date", "iolta_deposits_total"), want)


def test_payment_that_moves_leaves_its_old_matter(spark, scratch_dir):
    # Made-up payment: first on matter a, in a later extract on matter b.
    job = TrustDepositStream(f"{scratch_dir}/deposits")
    matter = {"client": {}, "open_date": "2025-01-10", "created_date": "2025-01-10T00:00:00.000+0000"}
    at = lambda day: dt.datetime(2025, 2, day)
    spark.createDataFrame([matter | {"id": i, "extracted_at": at(1)} for i in "ab"], CRM_MATTERS_RAW).write.parquet(
        f"{scratch_dir}/matters")
    totals = []
    for matter_id, day in (("a", 1), ("b", 3), ("a", 2)):
        row = {"id": "p", "matter_id": matter_id, "amount": 10.0, "payment_date": "2025-01-11",
               "status": "Completed", "invoice_type": "Matter Fee", "extracted_at": at(day)}
        spark.createDataFrame([row], CRM_PAYMENTS_RAW).write.mode("append").parquet(f"{scratch_dir}/payments")
        job.run(spark, f"{scratch_dir}/matters", f"{scratch_dir}/payments")
        totals.append({r["id"]: int(r["iolta_deposits_total"]) for r in job.table(spark).collect()})
    assert totals == [{"a": 10, "b": 0}, {"a": 0, "b": 10}, {"a": 0, "b": 10}]
