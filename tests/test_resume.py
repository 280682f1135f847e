import os

from casefunnel.plans import loaders, resume, sync
from casefunnel.schemas import INTAKE_COLUMNS, MATTER_SYNC_COLUMNS
from tests.oracle import spark_rows


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_matter_resume_equals_full_sync_whatever_the_stops(spark, sf0001, scratch_dir):
    landed = loaders.matters(spark, sf0001)
    root = os.path.join(scratch_dir, "matters")
    p1 = resume.MATTERS.run(spark, landed, root, max_extracts=5, chunk_extracts=2)
    assert len(resume.committed_chunks(spark, root)) == 3
    p2 = resume.MATTERS.run(spark, landed, root, max_extracts=20)
    assert p2 > p1
    resume.MATTERS.run(spark, landed, root)
    want = sync.sync_matters(landed).select(*MATTER_SYNC_COLUMNS)
    _same(resume.MATTERS.table(spark, root).select(*MATTER_SYNC_COLUMNS), want)


def test_reapplying_extracts_changes_nothing(spark, sf0001, scratch_dir):
    landed = loaders.matters(spark, sf0001)
    root = os.path.join(scratch_dir, "matters")
    resume.MATTERS.run(spark, landed, root)
    before = resume.MATTERS.table(spark, root)
    assert resume.MATTERS.run(spark, landed, root) == resume.recorded_position(spark, root)
    _same(resume.MATTERS.table(spark, root), before)


def test_intake_resume_keeps_first_loaded_columns(spark, sf0001, scratch_dir):
    landed = loaders.intakes(spark, sf0001)
    root = os.path.join(scratch_dir, "intakes")
    resume.INTAKES.run(spark, landed, root, max_extracts=7, chunk_extracts=3)
    resume.INTAKES.run(spark, landed, root, max_extracts=40, chunk_extracts=15)
    resume.INTAKES.run(spark, landed, root)
    want = sync.sync_intakes(landed).select(*INTAKE_COLUMNS)
    _same(resume.INTAKES.table(spark, root).select(*INTAKE_COLUMNS), want)


def test_every_extract_version_can_be_read_back(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    landed = loaders.matters(spark, sf0001)
    root = os.path.join(scratch_dir, "matters")
    resume.MATTERS.run(spark, landed, root)
    third = sorted(r[0] for r in landed.select(F.unix_micros("extracted_at")).distinct().collect())[2]
    upto = landed.where(F.unix_micros("extracted_at") <= third)
    want = sync.sync_matters(upto).select(*MATTER_SYNC_COLUMNS)
    _same(resume.MATTERS.table(spark, root, upto=third).select(*MATTER_SYNC_COLUMNS), want)
