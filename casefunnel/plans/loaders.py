"""Shared loading of typed CRM records from a tables folder.

Jobs read every landed record typed, copies included: their pick of one record per
id, or of a least and greatest value, makes copies harmless and needs the only shuffle.
Unreadable time text becomes NULL here and is listed by the landing jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casefunnel.sources import crm
from casefunnel.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm.type_payments(read_table(spark, tables_dir, "crm_payments"))


def intakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm.type_intakes(read_table(spark, tables_dir, "crm_intakes"))


def matters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm.type_matters(read_table(spark, tables_dir, "crm_matters"))


def qualifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm.type_qualifications(read_table(spark, tables_dir, "crm_qualifications"))
