"""Health checks for the settings and the warehouse in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.audits import warehouse
from yearbook.plans.joins import union_all
from yearbook.plans.parallel import run_concurrently
from yearbook.sources.settings import DRAFT_ARRAY_COLUMNS
from yearbook.sources.tables import Tables


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the star schema to find unregistered runs, runs without facts and orphaned facts."""
    tables = Tables(spark, data_dir)
    return warehouse.audit_warehouse(tables.star(), tables.ledger())
