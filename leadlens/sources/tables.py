"""Input tables.

All inputs are Parquet tables in one folder, one ``<name>.parquet`` each.
Reading is lazy: Catalyst prunes columns and pushes filters into the scan,
so a job only reads the columns it uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs read.
LEAD_TABLES: tuple[str, ...] = (
    "form_leads", "app_accounts", "app_installs", "visit_requests", "loan_visits",
    "call_logs", "call_outcomes", "bureau_lines", "ad_daily", "campaign_dim",
    "outcome_ranks", "tracked_numbers", "lead_archive", "bureau_extract",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base``."""
    return spark.read.parquet(table_path(base, name))


class TableSet:
    """Lazily opened input tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LEAD_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
