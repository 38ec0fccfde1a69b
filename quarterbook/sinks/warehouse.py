"""Star schema of operators, expense facts and the expense summary, registered in the session catalog."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterbook import storage
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import to_spark_sql_literal
from quarterbook.operators.joins import equi_join
from quarterbook.sinks.outputs import PERIOD_PARTITIONS, Outputs

TABLES = {
    "entities": "entity_id bigint, tax_id string, legal_name string, category string, state_code string",
    "expenses": (
        "expense_id bigint, entity_id bigint, ref_quarter string, period_start date, "
        "amount decimal(18,2), description string, ref_year int, quarter_key string"
    ),
    "expense_summary": (
        "legal_name string, state_code string, total decimal(28,2), mean decimal(18,2), "
        "stddev double, n_rows bigint, rank_no bigint"
    ),
}


class Warehouse:
    """A database of three Parquet tables under one directory, created if they do not exist.

    The default database name is derived from the path, so a directory always maps to the same database.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        location = storage.qualify_path(spark, location)
        self.spark = spark
        self.outputs = Outputs(spark, location)
        self.database = (
            database
            or f"quarterbook_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"not a valid database name: {self.database}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_spark_sql_literal(location)}"
        )
        if (
            storage.qualify_path(
                spark, spark.catalog.getDatabase(self.database).locationUri
            )
            != location
        ):
            raise ValueError(
                f"database {self.database} exists already, in another folder"
            )
        has_facts = self.outputs.has("expenses")
        for table in TABLES:
            self._create(table)
        if has_facts:
            self._refresh("expenses")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}").drop("quarter_key")

    def load(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, so repeated loads are idempotent."""
        write_fn = (
            self.outputs.write_periods
            if table == "expenses"
            else self.outputs.write_table
        )
        write_fn(table, df.to(self.read(table).schema))
        self._refresh(table)

    def replace_periods(self, expenses_df: DataFrame) -> None:
        """Overwrite the period partitions present in ``expenses_df``, leaving all others untouched.

        Incoming IDs start at 1 and are offset by the highest ID in the retained partitions.
        """
        existing_df = self.read("expenses")
        periods_df = existing_df.groupBy(*PERIOD_COLUMNS).agg(
            F.max("expense_id").alias("last_id")
        )
        retained_df = equi_join(
            periods_df,
            expenses_df.select(*PERIOD_COLUMNS).distinct(),
            PERIOD_COLUMNS,
            "left_anti",
            null_safe=True,
        )
        id_offset = retained_df.agg(F.max("last_id")).first()[0] or 0
        renumbered_df = expenses_df.withColumn(
            "expense_id", col("expense_id") + id_offset
        )
        self.outputs.write_periods(
            "expenses", renumbered_df.to(existing_df.schema), keep_others=True
        )
        self._refresh("expenses")

    def _create(self, table: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(PERIOD_PARTITIONS)})"
            if table == "expenses"
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{table} ({TABLES[table]}) USING parquet {partition_clause} "
            f"LOCATION {to_spark_sql_literal(self.outputs.path(table))}"
        )

    def _refresh(self, table: str) -> None:
        if table == "expenses" and self.outputs.has(table):
            self.spark.sql(f"REPAIR TABLE {self.database}.{table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
