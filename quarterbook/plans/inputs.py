"""Input readers shared by most named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.entities import ENTITY_ATTRIBUTES, get_current_entities
from quarterbook.sources.folders import read_landed
from quarterbook.sources.registry import STANDARD_SEPARATOR, read_by_position
from quarterbook.sources.tables import read_table


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_ledger")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operator_registry")


def load_entities(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one row per operator. Pass the required columns to prune the rest from the scan."""
    return get_current_entities(registry(spark, data_dir), columns or ENTITY_ATTRIBUTES)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_lines")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def load_standard_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the registry files declared as standard."""
    return read_by_position(
        read_landed(spark, data_dir, "registry_files", STANDARD_SEPARATOR)
    )
