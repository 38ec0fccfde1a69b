"""Data quality checks for the registry, ledger and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import accounts, audits, entities, summary, validation
from quarterbook.operators.facts import filter_keyed_rows
from quarterbook.operators.rows import union_all
from quarterbook.plans import inputs
from quarterbook.sources import folders, statements


def dedup_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry, keeping the first row per operator and flagging conflicting duplicates."""
    return entities.dedup_registry(inputs.registry(spark, data_dir))


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the length and check digits of each registry row's tax ID."""
    validated = validation.validate_tax_ids(inputs.registry(spark, data_dir))
    return validated.select("row_no", "entity_id", "tax_digits", "tax_id_valid")


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows before and after validation, and the failures per rule."""
    return validation.quality_counts(inputs.ledger(spark, data_dir))


def find_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the registry and statement lines."""
    return _union_findings(
        operator_registry=audits.find_key_violations(
            inputs.registry(spark, data_dir), "entity_id"
        ),
        statement_lines=audits.find_key_violations(
            inputs.lines(spark, data_dir), "line_id"
        ),
    )


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose operator is missing from the registry."""
    orphans = audits.find_orphans(
        inputs.ledger(spark, data_dir), inputs.registry(spark, data_dir)
    )
    return orphans.select("row_id", "entity_id", *PERIOD_COLUMNS, "amount")


def find_oversize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values that exceed their column length limits in the SQL database."""
    operators = inputs.load_entities(spark, data_dir)
    expenses = filter_keyed_rows(inputs.ledger(spark, data_dir))
    return _union_findings(
        operator_registry=audits.find_oversize_values(
            operators, "row_no", audits.ENTITY_WIDTHS
        ),
        expense_ledger=audits.find_oversize_values(
            expenses, "row_id", audits.EXPENSE_WIDTHS
        ),
    )


def find_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that are exact duplicates of an earlier file and would be double-counted."""
    return audits.find_duplicate_files(
        folders.read_raw(
            spark, folders.resolve_landed_path(spark, data_dir, "statement_files")
        )
    )


def find_repeated_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger rows and the amount by which they inflate the totals."""
    return audits.find_duplicate_expenses(inputs.ledger(spark, data_dir))


def find_tax_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs whose totals are split across multiple names or registration numbers."""
    return audits.find_tax_id_conflicts(inputs.ledger(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dashboard, warehouse and summary totals per period, breaking down differences by cause."""
    return audits.reconcile_totals(
        inputs.ledger(spark, data_dir), inputs.registry(spark, data_dir)
    )


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows more than three standard deviations from the mean of their summary group."""
    return summary.find_expense_outliers(inputs.ledger(spark, data_dir))


def check_account_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subtotal accounts whose balance differs from the sum of their direct child accounts."""
    return accounts.check_account_sums(
        statements.parse_lines(inputs.lines(spark, data_dir))
    )


def leaf_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claims expenses per filing, with and without double-counting subtotal accounts."""
    return accounts.leaf_account_totals(
        statements.parse_lines(inputs.lines(spark, data_dir))
    )


def recover_grouped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover expenses lost when amounts with thousands separators are parsed as zero."""
    return accounts.recover_grouped_amounts(
        statements.claims_from_lines(inputs.lines(spark, data_dir))
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare originally reported claims with the latest restated values per operator and period."""
    return accounts.restatement_impact(
        statements.parse_lines(inputs.lines(spark, data_dir))
    )


def _union_findings(**findings: DataFrame) -> DataFrame:
    return union_all(
        [
            df.select(lit(table_name).alias("table_name"), "*")
            for table_name, df in findings.items()
        ]
    )
