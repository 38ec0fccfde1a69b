"""Run the ledger jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.catalog import get_query_registry
from quarterbook.functions.periods import DEFAULT_YEAR
from quarterbook.functions.text import digits_only
from quarterbook.jobs import answers, consolidate, exports, loads, stages, summarize
from quarterbook.operators import lookup, search
from quarterbook.operators.entities import ENRICHMENT_COLUMNS
from quarterbook.session import build_session
from quarterbook.sinks.outputs import Outputs
from quarterbook.sources import folders
from quarterbook.sources.handoff import LAYOUTS
from quarterbook.sources.registry import TOKEN_HEADERS


def run_named(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query or job on a data directory, optionally writing query results under the query's name."""
    query = get_query_registry()[name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, data_dir, output=output)
    result_df = query(spark, data_dir)
    return Outputs(spark, output).write_table(name, result_df) if output else result_df


def search_operators(
    spark: SparkSession,
    registry_path: str,
    term: str,
    regex: bool,
    page_no: int,
    page_size: int,
) -> DataFrame:
    """Show one page of operators matching a search term, along with the match and page counts."""
    matches = search.search_entities(
        folders.read_entities(spark, registry_path, TOKEN_HEADERS), term, regex
    )
    page = search.paginate(matches, ["row_no"], page_no, page_size)
    search.count_pages(matches, page_size).show()
    return page.select("entity_id", *ENRICHMENT_COLUMNS)


def operator_history(
    spark: SparkSession, ledger_path: str, registry_path: str, identifier: str
) -> DataFrame:
    """Look up an operator by registration number or tax ID and show its expenses, ordered by period."""
    lookup_keys = spark.range(1).select(digits_only(lit(identifier)).alias("digits"))
    entities = folders.read_entities(spark, registry_path, TOKEN_HEADERS)
    return lookup.get_entity_history(
        folders.read_ledger(spark, ledger_path), lookup_keys, entities
    ).orderBy("seq_no")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries and jobs.").set_defaults(
        job=None
    )

    def add_command(
        command: str, job: Callable[..., DataFrame], **inputs: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter, help_text in inputs.items():
            subparser.add_argument(
                f"--{parameter.split('_')[0]}",
                dest=parameter,
                required=True,
                help=help_text,
            )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output", required=job is not run_named, help="folder for the outputs"
            )
        return subparser

    data_help = "folder of Parquet tables"
    statements_help = "folder tree or Parquet table of statement files"
    archives_help = "folder tree or Parquet table of ZIP archives"
    raw_registry_help = "folder or Parquet table of raw registry files"
    registry_help = "registry table, or a raw registry file or folder"
    handoff_help = "folder or Parquet table of hand-off files"
    ledger_help = "ledger table, or a folder of hand-off files"

    add_command("run", run_named, data_dir=data_help).add_argument(
        "name", choices=get_query_registry(), metavar="NAME"
    )
    add_command("run-all", stages.run_all_stages, data_dir=data_help).add_argument(
        "--first-stage",
        choices=stages.STAGES,
        default="consolidate",
        help="skip the stages before this one",
    )
    add_command(
        "consolidate", consolidate.consolidate_files, statements_path=statements_help
    ).add_argument("--registry", dest="registry_path", help=registry_help)
    add_command(
        "consolidate-archives",
        consolidate.consolidate_archives,
        archives_path=archives_help,
    ).add_argument("--registry", dest="registry_path", help=registry_help)
    add_command("extract", consolidate.extract_archives, archives_path=archives_help)
    add_command("summarize", summarize.summarize_ledger, ledger_path=ledger_help)
    add_command(
        "export-sql",
        exports.export_sql,
        ledger_path=ledger_help,
        registry_path=registry_help,
    )
    add_command(
        "build-entities", loads.entities_from_files, registry_path=raw_registry_help
    )
    add_command("build-expenses", loads.expenses_from_files, handoff_path=handoff_help)
    add_command(
        "load-registry", loads.bulk_load_registry, registry_path=raw_registry_help
    )
    add_command(
        "load-ledger", loads.bulk_load_ledger, handoff_path=handoff_help
    ).add_argument(
        "--layout", choices=LAYOUTS, required=True, help="the order of the fields"
    )
    for load_cmd in (
        add_command(
            "load-warehouse",
            loads.load_warehouse,
            ledger_path=ledger_help,
            registry_path=registry_help,
        ),
        add_command(
            "load-downloads",
            loads.warehouse_from_archives,
            archives_path=archives_help,
            registry_path=registry_help,
        ),
    ):
        load_cmd.add_argument(
            "--database",
            help="name in the catalog; by default derived from the output folder",
        )
    answer_cmd = add_command(
        "answer", answers.answer_questions, ledger_path=ledger_help
    )
    answer_cmd.add_argument("--registry", dest="registry_path", help=registry_help)
    for cmd in (
        answer_cmd,
        add_command(
            "answer-warehouse",
            answers.answer_from_warehouse,
            warehouse_path="its folder",
        ),
    ):
        cmd.add_argument(
            "--year",
            type=int,
            default=DEFAULT_YEAR,
            help="the year in which growth is measured",
        )
    add_command(
        "history",
        operator_history,
        ledger_path=ledger_help,
        registry_path=registry_help,
    ).add_argument("identifier")
    search_cmd = add_command("search", search_operators, registry_path=registry_help)
    search_cmd.add_argument(
        "term",
        nargs="?",
        default="",
        help="part of a name, tax ID or registration number",
    )
    search_cmd.add_argument(
        "--regex", action="store_true", help="read the term as a regular expression"
    )
    search_cmd.add_argument("--page-no", type=int, default=1)
    search_cmd.add_argument("--page-size", type=int, default=search.DEFAULT_PAGE_SIZE)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job, master, show_limit = map(options.pop, ("job", "master", "show"))
    if job is None:
        for name, query in get_query_registry().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        job(SparkSession.getActiveSession() or build_session(master), **options).show(
            show_limit, truncate=60
        )
    except (stages.StageFailedError, OSError, ValueError) as error:
        print(f"quarterbook: {error}", file=sys.stderr)
        return 1
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
