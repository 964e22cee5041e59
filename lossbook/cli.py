"""Run the jobs, streams and queries from the command line."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lossbook.jobs import (
    database_sync,
    features,
    load,
    maintenance,
    predictions,
    provisions,
    publish,
    runs,
)
from lossbook.models.boosted import STANDARD_BOOSTING, Boosting
from lossbook.operators.quality import run_acceptance_checks
from lossbook.plans.catalog import QUERIES
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.session import build_session
from lossbook.sources import schemas
from lossbook.sources.database import Database
from lossbook.sources.inputs import read_table, stream_table
from lossbook.sources.schemas import (
    BORROWER_FEED,
    LOAN_FEED,
    LOAN_UPDATES,
    SCORE_FEED,
    Table,
)
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming import loans, scores, servicing

_OPTIONS = {
    "name": dict(
        choices=QUERIES, metavar="name", help="a name from the 'queries' command"
    ),
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--input": dict(
        required=True,
        help="folder with a <table>.parquet for each table or feed to read",
    ),
    "--output": dict(
        help="new Parquet folder for the result; without it, the first rows are shown"
    ),
    "--run-date": dict(
        type=date.fromisoformat, help="calculation date (default: today)"
    ),
    "--dates": dict(
        type=date.fromisoformat, nargs="+", required=True, help="days to rebuild"
    ),
    "--haircut": dict(
        type=float,
        default=STANDARD_POLICY.haircut,
        help="collateral haircut, as a fraction",
    ),
    "--database": dict(required=True, help="catalog database for the views"),
    "--run-id": dict(
        help="name of this run; on a restart, its completed stages are skipped"
    ),
    "--csv": dict(help="encoded CSV to train on (default: the warehouse's own)"),
    "--encoded-path": dict(
        help="fixed path of the encoded loans (default: in the warehouse's 'files')"
    ),
    "--staging-path": dict(
        help="fixed path of the staging report (default: in the warehouse's 'files')"
    ),
    "--exposures-path": dict(
        help="fixed path of the top exposures report (default: in the warehouse's 'files')"
    ),
    "--no-benchmark": dict(action="store_true", help="do not fit the boosted trees"),
    "--monotone": dict(
        action="store_true", help="use bins whose default rate only rises or only falls"
    ),
    "--train-only": dict(
        action="store_true", help="fit the bins without the test loans"
    ),
    "--every": dict(
        help="keep running, with a batch at this interval, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int, help="most feed files in one batch"),
    "--connection": dict(
        type=Path,
        required=True,
        help="TOML file with 'url' and further JDBC properties",
    ),
}
_CSV_OPTIONS = dict(
    zip(
        ("encoded_path", "staging_path", "exposures_path"),
        schemas.EXPORTED_TABLES,
        strict=True,
    )
)
_PROVISIONING_OPTIONS = (
    "--run-date",
    "--haircut",
    "--staging-path",
    "--exposures-path",
)
_ENCODING_OPTIONS = ("--monotone", "--train-only", "--encoded-path")

# Tables that get a new directory with every load or micro-batch.
_APPEND_TABLES = (
    *(
        schemas.BORROWERS,
        schemas.LOANS,
        schemas.REJECTED_BORROWERS,
        schemas.REJECTED_LOANS,
    ),
    *(schemas.APPLIED_UPDATES, schemas.OPENING_VALUES, servicing.ARREARS_REPORTS),
    *(
        loans.LOAN_SCORES,
        loans.LOAN_ARRIVALS,
        loans.BORROWER_ARRIVALS,
        loans.MATCHED_LOANS,
    ),
)


class _CommandContext:
    """Parsed CLI options and the objects built from them."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        csv_paths = {
            table: path
            for name, table in _CSV_OPTIONS.items()
            if (path := getattr(self.options, name, None))
        }
        return Warehouse(self.spark, self.options.warehouse, csv_paths)

    @property
    def run_date(self) -> date:
        return self.options.run_date or date.today()

    @property
    def policy(self) -> ProvisionPolicy:
        return ProvisionPolicy(haircut=self.options.haircut)

    @property
    def benchmark(self) -> Boosting | None:
        return None if self.options.no_benchmark else STANDARD_BOOSTING

    def feed(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.options.input, table)

    def stream(self, table: Table) -> DataFrame:
        return stream_table(
            self.spark, self.options.input, table, self.options.files_per_batch
        )


_Command = Callable[[_CommandContext], int | None]
_COMMANDS: dict[str, tuple[_Command, str, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="lossbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, summary, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lossbook").setLevel(logging.INFO)
    return args.run(_CommandContext(args)) or 0


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _register_command(name: str, *options: str) -> Callable[[_Command], _Command]:
    def decorator(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, _get_docstring_summary(handler), options)
        return handler

    return decorator


@_register_command("init", "--warehouse", "--input")
def _init(request: _CommandContext) -> None:
    """Initialise a warehouse from existing Parquet tables without copying them."""
    request.warehouse.adopt(request.options.input, *schemas.STORED_TABLES)


@_register_command(
    "run",
    "--warehouse",
    "--input",
    "--database",
    "--run-id",
    "--no-benchmark",
    *_ENCODING_OPTIONS,
    *_PROVISIONING_OPTIONS,
)
def _run(request: _CommandContext) -> None:
    """Load, encode, train and score, provision and publish."""
    feeds = map(request.feed, (BORROWER_FEED, LOAN_FEED))
    options = request.options
    runs.full_run(
        request.warehouse,
        *feeds,
        request.run_date,
        request.policy,
        options.database,
        options.run_id,
        request.benchmark,
        options.monotone,
        options.train_only,
    )


@_register_command(
    "period-end",
    "--warehouse",
    "--input",
    "--database",
    "--run-id",
    *_PROVISIONING_OPTIONS,
)
def _period_end(request: _CommandContext) -> None:
    """Load, merge external scores, provision and publish."""
    feeds = map(request.feed, (BORROWER_FEED, LOAN_FEED, SCORE_FEED))
    options = request.options
    runs.period_end_run(
        request.warehouse,
        *feeds,
        request.run_date,
        request.policy,
        options.database,
        options.run_id,
    )


@_register_command("load", "--warehouse", "--input")
def _load(request: _CommandContext) -> None:
    """Load new borrowers and loans from their feeds."""
    load.load_portfolio(
        request.warehouse, request.feed(BORROWER_FEED), request.feed(LOAN_FEED)
    )


@_register_command("features", "--warehouse", *_ENCODING_OPTIONS)
def _build_features(request: _CommandContext) -> None:
    """Rank and bin the features, and write the encoded loans as CSV."""
    features.build_woe_dataset(
        request.warehouse, request.options.monotone, request.options.train_only
    )


@_register_command("train", "--warehouse", "--run-date", "--csv", "--no-benchmark")
def _train(request: _CommandContext) -> None:
    """Train both models on the encoded CSV and upsert the logistic model's predictions."""
    predictions.train_and_score(
        request.warehouse, request.run_date, request.options.csv, request.benchmark
    )


@_register_command("fit-scorecard", "--warehouse")
def _fit_scorecard(request: _CommandContext) -> None:
    """Fit a scorecard on the analyst-defined bins and save it for scoring new loans."""
    predictions.fit_scorecard(request.warehouse)


@_register_command("merge-scores", "--warehouse", "--input", "--run-date")
def _merge_scores(request: _CommandContext) -> None:
    """Upsert external scores into the predictions table."""
    predictions.merge_scores(
        request.warehouse, request.feed(SCORE_FEED), request.run_date
    )


@_register_command("provision", "--warehouse", *_PROVISIONING_OPTIONS)
def _provision(request: _CommandContext) -> None:
    """Overwrite the provisions snapshot and write both audit reports."""
    provisions.provision_book(request.warehouse, request.run_date, request.policy)


@_register_command("backfill", "--warehouse", "--input", "--dates", "--haircut")
def _backfill(request: _CommandContext) -> None:
    """Backfill the provision history for the given dates from servicing updates."""
    updates_df = request.feed(LOAN_UPDATES)
    provisions.backfill_provisions(
        request.warehouse, updates_df, request.options.dates, request.policy
    )


@_register_command("publish", "--warehouse", "--database")
def _publish(request: _CommandContext) -> None:
    """Create or replace the five reporting views."""
    publish.publish_views(request.warehouse, request.options.database)


@_register_command("apply-updates", "--warehouse", "--input")
def _apply_updates(request: _CommandContext) -> None:
    """Merge servicing updates into the loans table."""
    maintenance.apply_loan_updates(request.warehouse, request.feed(LOAN_UPDATES))


@_register_command("remove-borrowers", "--warehouse", "--input")
def _remove_borrowers(request: _CommandContext) -> None:
    """Delete the requested borrowers along with their loans and provisions."""
    maintenance.remove_borrowers(
        request.warehouse, request.feed(schemas.BORROWER_REMOVALS)
    )


@_register_command("check", "--warehouse")
def _check(request: _CommandContext) -> int:
    """Run the acceptance checks; the exit status is 1 if any fails."""
    checks = run_acceptance_checks(
        *map(request.warehouse.read, (schemas.LOANS, schemas.PREDICTIONS))
    ).collect()
    for check in checks:
        print(
            f"{check.check_name}: {check.violations} violations in {check.rows_checked} rows"
        )
    return 0 if all(check.passed for check in checks) else 1


@_register_command("compact", "--warehouse")
def _compact(request: _CommandContext) -> None:
    """Compact the small files appended by loads and streams; run only while those writers are idle."""
    maintenance.compact_tables(request.warehouse, _APPEND_TABLES)


@_register_command("superseded", "--warehouse")
def _list_superseded(request: _CommandContext) -> None:
    """List superseded table versions and exports for the storage retention policy to expire."""
    for path in chain(
        request.warehouse.superseded(), request.warehouse.superseded_manifests()
    ):
        print(path)


@_register_command("sync", "--warehouse", "--connection", *_PROVISIONING_OPTIONS)
def _sync(request: _CommandContext) -> None:
    """Score and provision a loan book stored in a relational database."""
    properties = {
        name: str(value)
        for name, value in tomllib.loads(request.options.connection.read_text()).items()
    }
    database = Database(request.spark, properties.pop("url"), properties)
    database_sync.sync_database(
        request.warehouse, database, request.run_date, request.policy
    )


@_register_command("queries")
def _list_queries(_: _CommandContext) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{_get_docstring_summary(query)}")


@_register_command("query", "name", "--input", "--output")
def _run_query(request: _CommandContext) -> None:
    """Run a built-in query on an input directory."""
    result_df = QUERIES[request.options.name](request.spark, request.options.input)
    if request.options.output:
        result_df.write.parquet(request.options.output)
    else:
        result_df.show(50, truncate=False)


def _register_stream_command(
    name: str, start_query: Callable[..., StreamingQuery], *feeds: Table
) -> None:
    def run_stream(request: _CommandContext) -> None:
        start_query(
            request.warehouse, *map(request.stream, feeds), every=request.options.every
        ).awaitTermination()

    _COMMANDS[name] = (
        run_stream,
        _get_docstring_summary(start_query),
        ("--warehouse", "--input", "--every", "--files-per-batch"),
    )


_register_stream_command("stream-loans", loans.start_loan_load, LOAN_FEED)
_register_stream_command("stream-loan-scores", loans.start_loan_scoring, LOAN_FEED)
_register_stream_command(
    "stream-matches", loans.start_borrower_match, LOAN_FEED, BORROWER_FEED
)
_register_stream_command(
    "stream-predictions", scores.start_prediction_upsert, SCORE_FEED
)
_register_stream_command("stream-score-windows", scores.start_score_monitor, SCORE_FEED)
_register_stream_command(
    "stream-provisions", servicing.start_provision_refresh, LOAN_UPDATES
)
_register_stream_command("stream-alerts", servicing.start_default_alerts, LOAN_UPDATES)
_register_stream_command("stream-arrears", servicing.start_daily_arrears, LOAN_UPDATES)
