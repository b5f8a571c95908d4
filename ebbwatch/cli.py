"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.times import as_utc
from ebbwatch.jobs import (
    backtest,
    end_to_end,
    features,
    ingest,
    monitoring,
    retraining,
    scoring,
    training,
)
from ebbwatch.ml.recipes import RECIPES, Recipe
from ebbwatch.plans import catalog
from ebbwatch.session import build_session
from ebbwatch.streaming import events, predictions

JOBS: list[Callable] = [
    ingest.ingest_json,
    ingest.clean_log,
    ingest.merge_loads,
    features.build_features,
    features.label_users,
    features.build_training_table,
    features.backfill_training_sets,
    features.start_feature_table,
    features.apply_late_events,
    training.train_best_model,
    training.run_experiment,
    training.oversample,
    training.publish_model,
    training.register_best_run,
    training.register_refit,
    training.register_experiments,
    training.promote_version,
    backtest.backtest,
    end_to_end.train_from_log,
    end_to_end.refresh_scores,
    end_to_end.train_and_serve,
    scoring.score_features,
    scoring.log_scores,
    scoring.score_requests,
    monitoring.monitor_drift,
    monitoring.flatten_log,
    monitoring.monitor_log,
    monitoring.backfill_drift,
    monitoring.profile_log,
    monitoring.report_log_quality,
    retraining.check_retraining,
    retraining.retrain_on_drift,
    retraining.retrain_on_outcomes,
    events.stream_json,
    events.stream_sessions,
    events.stream_accounts,
    predictions.stream_requests,
    predictions.stream_latest_scores,
    predictions.stream_category_drift,
    catalog.run_query,
]


def iso_time(text: str) -> datetime:
    """Parse an ISO date or datetime, assuming UTC if no time zone is given."""
    return as_utc(datetime.fromisoformat(text))


def iso_date(text: str) -> date:
    """Parse an ISO date."""
    return date.fromisoformat(text)


def version_or_alias(text: str) -> int | str:
    """Parse a version number, treating any other text as an alias."""
    return int(text) if text.isdecimal() else text


def recipe(text: str) -> Recipe:
    """Look up a recipe by name."""
    if text not in RECIPES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RECIPES)}")
    return RECIPES[text]


_PARSERS = {
    datetime: iso_time,
    date: iso_date,
    int | str: version_or_alias,
    Recipe: recipe,
}


def _argparse_options(annotation: object) -> dict:
    """Return the ``argparse`` settings for a parameter's type annotation."""
    if isinstance(annotation, UnionType) and NoneType in get_args(annotation):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {**_argparse_options(get_args(annotation)[0]), "nargs": "+"}
    return {"type": _PARSERS.get(annotation, annotation)}


def _spelled(default: object) -> str:
    if isinstance(default, tuple):
        return " ".join(map(_spelled, default))
    return default.name if isinstance(default, Recipe) else repr(default)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed arguments expose the selected function as ``job``."""
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Churn analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is param.empty:
                kwargs = {"required": True}
            else:
                kwargs = {
                    "default": param.default,
                    "help": f"default: {_spelled(param.default)}",
                }
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **kwargs,
                **_argparse_options(param.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    result = options.pop("job")(spark or build_session(), **options)
    if isinstance(result, DataFrame):
        result.show()
