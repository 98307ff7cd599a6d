"""Command-line interface. Run ``python -m tallymill <command> --help`` for details on a job.

Each command's arguments are derived from its job function's signature. Parameters without a
default become positional arguments, and the rest become options.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallymill.jobs import (
    account_cleanup,
    export,
    import_csv,
    inspection,
    latest_ratings,
    loading,
    price_report,
    query,
    rater_summaries,
    recommender,
    refresh,
    survival,
    training_curve,
    word_count,
    word_totals,
)
from tallymill.session import CLI_CONFIG, default_settings
from tallymill.streaming import commands as streams
from tallymill.workspace import temporary_folders

COMMANDS: dict[str, Callable[..., Any]] = {
    "query": query.run,
    "count-words-sorted": word_count.run_sorted,
    "count-words": word_count.run_delimited,
    "add-word-totals": word_totals.run,
    "profile-text": inspection.profile_text,
    "infer-csv-types": inspection.infer_types,
    "clean-accounts": account_cleanup.run,
    "report-prices": price_report.run,
    "load-ratings": loading.load_ratings,
    "load-passengers": loading.load_passengers,
    "import-csv": import_csv.run,
    "export-csv": export.run,
    "start-latest-ratings": latest_ratings.start,
    "merge-latest-ratings": latest_ratings.merge_files,
    "summarise-raters": rater_summaries.run,
    "estimate-raters": rater_summaries.report,
    "rating-sql": recommender.answer_sql,
    "evaluate-recommender": recommender.run,
    "train-recommender": recommender.train,
    "train-recommender-stepwise": training_curve.run,
    "add-recommender-users": recommender.add_users,
    "refresh-recommender": refresh.run,
    "predict-ratings": recommender.score,
    "evaluate-predictions": recommender.evaluate,
    "recommend": recommender.recommend,
    "review-passengers": survival.review,
    "predict-survival": survival.run,
    "train-survival": survival.train,
    "score-survival": survival.score,
    "stream-word-count": streams.count_words,
    "stream-word-count-with-archive": streams.count_words_with_archive,
    "stream-interval-word-counts": streams.count_words_per_interval,
    "stream-word-history": streams.record_word_history,
    "stream-top-words": streams.keep_top_words,
    "stream-transaction-counts": streams.count_transactions,
    "stream-last-transactions": streams.keep_last_transactions,
    "stream-open-balances": streams.keep_open_balances,
    "stream-product-totals": streams.keep_product_totals,
    "stream-movie-summaries": streams.keep_movie_summaries,
    "stream-rating-errors": streams.monitor_rating_errors,
    "stream-passenger-scores": streams.score_passengers,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        is_variadic = parameter.kind is parameter.VAR_POSITIONAL
        parser.add_argument(parameter.name, nargs="+" if is_variadic else None)
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": getattr(default, "from_json", type(default))}
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(option, default=default, help="default: %(default)s", **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    try:
        spark = SparkSession.builder.appName(f"tallymill {name}").getOrCreate()
        with default_settings(spark, CLI_CONFIG), temporary_folders(spark):
            bound_args = inspect.signature(COMMANDS[name]).bind_partial(spark)
            bound_args.arguments.update(options)
            COMMANDS[name](*bound_args.args)
    except (PySparkException, OSError, ValueError) as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    print(f"{name} succeeded", file=sys.stderr)
    return 0
