"""Command-line interface: `python -m rooftree predict ...` and `python -m rooftree run ...`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rooftree import plans
from rooftree.learning.presets import MODEL_NAMES
from rooftree.operators.scalers import SCALERS
from rooftree.plans.deliveries import TEMPLATE_FILE, TEST_FILE, TRAIN_FILE
from rooftree.plans.recipes import FEATURE_SETS
from rooftree.plans.submissions import PricingSettings, predict_from_csv
from rooftree.session import build_session
from rooftree.sources.tables import write_table
from rooftree.workspace import new_unique_dir


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public `(spark, data_dir) -> DataFrame` functions defined in the job modules."""
    jobs = {}
    for module_name in plans.JOB_MODULES:
        module = importlib.import_module(f"{plans.__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            is_job = (required, signature.return_annotation) == (
                ["spark", "data_dir"],
                "DataFrame",
            )
            if (
                is_job
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the `predict`, `run` and `jobs` subcommands."""
    parser = argparse.ArgumentParser(
        prog="rooftree", description="Price house listings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    defaults = PricingSettings

    predict = subparsers.add_parser(
        "predict", help="run the whole pricing job on CSV files"
    )
    predict.add_argument(
        "csv_dir", help="folder with the training, test and template files"
    )
    predict.add_argument(
        "--output-dir", help="where to write the results (default: csv_dir)"
    )
    predict.add_argument("--train-file", default=TRAIN_FILE)
    predict.add_argument("--test-file", default=TEST_FILE)
    predict.add_argument("--template-file", default=TEMPLATE_FILE)
    predict.add_argument(
        "--split-method", default=defaults.split_method, help="kfold or holdout"
    )
    predict.add_argument("--folds", type=int, default=defaults.n_folds)
    predict.add_argument("--seed", type=int, default=defaults.seed)
    predict.add_argument(
        "--verbosity", type=int, default=defaults.verbosity, help="1 shows folds"
    )
    predict.add_argument(
        "--scoring-model", choices=MODEL_NAMES, default=defaults.scoring_model
    )
    predict.add_argument(
        "--model", choices=MODEL_NAMES, default=defaults.predicting_model
    )
    predict.add_argument(
        "--feature-set", choices=FEATURE_SETS, default=defaults.feature_set
    )
    predict.add_argument("--scaler", choices=list(SCALERS))

    run = subparsers.add_parser(
        "run", help="run one job on Parquet tables and store its result"
    )
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="see the jobs command",
    )
    run.add_argument("data_dir", help="folder that holds the tables")
    run.add_argument(
        "output_dir", help="folder for the result and whatever else the job writes"
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(plans.__name__).setLevel(logging.INFO)
    if args.command == "jobs":
        jobs = sorted(discover_jobs().items())
        print(
            "\n".join(f"{name:29}{job.__doc__.splitlines()[0]}" for name, job in jobs)
        )
    elif args.command == "run":
        _run_job(args.job, args.data_dir, args.output_dir)
    else:
        try:
            settings = _build_pricing_settings(args)
        except ValueError as exc:
            parser.error(str(exc))
        output_dir = args.output_dir or args.csv_dir
        file_names = [args.train_file, args.test_file, args.template_file]
        predict_from_csv(
            build_session(), args.csv_dir, output_dir, settings, file_names
        )
        print(f"wrote {output_dir}/predictions.csv")


def _build_pricing_settings(args: argparse.Namespace) -> PricingSettings:
    return PricingSettings(
        split_method=args.split_method,
        n_folds=args.folds,
        seed=args.seed,
        verbosity=args.verbosity,
        scoring_model=args.scoring_model,
        predicting_model=args.model,
        feature_set=args.feature_set,
        scaler=args.scaler,
    )


def _run_job(name: str, data_dir: str, output_dir: str) -> None:
    spark = build_session()
    job = discover_jobs()[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    result_dir = new_unique_dir(spark, "result", output_dir)
    write_table(result_df, result_dir, name).show()
    print(f"wrote {result_dir}/{name}.parquet")


if __name__ == "__main__":
    main()
