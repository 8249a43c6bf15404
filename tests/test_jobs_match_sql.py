"""Compare each SQL-expressible job with its reference query on typical and edge-case tables."""

import importlib

import pytest

from rooftree.operators.lookup import BROADCAST_CONF_KEY
from tests.support import assert_matches_sql


def build_job_cases(*module_names, without=()):
    """Yield test cases pairing each job with the same-named query in its `_sql` module."""
    for module_name in module_names:
        job_module = importlib.import_module(f"rooftree.plans.{module_name}")
        sql_module = importlib.import_module(f"rooftree.plans.{module_name}_sql")
        for name, job in vars(job_module).items():
            is_defined_in_module = (
                getattr(job, "__module__", None) == job_module.__name__
            )
            if (
                is_defined_in_module
                and hasattr(sql_module, name.upper())
                and name not in without
            ):
                yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


FITTING_MODULES = ("encodings", "feature_tables", "exploration")
OTHER_MODULES = (
    "reshaping",
    "experiment_logs",
    "deliveries",
    "feed",
    "streams",
    "models",
)
JOBS_REQUIRING_FOLDS = ("kfold_assign", "linear_cv_score", "target_encode_out_of_fold")


@pytest.mark.parametrize(
    ("job", "sql"), list(build_job_cases(*FITTING_MODULES, *OTHER_MODULES))
)
def test_generated_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(
    ("job", "sql"), list(build_job_cases(*FITTING_MODULES, *OTHER_MODULES))
)
def test_edge_cases_without_broadcast_or_partition_coalescing(
    spark, configure, awkward_dir, job, sql
):
    configure(
        {
            BROADCAST_CONF_KEY: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(("job", "sql"), list(build_job_cases(*FITTING_MODULES)))
def test_constant_columns(spark, constant_dir, job, sql):
    assert_matches_sql(job(spark, constant_dir), sql, constant_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    list(
        build_job_cases(*FITTING_MODULES, *OTHER_MODULES, without=JOBS_REQUIRING_FOLDS)
    ),
)
def test_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
