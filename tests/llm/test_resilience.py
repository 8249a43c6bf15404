"""Tests for task retries, staging table cleanup and JVM-only query plans."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rooftree.llm import fingerprints
from rooftree.llm.license_scan import scan_licenses
from rooftree.llm.line_dedup import remove_repeated_lines
from rooftree.llm.packing import pack_documents
from rooftree.llm.quality import apply_quality_rules
from rooftree.llm.staging import StagingArea, default_settings
from rooftree.llm.substring_dedup import remove_repeated_windows
from rooftree.workspace import get_shared_dir
from tests.llm.support import documents, make_random_text
from tests.support import get_query_plan
from tests.test_resilience import inject_first_attempt_failure


@pytest.fixture
def docs(spark):
    return documents(
        spark, [(n, make_random_text(n % 45, 60, 20)) for n in range(60)]
    ).drop("a.b`c")


def test_task_retries_do_not_change_results(docs, codec, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    monkeypatch.setattr(fingerprints, "RUN_ENTRIES", 100)
    for operator in (remove_repeated_windows, lambda df: pack_documents(df, codec)):
        expected, actual = (
            sorted(operator(df).collect())
            for df in (docs, inject_first_attempt_failure(docs))
        )
        assert actual == expected


@pytest.mark.parametrize(
    "operator", [apply_quality_rules, remove_repeated_lines, scan_licenses]
)
def test_plans_are_jvm_only_and_staging_tables_are_removed(
    spark, docs, monkeypatch, operator
):
    plans, original_store = [], StagingArea.store

    def spy_store(staging, df):
        plans.append(get_query_plan(df))
        return original_store(staging, df)

    monkeypatch.setattr(StagingArea, "store", spy_store)
    plans.append(get_query_plan(operator(docs)))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
    assert not list(Path(urlparse(get_shared_dir(spark)).path).glob("scratch-*"))


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark, configure):
    configure({"made.up.own": "mine"})
    with default_settings(
        spark, {"made.up.own": "default", "made.up.other": "default"}
    ):
        assert spark.conf.get("made.up.own") == "mine"
        assert spark.conf.get("made.up.other") == "default"
    assert spark.conf.get("made.up.other", None) is None
