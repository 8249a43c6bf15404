"""Streaming ingestion jobs that append one output row per input record."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rooftree.functions.columns import nullify_non_finite
from rooftree.operators.relational import union_with_tags
from rooftree.sources.csv_input import (
    CsvSchema,
    filter_accepted_rows,
    prepare_for_storage,
    parse_lines,
)
from rooftree.sources.tables import MAX_BYTES_PER_BATCH
from rooftree.streaming.sinks import StreamJob, build_append_job


def ingest_csv(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, CsvSchema]],
    tag_col: str,
    output_dir: str,
) -> StreamJob:
    """Ingest CSV files as they arrive. `sources` maps a tag to a landing directory and its schema.

    Accepted rows and rejected lines go to two partitions of one table, so that both are committed
    atomically. The job's `read` returns the accepted rows.
    """
    parsed_by_tag = {}
    for tag, (landing_dir, schema) in sources.items():
        lines = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).text(
            landing_dir
        )
        parsed_by_tag[tag] = parse_lines(lines.toDF("line_text"), schema)
    job = build_append_job(
        prepare_for_storage(union_with_tags(parsed_by_tag, tag_col)),
        output_dir,
        partition_by=["status"],
    )
    return replace(job, read=lambda: filter_accepted_rows(job.read()))


def transform_events(
    events: DataFrame,
    event_key: str,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> StreamJob:
    """Deduplicate events, apply fitted encoders or a model, and append the results."""
    deduplicated = nullify_non_finite(events).dropDuplicates([event_key])
    return build_append_job(transform(deduplicated), output_dir)
