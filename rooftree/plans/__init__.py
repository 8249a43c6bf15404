"""House-price jobs: the only part of the library that depends on the listing tables.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take an `output_dir`, which defaults to `workspace.get_job_dir`.

Each `<name>_sql` module defines the expected results of the jobs in `<name>` as plain DuckDB SQL
over the same tables. The tests compare each job with its reference query.
"""

JOB_MODULES = (
    "deliveries",
    "encodings",
    "experiment_logs",
    "exploration",
    "feature_tables",
    "feed",
    "models",
    "reshaping",
    "segments",
    "streams",
    "submissions",
)
