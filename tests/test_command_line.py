import logging

import pyarrow.parquet as pq
import pytest

from rooftree.__main__ import discover_jobs, main
from rooftree.plans import deliveries_sql, encodings_sql, submissions
from rooftree.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_plausible_prices,
    connect_duckdb,
    read_export,
)

pytestmark = pytest.mark.usefixtures("brief_boosting")


def read_accepted_rows(data_dir, file_name):
    query = f"SELECT * FROM ({deliveries_sql.CSV_SCAN}) WHERE file_name = '{file_name}'"
    return connect_duckdb(data_dir).execute(query).df()


def test_end_to_end_predictions_from_raw_csv_lines(spark, medium_dir, tmp_path):
    prices = submissions.end_to_end_predictions(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    train = read_accepted_rows(medium_dir, "train.csv")
    test = read_accepted_rows(medium_dir, "test.csv")
    assert test["id"].duplicated().any()
    assert_plausible_prices(prices, train, test, 0.85)
    assert len(read_export(tmp_path / "predictions.csv")) == len(test)


def test_predict_overwrites_partial_output(spark, small_dir, tmp_path, caplog):
    lines = (
        pq.read_table(f"{small_dir}/csv_lines.parquet")
        .to_pandas()
        .sort_values("line_id")
    )
    for name, file_lines in lines.groupby("file_name"):
        (tmp_path / name.replace("train", "sold")).write_text(
            "\n".join(file_lines["line_text"]), "utf-8"
        )
    (tmp_path / "predictions.csv").mkdir()
    (tmp_path / "predictions.csv" / "part-unfinished.csv").write_text("ID,price\n1,2\n")

    options = "--train-file sold.csv --folds 3 --verbosity 1 --scoring-model fast_boost"
    with caplog.at_level(logging.INFO, "rooftree.plans"):
        main(["predict", str(tmp_path), *options.split(), "--feature-set", "fixed"])
    exported = read_export(tmp_path / "predictions.csv")
    assert sorted(exported["ID"]) == sorted(
        read_accepted_rows(small_dir, "test.csv")["id"]
    )
    assert "engineered features, fold 3" in caplog.text
    assert "baseline features: 5 columns" in caplog.text
    assert "engineered features: 27 columns" in caplog.text


@pytest.mark.parametrize(
    "option",
    ["--split-method=shuffle", "--folds=1", "--model=magic", "--scaler=robust"],
)
def test_predict_rejects_invalid_options_before_reading(option):
    with pytest.raises(SystemExit):
        main(["predict", "no-such-folder", option])


def test_run_writes_job_result(spark, awkward_dir, tmp_path):
    main(["run", "one_hot_encode", awkward_dir, str(tmp_path)])
    (result_dir,) = tmp_path.glob("result-*")
    result_df = read_table(spark, str(result_dir), "one_hot_encode")
    assert_matches_sql(result_df, encodings_sql.ONE_HOT_ENCODE, awkward_dir)
    assert (
        read_table(spark, str(tmp_path), "indicator_layout").count()
        == result_df.first().width
    )


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert "read_train" not in discover_jobs() and all(
        len(line.split()) > 4 for line in lines
    )
