"""Small edge-case test tables. All rows, including the malformed CSV lines, are synthetic."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TIMESTAMP = pa.timestamp("us")
_ROOM_COUNT_FIELDS = {"bedroom": _REAL, "bathroom": _REAL, "parking_space": _REAL}
_INPUT_FIELDS = {"loc": _TEXT, "title": _TEXT, **_ROOM_COUNT_FIELDS}
_FOLD_KEY_FIELDS = {"run_id": _LONG, "fold": _INT}

SCHEMAS = {
    "housing_train": {"id": _LONG, **_INPUT_FIELDS, "price": _REAL},
    "housing_test": {"id": _LONG, **_INPUT_FIELDS},
    "sample_submission": {"id": _LONG, "price": _REAL},
    "csv_lines": {"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT},
    "listing_feed": {
        "event_id": _LONG,
        "id": _LONG,
        "changed_at": _TIMESTAMP,
        "received_at": _TIMESTAMP,
        **_INPUT_FIELDS,
        "price": _REAL,
    },
    "model_runs": {
        "run_id": _LONG,
        "started_at": _TIMESTAMP,
        "model_kind": _TEXT,
        "feature_set": _TEXT,
        "split_method": _TEXT,
        "num_splits": _INT,
        "patience": _INT,
        "stop_metric": _TEXT,
    },
    "past_predictions": {
        **_FOLD_KEY_FIELDS,
        "listing_id": _LONG,
        "row_kind": _TEXT,
        "loc": _TEXT,
        "actual": _REAL,
        "predicted": _REAL,
    },
    "eval_curves": {
        **_FOLD_KEY_FIELDS,
        "iteration": _INT,
        "metric": _TEXT,
        "score": _REAL,
    },
    "fold_importances": {**_FOLD_KEY_FIELDS, "feature": _TEXT, "importance": _REAL},
}


def write_rows(path, table_name, rows):
    schema = pa.schema(SCHEMAS[table_name].items())
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Write all nine tables as Parquet. Those missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_timestamp(day, hour=0):
    return datetime(2025, 1, day, hour)


_CSV_LINES = {
    "train.csv": [
        "ID,loc,title,bedroom,bathroom,parking_space,price",
        "",
        " ",
        "1,Alpha,Flat,3,2.0,1,2.1e+06",
        "1,Alpha,Flat,3,2.0,1,2.1e+06",
        '2,"Beta, Old","The ""Big"" One","3",NA,"",100',
        '3, padded ,back\\slash, +4 ,-.5,5.,"#N/A N/A"',
        '4,say "hi",tail",1,1,1,1',
        '5,"""","NA",1.#IND,<NA>,None,-nan',
        '6,",",na,1E2,0,0,',
        "7,🏠,line separator,1,1,1,1",
        " +8 ,,,,,,",
        "-9223372036854775808,a,b,1,1,1,1",
        "9223372036854775808,a,b,1,1,1,1",
        "9.0,a,b,1,1,1,1",
        "NA,a,b,many,1,1,1",
        '10,"open,Flat,1,1,1,1',
        '11,"closed"x,Flat,1,1,1,1',
        '12,a,b,1,1,1,"1',
        "13,a,b,1,1,1",
        "14,a,b,1,1,1,1,",
        "15,a,b,three,1,1,1",
        "16,a,b,1,1,1,1 000",
        "17,a,b,1,1,1,1e999",
        "18,a,b,Infinity,1,1,1",
        "19,a,b,1d,0x1p3,1,1",
        "20,a,b, ,1,1,1",
        "21,a,b,\t1,1,1,1",
        "22,a,b,٣,1,1,1",
        '23,"' + 'long "" text, ' * 5000 + '",b,1,1,1,1',
        "id,loc,title,bedroom,bathroom,parking_space,price",
    ],
    "test.csv": [
        "ID,loc",
        "30,Alpha,Flat,1,2,3",
        "31,,Flat,1,,3",
        "32,Alpha,Flat,1,2,3,4",
    ],
    "sample.csv": ["ID,price", "30"],
    "notes.csv": ["1,2"],
}

EDGE_CASE_TABLES = {
    "housing_train": [
        (-(2**63), "Alpha", "Flat", 2.0, 1.0, 1.0, 100.0),
        (-5, "Alpha", "Mansion", 5.0, 4.0, 6.0, 900.0),
        (0, "alpha", "Flat", 2.0, 2.0, None, 300.0),
        (4, None, "Flat", 3.0, 1.0, 2.0, 200.0),
        (5, "Gamma", None, None, 2.0, 1.0, 400.0),
        (6, "Beta", "Villa", 1.0, nan, inf, 150.0),
        (7, "Beta_East", "Flat", -0.0, 1.5, -inf, 300.0),
        (8, "Beta", "East_Flat", 0.0, 2.5, 20.0, 300.0),
        (9, "", " ", -1.0, 1.0, 1.0, 0.0),
        (10, "nan", "NA", 33.0, 1.0, 1.0, -50.0),
        (11, 'a "b", c\\', "x`y.z", 1e7, 0.0005, 1.0, 1e9),
        (12, "two\nlines", "cr\rlf\r\n", -1.0, 3.0, 1.0, nan),
        (13, "🏠", "Ｖilla", 10.0, 1.0, 1.0, inf),
        (14, "Ｖ", "🏠", 9.0, 1.0, 1.0, None),
        (15, None, None, None, None, None, 250.5),
        (16, "Alpha", "Flat", 2.0, 1.0, 1.0, 120.0),
        (2**63 - 3, " Alpha ", "Flat", 2.0, 1.0, 1.0, 0.1 + 0.2),
        (2**63 - 2, "Alpha", "Flat", 2.0, 1.0, 1.0, 180.0),
        (2**63 - 1, "Gamma", "Mansion", 5.0, 3.0, 2.0, 700.0),
    ],
    "housing_test": [
        (4, "Alpha", "Flat", 4.0, 3.0, 2.0),
        (100, "Delta_East", "Mansion", 1.0, 1.0, 1.0),
        (101, "Delta", "Yurt", 77.0, 78.0, 79.0),
        (102, None, None, nan, None, inf),
        (103, "Alpha", "Flat", 4.0, 3.0, 2.0),
    ],
    "sample_submission": [(4, 0.0), (100, None), (100, 0.0), (999, 0.0), (999, 0.0)],
    "csv_lines": [
        (1000 * file_no + line_no, name, text)
        for file_no, (name, lines) in enumerate(_CSV_LINES.items())
        for line_no, text in enumerate(lines)
    ],
    "listing_feed": [
        (
            1,
            4,
            make_timestamp(9),
            make_timestamp(9),
            "Alpha",
            "Flat",
            2.0,
            1.0,
            1.0,
            110.0,
        ),
        (
            2,
            4,
            make_timestamp(2, 23),
            make_timestamp(10),
            "Beta",
            "Flat",
            3.0,
            1.0,
            1.0,
            120.0,
        ),
        (3, 4, None, make_timestamp(10), "Gamma", "Flat", 3.0, 1.0, 1.0, 130.0),
        (
            4,
            5,
            make_timestamp(3),
            make_timestamp(11),
            "Gamma",
            "Villa",
            1.0,
            1.0,
            1.0,
            140.0,
        ),
        (5, 5, make_timestamp(3), make_timestamp(11), None, "", nan, inf, None, None),
        (6, 500, None, make_timestamp(12), "Nowhere", "Yurt", -0.0, 1.0, 1.0, 150.0),
        (7, None, make_timestamp(3), make_timestamp(12), "", None, 77.0, 1.0, 1.0, nan),
        (8, None, None, make_timestamp(12), "nan", "NA", 33.0, 1.0, 1.0, 1.0),
        (7, None, make_timestamp(3), make_timestamp(12), "", None, 77.0, 1.0, 1.0, nan),
        (
            1,
            4,
            make_timestamp(9),
            make_timestamp(9),
            "Alpha",
            "Flat",
            2.0,
            1.0,
            1.0,
            110.0,
        ),
    ],
    "model_runs": [
        (1, make_timestamp(1), "slow_boost", "pruned", "KFold", 2, 2, "rmse"),
        (2, make_timestamp(1), "leaf_boost", None, "train_test_split", 1, None, "mae"),
        (3, make_timestamp(1), "forest", None, "train_test_split", 1, None, None),
        (4, make_timestamp(1), "fast_boost", "pruned", "KFold", 3, 0, "rmse"),
        (5, make_timestamp(1), "fast_boost", "pruned", "KFold", 0, 100_000, "rmse"),
    ],
    "past_predictions": [
        (1, 1, 10, "valid", "Alpha", 100.0, 100.25),
        (1, 1, 11, "valid", None, 0.0, -5.0),
        (1, 2, 12, "valid", "alpha", -10.0, -10.7),
        (1, 2, 10, "fit", "Alpha", 100.0, 90.0),
        (1, 2, 13, "valid", "Alpha", nan, 90.0),
        (1, 2, 14, "Valid", "Alpha", 1.0, 90.0),
        (1, 1, 20, "test", "Alpha", None, -30.0),
        (1, 2, 20, "test", "Alpha", None, 50.0),
        (1, 2, 20, "test", "Alpha", None, 50.0),
        (1, 1, 21, "test", None, None, inf),
        (2, 1, 10, "valid", "Alpha", 0.0, 7.0004),
        (3, 1, 10, "valid", "Alpha", 0.0, 7.0001),
        (4, 1, 10, "valid", "Alpha", 5.0, 6.0),
        (4, 2, 11, "valid", "Alpha", 5.0, None),
        (99, 1, 10, "valid", "Alpha", 5.0, 6.0),
        (1, 1, 10, "valid", "Alpha", 100.0, 100.25),
    ],
    "eval_curves": [
        *(
            (1, 1, i, "rmse", score)
            for i, score in enumerate([9.0, 8.0, 8.0, 8.5, 1.0], 1)
        ),
        *(
            (1, 2, i, "rmse", score)
            for i, score in [(1, 9.0), (7, 8.0), (8, nan), (12, 8.0)]
        ),
        (1, 1, 2, "rmse", 8.0),
        (1, 1, 1, "RMSE", 0.0),
        (1, 3, 1, "rmse", None),
        *((2, 1, i, "mae", score) for i, score in [(1, 3.0), (500, 4.0), (900, -inf)]),
        (3, 1, 1, "rmse", 1.0),
        *((4, 1, i, "rmse", score) for i, score in enumerate([3.0, 2.0, 2.0, 1.0], 1)),
        *(
            (5, 1, i, "rmse", score)
            for i, score in [(9, 1.0), (70_000, 2.0), (140_000, 1.5)]
        ),
        (5, 1, 2**31 - 1, "rmse", 0.5),
        (99, 1, 1, "rmse", 1.0),
    ],
    "fold_importances": [
        *((1, 1, f"feature_{i}", float(i % 4)) for i in range(45)),
        (1, 2, "feature_1", 0.1 + 0.2),
        (1, 2, "feature_5", 0.3),
        (1, 2, "feature_5", 0.3),
        (1, 3, "Feature_1", nan),
        (2, 1, "feature_1", 0.0),
        (2, 1, "only_here", None),
        (3, 1, "feature_1", 3000.0),
        (3, 1, "🏠", -1.0),
    ],
}

# Zero-variance listings: the degenerate case for ranking, scaling and correlation.
CONSTANT_VALUE_TABLES = {
    "housing_train": [
        (listing_id, "Alpha", None, 0.1, None, 3.0, 0.7) for listing_id in range(11)
    ],
    "housing_test": [(20, None, None, 5.0, 2.0, None)],
}
