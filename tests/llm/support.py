"""Helpers for building small document tables. All texts are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that collide with the operators' output or internal columns, and one that needs quoting.
CONFLICTING_COLS = (
    "doc",
    "data",
    "salt",
    "bound",
    "input_0",
    "line",
    "host",
    "key",
    "root",
    "spans",
    "KEPT",
    "n_words",
    "n_removed",
    "n_shingles",
    "secrets",
    "licenses",
    "token_ids",
    "length",
    "a.b`c",
)


def make_random_text(seed, n_words, words_per_line=None, n_letters=26):
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"[:n_letters]
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_edge_case_rows():
    """Return (id, text) rows with nulls, duplicate ids and rows, special characters and long texts."""
    shared_text = make_random_text("shared", 90, 15)
    long_text = make_random_text("long", 60_000, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n\x0b\x0c "),
        (4, "one"),
        (5, shared_text),
        (5, shared_text),
        (5, make_random_text("tie", 70, 10)),
        (None, shared_text),
        (None, make_random_text("no id", 80, 20)),
        (None, None),
        (-(2**63), shared_text.replace(" ", " \t")),
        (2**63 - 1, shared_text.upper()),
        (-7, "Ünï cödé 日本語 🙂 \x00 \x1c  İK\n" * 30),
        (8, long_text),
        (9, f"{long_text[:200_000]}X{long_text[200_000:]}"),
        (10, "a" * 30_000),
        (11, make_random_text("twice", 60, 12)),
        (11, make_random_text("twice", 60, 12)),
    ]


def to_documents_table(rows):
    """Convert (id, text[, source]) rows to an Arrow table with the `documents` schema."""
    texts = [row[1] for row in rows]
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                [None if n % 3 else "en" for n in range(len(rows))], pa.string()
            ),
            "source": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame with a `row_no` index and conflicting extra columns."""
    table = to_documents_table(rows).append_column(
        "row_no", pa.array(range(len(rows)), pa.int64())
    )
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLS]
    return (
        spark.createDataFrame(table).repartition(3, "row_no").select("*", *extra_cols)
    )


def collect_in_order(df, n_rows):
    """Collect in input order, asserting one row per input and that extra columns are preserved."""
    rows = sorted(df.collect(), key=lambda row: row.row_no)
    assert [row.row_no for row in rows] == list(range(n_rows))
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == "extra" for row in rows for name in ("doc", "input_0", "a.b`c")
    )
    return rows


def write_documents(data_dir, rows, part="part-0"):
    (data_dir / "documents.parquet").mkdir(exist_ok=True)
    pq.write_table(
        to_documents_table(rows), data_dir / "documents.parquet" / f"{part}.parquet"
    )
    return str(data_dir)


def read_document_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(*(table[name].to_pylist() for name in ("doc_id", "text", "source")))
    )


def collect_by_id(df, *columns):
    return [tuple(row) for row in df.orderBy("doc_id").select(*columns).collect()]
