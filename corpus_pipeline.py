"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the `documents` schema with `n_chars` recomputed. Any other
columns are dropped, regardless of name. Null ids, languages and sources are preserved, null text is
treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.byte_bpe import BytePairCodec
from rooftree.llm.corpus import WORD_PATTERN, with_columns_evaluated_once
from rooftree.llm.jaccard_join import drop_near_duplicates
from rooftree.llm.line_dedup import remove_repeated_lines
from rooftree.llm.packing import pack_documents
from rooftree.llm.quality import apply_quality_rules
from rooftree.llm.queries import TOKENIZER_FILE, vocabulary_path
from rooftree.llm.secret_scan import scan_secrets
from rooftree.sources.folders import write_once
from rooftree.sources.tables import read_table
from rooftree.workspace import new_unique_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    return _to_documents(apply_quality_rules(docs).filter("kept"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Documents that had no words to begin with are kept. Duplicate rows retain the same lines.
    """
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", "lang", "source"))
    deduped_df = with_columns_evaluated_once(deduped_df, text=F.col("text"))
    return _to_documents(
        deduped_df.filter(
            (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster and deduplicate identical rows.

    A document with no words forms its own cluster.
    """
    return _to_documents(drop_near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets. Every row is kept, including duplicates."""
    return _to_documents(scan_secrets(docs), "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a 2,048-token sequence.

    Every row is packed, including duplicates. Empty text is encoded as just the end token.
    """
    codec = BytePairCodec.from_tokenizer_file(spark, vocabulary_path(TOKENIZER_FILE))
    chunks_df = pack_documents(docs, codec)
    return chunks_df.select(*chunks_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("jaccard_join", keep_one_per_class),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage writes Parquet to `<name>-<attempt>`, which the next stage reads. Output goes to
    `output_dir`, which defaults to a new directory in shared storage. Passing the `output_dir` of
    an interrupted run on the same documents resumes after the last completed stage.
    """

    def write_stage(stage: Callable, docs: DataFrame, path: str) -> None:
        stage(spark, docs, sf_dir).write.parquet(path)

    output_dir = output_dir or new_unique_dir(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = write_once(
            spark, f"{output_dir}/{name}", partial(write_stage, stage, df)
        )
        df = spark.read.parquet(stage_path)
    return df


def _to_documents(rows: DataFrame, text_col: str = "text") -> DataFrame:
    text = F.coalesce(text_col, F.lit(""))
    n_chars = F.length(text).cast("bigint").alias("n_chars")
    return rows.select("doc_id", text.alias("text"), "lang", "source", n_chars)
