"""The document representation shared by all operators, and expressions for words and lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SIGN_BIT = -(1 << 63)
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Corpus:
    """A document table whose input columns are renamed by position to avoid name collisions.

    `rows` also has a non-null `text` column and `doc`, a 16-byte key that identifies an (id, text)
    pair and sorts in document order.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(cls, docs: DataFrame, id_col: str, text_col: str) -> Corpus:
        renamed = cls(
            docs.toDF(*map(_input_name, range(len(docs.columns)))), docs.columns
        )
        text = F.coalesce(renamed.input(text_col).cast("string"), F.lit(""))
        doc_key = _document_key(renamed.input(id_col).cast("bigint"), text)
        return cls(
            renamed.rows.withColumns({"doc": doc_key, "text": text}), renamed.names
        )

    def input(self, name: str) -> Column:
        """Return the first input column with the given original name."""
        if name not in self.names:
            raise ValueError(f"the table has no column {name!r}")
        return F.col(_input_name(self.names.index(name)))

    def as_bytes(self) -> DataFrame:
        """Select each row's `doc` key and its UTF-8 encoded text as `data`."""
        return self.rows.select("doc", F.col("text").cast("binary").alias("data"))

    def restore(self, df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
        """Select the original columns. `outputs` replace same-named columns or are appended."""
        pending = {name.lower(): expr.alias(name) for name, expr in outputs.items()}
        output_names, columns = set(pending), []
        for index, name in enumerate(self.names):
            if name.lower() not in output_names:
                columns.append(F.col(_input_name(index)).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()))
        return df.select(*columns, *pending.values())


def _input_name(number: int) -> str:
    return f"input_{number}"


def _document_key(doc_id: Column, text: Column) -> Column:
    id_bits = F.coalesce(doc_id, F.lit(_MAX_ID)).bitwiseXOR(_SIGN_BIT)
    null_flag = F.when(doc_id.isNull(), _SIGN_BIT).otherwise(0)
    tiebreaker = F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseOR(null_flag)
    return F.unhex(
        F.concat(*(F.lpad(F.hex(part), 16, "0") for part in (id_bits, tiebreaker)))
    )


def extract_doc_id(doc_key: Column) -> Column:
    """Extract the original id from a document key."""
    id_bits = F.conv(F.hex(F.substring(doc_key, 1, 8)), 16, -10).cast("bigint")
    return F.when(
        F.substring(doc_key, 9, 1) < F.lit(b"\x80"), id_bits.bitwiseXOR(_SIGN_BIT)
    )


def join_results(
    texts: DataFrame,
    results: DataFrame,
    on: str | list[str] = "doc",
    how: str = "inner",
) -> DataFrame:
    """Join results to their texts with a sort-merge join, relying on AQE to handle skewed keys.

    Results grow with the corpus and are stored compressed, so they are never broadcast.
    """
    return texts.join(results.hint("merge"), on, how)


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst may inline a regular column's expression into a later filter, or into a higher-order
    function, where it would run once per element. It never inlines through a generator.
    """
    packed = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    df = df.withColumn("bound", packed).drop(*exprs)
    return df.select("*", F.inline_outer(F.array("bound"))).drop("bound")


def split_words(text: Column) -> Column:
    """Split text into an array of whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty text has one empty line."""
    return F.split(text, "\n")


def collapse_white_space(text: Column) -> Column:
    """Replace every run of whitespace with a single space."""
    # Most runs are already a single space, so skipping them saves most of the work.
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices."""

    def filter_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines through a one-element array so the text is split once, not once per line.
    return F.transform(F.array(split_lines(text)), filter_lines)[0]
