"""Document quality filtering: text statistics and per-host boilerplate removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.corpus import (
    WORD_PATTERN,
    Corpus,
    with_columns_evaluated_once,
    join_results,
    split_lines,
    remove_lines,
    split_words,
)
from rooftree.llm.salting import replicate_per_salt, add_salt, salt_bitmask
from rooftree.llm.staging import scratch_space, store

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`.

    A text fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated windows. A line is boilerplate if it appears in
    more than `max_line_documents` and more than `max_line_percent` of its host's documents. A
    document is flagged `depleted` if boilerplate removal leaves fewer than `min_kept_words` words
    or less than `min_kept_percent` of its words.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 5
    max_line_percent: float = 1
    min_kept_words: int = 20
    min_kept_percent: float = 30


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove per-host boilerplate lines and flag documents that fail the quality rules.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace. The
    text column is replaced with the cleaned text, and the following columns are added, computed
    from the original text:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line of the same text
    - `n_repeat_words`: words in three-word windows that occur more than once in the text
    - `n_boilerplate_lines` and `n_boilerplate_words`: number of lines and words removed
    - `base_failed`, `depleted`, and `kept`, which is true if both other flags are false

    Documents with identical text count once per host, so duplicates do not cause their lines to
    be classified as boilerplate. IDs do not affect the result and may be null or duplicated. Null
    hosts form their own group. Null and empty texts have no words and fail the base rules. Blank
    lines are always preserved. Long texts, empty tables and extra columns follow the package
    conventions.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    host_hash = F.xxhash64(corpus.input(host_col).cast("string"))
    df = corpus.rows.withColumns({"host": host_hash, "content": F.xxhash64("text")})
    boilerplate = _find_boilerplate(df, rules)
    df = join_results(_with_statistics(df), boilerplate, ["doc", "host"], "left")

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_lost_words", F.lit(0))
    n_kept = n_words - n_removed
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    too_short = (n_kept < rules.min_kept_words) | (
        100 * n_kept < rules.min_kept_percent * n_words
    )
    depleted = (n_removed > 0) & too_short
    cleaned_text = F.when(
        n_removed > 0, remove_lines(F.col("text"), F.col("lost_lines"))
    )
    return corpus.restore(
        df,
        {
            text_col: cleaned_text.otherwise(F.col("text")),
            **{name: F.col(name) for name in STATISTICS},
            "n_boilerplate_lines": F.coalesce(F.array_size("lost_lines"), F.expr("0L")),
            "n_boilerplate_words": n_removed,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        },
    )


def _find_boilerplate(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line numbers and word counts for each affected (`doc`, `host`) pair."""
    n_documents = F.count_distinct("content")
    with scratch_space(df.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(df))
        host_counts = (
            add_salt(lines, "line")
            .groupBy("host")
            .agg(n_documents.alias("n_all"), salt_bitmask())
        )
        lines = add_salt(lines, "doc")
        line_counts = lines.groupBy("host", "line").agg(
            n_documents.alias("n_with"), salt_bitmask()
        )
        frequent = add_salt(
            line_counts.filter(F.col("n_with") > rules.max_line_documents), "line"
        )
        frequent = frequent.join(
            replicate_per_salt(host_counts).drop("salts"), ["host", "salt"]
        )
        frequent = frequent.filter(
            100 * F.col("n_with") > rules.max_line_percent * F.col("n_all")
        )

        boilerplate = lines.join(replicate_per_salt(frequent), ["host", "line", "salt"])
        boilerplate = boilerplate.select("doc", "host", "line_no", "n_words")
        agg_exprs = F.collect_list("line_no").alias("lost_lines"), F.sum("n_words")
        boilerplate = boilerplate.distinct().groupBy("doc", "host").agg(*agg_exprs)
        return store(boilerplate.toDF("doc", "host", "lost_lines", "n_lost_words"))


def _hash_lines(df: DataFrame) -> DataFrame:
    normalized = F.regexp_replace(F.lower("text"), "[0-9]+", "0")
    numbered_lines = F.posexplode(split_lines(normalized)).alias("line_no", "line")
    lines = with_columns_evaluated_once(
        df.select("doc", "host", "content", numbered_lines),
        words=split_words(F.col("line")),
    )
    line_columns = {"line": F.xxhash64("words"), "n_words": F.size("words")}
    return lines.withColumns(line_columns).filter("n_words > 0").drop("words")


def _with_statistics(df: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    df = with_columns_evaluated_once(df, words=split_words(text), lines=non_blank_lines)
    df = with_columns_evaluated_once(
        df,
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        windows=F.sort_array(_hash_windows(words)),
    )
    df = with_columns_evaluated_once(
        df, n_repeat_words=_count_repeated_words(F.col("windows"))
    )
    return df.withColumns({name: F.col(name).cast("bigint") for name in STATISTICS})


def _hash_windows(words: Column) -> Column:
    def hash_window(first_word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, REPEAT_WINDOW))
        return F.struct(
            F.xxhash64(first_word, *next_words).alias("hash"), start.alias("start")
        )

    n_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    return F.transform(F.slice(words, 1, n_windows), hash_window)


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated windows. `windows` must be sorted so duplicates are adjacent."""

    def is_repeated(window: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(windows, index + offset)["hash"] for offset in (-1, 1)
        )
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    starts = F.filter(windows, is_repeated)["start"]
    word_indices = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))
