"""Line-level deduplication by exact match or an edit distance of one.

Near duplicates are found with a deletion-neighborhood join. A line has twice as many variants as
characters, so candidates are first pruned by applying the same technique to larger segments. Two
lines one edit apart are identical outside the half containing the edit, and outside the block of
that half containing it. Such a segment is a `core`, and the hash of the surrounding text is its
`context`. A core with a unique context cannot match, so variants are generated only for cores
whose context is shared with another line.

Segment boundaries are based on the shorter line of a pair. Every line is therefore split twice:
once as is, and once assuming that the core contains one `extra` character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.corpus import (
    WHITE_SPACE,
    Corpus,
    with_columns_evaluated_once,
    join_results,
    split_lines,
    remove_lines,
)
from rooftree.llm.salting import (
    replicate_per_salt,
    add_salt,
    salt_bitmask,
    with_group_aggregates,
)
from rooftree.llm.staging import StagingArea, scratch_space, store

# Context hashes of a line's halves, indexed by 2 * extra + side. Together they identify the line.
_HALF_COLS = [f"half_{number}" for number in range(4)]


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_near_length: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line that is within `max_edits` (0 or 1) of an earlier line of the input.

    An edit inserts, deletes or replaces one character. Lines are ordered by document, then by line
    number, and compared with surrounding whitespace trimmed. Lines shorter than `min_near_length`
    characters must match exactly. Returns each row with its deduplicated text, `n_lines`, and
    `removed_lines`, the zero-based numbers of the removed lines in ascending order.

    Blank lines are always kept, and a null or empty text counts as one blank line. Null ids sort
    last. Rows with the same id and text are not deduplicated against each other and get the same
    result. Other ties, long texts, empty tables and extra columns follow package conventions.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    corpus = Corpus.of(docs, id_col, text_col)
    with scratch_space(docs.sparkSession) as staging:
        lines = add_salt(staging.store(_hash_lines(corpus.rows)), "place")
        aggregates = (
            F.min("place").alias("first"),
            F.count("*").alias("n_copies"),
            salt_bitmask(),
        )
        distinct_lines = staging.store(
            lines.groupBy(*_HALF_COLS, "length").agg(*aggregates)
        )
        occurrences = lines.join(
            replicate_per_salt(distinct_lines.filter("n_copies > 1")),
            [*_HALF_COLS, "salt"],
        )
        duplicates = occurrences.filter("place != first").select("place")
        if max_edits:
            duplicates = duplicates.union(
                _find_near_duplicate_lines(
                    distinct_lines, corpus.rows, min_near_length, staging
                )
            )
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("removed")
        removed_lines = store(
            duplicates.select("place.*").groupBy("doc").agg(line_numbers)
        )

    text = F.col("text")
    line_numbers = F.col("removed")
    return corpus.restore(
        join_results(corpus.rows, removed_lines, how="left"),
        {
            text_col: F.when(line_numbers.isNull(), text).otherwise(
                remove_lines(text, line_numbers)
            ),
            "n_lines": F.size(split_lines(text)).cast("bigint"),
            "removed_lines": F.coalesce(line_numbers, F.array().cast("array<int>")),
        },
    )


def _hash_lines(rows: DataFrame) -> DataFrame:
    lines = rows.select(
        "doc", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    )
    lines = with_columns_evaluated_once(lines, line=_trim_line(F.col("line")))
    lines = with_columns_evaluated_once(lines, length=F.length("line")).filter(
        "length > 0"
    )
    contexts = [
        _half(F.lit(i))["context"].alias(name) for i, name in enumerate(_HALF_COLS)
    ]
    return lines.select(F.struct("doc", "line_no").alias("place"), "length", *contexts)


def _find_near_duplicate_lines(
    distinct_lines: DataFrame, rows: DataFrame, min_length: int, staging: StagingArea
) -> DataFrame:
    """Return the position (`place`) of each first occurrence one edit away from an earlier line."""
    contexts = F.posexplode(F.array(*_HALF_COLS)).alias("half", "context")
    halves = distinct_lines.select(F.col("first").alias("place"), "length", contexts)
    halves = halves.withColumn("extra", F.shiftright("half", 1))
    halves = _filter_shared_context(
        halves.filter(F.expr("length - extra") >= min_length)
    )
    candidates = staging.store(
        _fetch_lines(staging.store(halves.select("place.*", "half")), rows)
    )

    cores = candidates.withColumn("length", F.length("line"))
    cores = cores.select("place", F.inline(F.transform("halves", _half)))
    blocks = staging.store(_blocks(cores))
    variants = _hash_deletion_variants(
        staging.store(_filter_shared_context(blocks).select(*blocks.columns))
    )
    # Lines sharing a variant are all within one edit, so comparing with the earliest is sufficient.
    matches = with_group_aggregates(
        add_salt(variants, "place"),
        ["variant"],
        F.col("n_lines") > 1,
        earlier=F.min("place"),
        n_lines=F.count("*"),
    )
    pairs = matches.filter("earlier < place").select(
        "place", "earlier", "before", "after"
    )
    return _verify_pairs(pairs.dropDuplicates(["place", "earlier"]), candidates).select(
        "place"
    )


def _verify_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep pairs whose cores are within one edit and whose surrounding text is identical.

    Computing the edit distance on full lines would be quadratic in line length.
    """
    prefix_len = F.col("before")
    suffix_len = F.col("after")
    cores = []
    context_texts = []
    for side in ("place", "earlier"):
        line = F.col(f"{side}_line")
        pairs = pairs.join(
            candidates.select("place", "line").toDF(side, f"{side}_line"), side
        )
        cores.append(
            F.substr(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        )
        context_texts.append(
            F.concat(F.left(line, prefix_len), F.right(line, suffix_len))
        )
    return pairs.filter(
        (context_texts[0] == context_texts[1]) & (F.levenshtein(*cores) <= 1)
    )


def _filter_shared_context(cores: DataFrame) -> DataFrame:
    """Keep cores whose context occurs more than once, and at least once with `extra` = 0."""
    aggregates = {"n_cores": F.count("*"), "least_extra": F.min("extra")}
    is_shared = F.expr("n_cores > 1 AND least_extra = 0")
    return with_group_aggregates(
        add_salt(cores, "place"), ["context"], is_shared, **aggregates
    )


def _fetch_lines(halves: DataFrame, rows: DataFrame) -> DataFrame:
    """Fetch the trimmed text of each line referenced in `halves`."""
    lines = halves.groupBy("doc", "line_no").agg(F.collect_list("half").alias("halves"))
    line_refs = lines.groupBy("doc").agg(
        F.collect_list(F.struct("line_no", "halves")).alias("wanted")
    )
    texts = join_results(rows.select("doc", "text").dropDuplicates(["doc"]), line_refs)

    def extract_line(line_ref: Column) -> Column:
        position = F.struct("doc", line_ref["line_no"].alias("line_no"))
        line = _trim_line(F.col("lines")[line_ref["line_no"]])
        return F.struct(
            position.alias("place"),
            line_ref["halves"].alias("halves"),
            line.alias("line"),
        )

    return with_columns_evaluated_once(texts, lines=split_lines(F.col("text"))).select(
        F.inline(F.transform("wanted", extract_line))
    )


def _blocks(cores: DataFrame) -> DataFrame:
    """Split each core into blocks of roughly sqrt(core length) characters."""
    cores = with_columns_evaluated_once(cores, size=F.length("core") - F.col("extra"))
    size = F.col("size")
    block_size = F.sqrt(size).cast("int") + 1

    def build_block(start: Column) -> Column:
        end = F.least(start + block_size, size)
        segment = _part(F.col("context"), F.col("core"), start, end, F.col("extra"))
        return _with_core_offsets(
            segment, F.col("before") + start, F.col("after") + size - end
        )

    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), block_size)
    return cores.select("place", F.inline(F.transform(starts, build_block)))


def _hash_deletion_variants(cores: DataFrame) -> DataFrame:
    """Hash each line's variants, deleting zero or one character at every position in its core."""
    core, extra = F.col("core"), F.col("extra")

    def hash_deletions(n_chars: int) -> Column:
        def hash_variant(pos: Column) -> Column:
            return F.xxhash64(
                "context", F.left(core, pos), F.substr(core, pos + n_chars + 1)
            )

        positions = F.sequence(F.lit(0), F.length(core))
        return F.transform(
            F.slice(positions, 1, F.length(core) + 1 - n_chars), hash_variant
        )

    # A line treated as the longer side of a pair must have one character deleted.
    variants = F.when(
        extra == 0, F.concat(hash_deletions(1), hash_deletions(0))
    ).otherwise(hash_deletions(1))
    return cores.select(
        "place", "before", "after", F.explode(variants).alias("variant")
    )


def _half(number: Column) -> Column:
    extra = F.shiftright(number, 1)
    is_right = number.bitwiseAND(1) == 1
    size = F.col("length") - extra
    midpoint = F.shiftright(size, 1)
    start = F.when(is_right, midpoint).otherwise(0)
    end = F.when(is_right, size).otherwise(midpoint)
    segment = _part(F.xxhash64(size, is_right), F.col("line"), start, end, extra)
    return _with_core_offsets(segment, start, size - end)


def _part(
    context: Column, text: Column, start: Column, end: Column, extra: Column
) -> list[Column]:
    context_hash = F.xxhash64(
        context, F.left(text, start), F.substr(text, end + extra + 1)
    )
    core = F.substr(text, start + 1, end + extra - start)
    return [context_hash.alias("context"), core.alias("core"), extra.alias("extra")]


def _with_core_offsets(
    segment: list[Column], prefix_len: Column, suffix_len: Column
) -> Column:
    """Return the segment as a struct, with the character counts before and after the core."""
    return F.struct(*segment, prefix_len.alias("before"), suffix_len.alias("after"))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))
