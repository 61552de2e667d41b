"""Licence detection by Dice similarity of word bigrams, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from ridelake.functions.values import evaluate_once
from ridelake.llm.documents import select_texts
from ridelake.llm.license_templates import TEMPLATES

_SENTENCE_BREAK_PATTERN = r"[\n.!?](?:(?<=\n)| ++(?=\p{Lu}))"
# A line that contains only whitespace or source code comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;-]*+\n"
# Variants of "licensed under", matched against normalised text.
_LICENSE_PREFIX_PATTERN = (
    r"\b(?:(?:this|the) (?:\S+ ){1,3}(?:is|are) |it is )?"
    r"(?:licensed|released|distributed|published|provided|(?:made )?available) under "
    r"(?:the terms of )?(?:the |an? )?"
)
_EPSILON = 1e-9
# Block stride as a multiple of the maximum run length. Blocks overlap by one maximum-length run.
_RUNS_PER_BLOCK = 4


def normalise(text: Column) -> Column:
    """Reduce text to lower-case, single-spaced alphanumeric words and standardise common phrases."""
    cleaned = regexp_replace(text, r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]++|(?<! ))", " ")
    normalised = replace(lower(trim(cleaned)), lit("licenc"), lit("licens"))

    def standardise_prefix(value: Column) -> Column:
        replaced = regexp_replace(value, _LICENSE_PREFIX_PATTERN, "licensed under ")
        return when(value.contains("under "), replaced).otherwise(value)

    return evaluate_once(normalised, standardise_prefix)


def extract_bigrams(text: Column) -> Column:
    """Return the distinct word bigrams of the normalised text."""
    return array_distinct(evaluate_once(_words(text), _pair_adjacent_words))


def match_license_passages(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``passage`` that matches a template, with its ``license`` and ``dice`` score.

    A passage is a sentence or line, a paragraph, or the whole text. It is assigned the licence of the most
    similar template if the score reaches ``threshold``, with ties broken by licence name. ``templates``
    are (licence, text) pairs. Use ``match_license_runs`` for matches that do not align with a passage.

    Bigram sets of sizes ``a`` and ``b`` can reach a coefficient ``t`` only if ``a / b`` lies between
    ``t / (2 - t)`` and its inverse. Templates are exploded over those sizes and broadcast-joined on size,
    so a passage is compared only with templates it could match, and only matches are shuffled.
    """
    min_ratio = _compute_min_size_ratio(threshold)
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates)
    vocabulary = _collect_vocabulary(template_bigrams)
    sizes = sequence(
        ceil(size("wording") * min_ratio), floor(size("wording") / min_ratio)
    )
    templates_by_size = template_bigrams.withColumn(
        "size", explode(sizes.cast("array<int>"))
    )

    def summarise_bigrams(bigrams: Column) -> Column:
        known_bigrams = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return struct(size(bigrams).alias("size"), known_bigrams.alias("known"))

    text = col("text")
    segments = concat(
        split(text, _SENTENCE_BREAK_PATTERN),
        split(text, _PARAGRAPH_BREAK_PATTERN),
        array(text),
    )
    passages = (
        select_texts(docs, id_col, text_col)
        .select("doc_id", explode(array_distinct(segments)).alias("passage"))
        .select(
            "doc_id",
            "passage",
            inline(
                array(evaluate_once(extract_bigrams(col("passage")), summarise_bigrams))
            ),
        )
        .filter(size("known") >= col("size") * min_ratio)
    )
    dice = (
        2 * size(array_intersect("known", "wording")) / (col("size") + size("wording"))
    )
    return (
        passages.join(broadcast(templates_by_size), "size")
        .withColumn("dice", dice)
        .filter(col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(
            min_by("license", struct(-col("dice"), "license")).alias("license"),
            F.max("dice").alias("dice"),
        )
    )


def match_license_runs(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each run of consecutive words that matches a template, ignoring passage boundaries.

    The schema is that of ``match_license_passages``, with the normalised words as ``passage``. A run starts
    at the template's first bigram or wherever the text begins to match it, and its length lies within
    the template's size bounds. It ends at the template's last bigram, at the end of the text, or at a
    word that diverges from the template. That word is included; otherwise the prefix of an unknown
    licence's notice would be a false positive for a known one.

    Related licences share most of their text, so a run is dropped if higher-ranked runs cover half of it.

    Texts are searched in overlapping blocks to keep the cost per word constant. A block is compared only
    with templates that share enough bigrams with it to match, and only matches are shuffled.
    """
    min_ratio = _compute_min_size_ratio(threshold)
    template_bigrams = _build_template_bigrams(
        docs.sparkSession, templates
    ).withColumns(
        {
            "shortest": ceil(size("wording") * min_ratio),
            "longest": floor(size("in_order") / min_ratio),
        }
    )
    vocabulary = _collect_vocabulary(template_bigrams)
    first_words = sorted({bigram.split(" ")[0] for bigram in vocabulary})
    max_run_length = template_bigrams.agg(F.max("longest")).first()[0] or 1
    stride = _RUNS_PER_BLOCK * max_run_length

    def find_known_bigrams(words: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return when(
                word.isin(first_words), concat(word, lit(" "), get(words, index + 1))
            )

        return array_distinct(
            F.filter(
                transform(words, build_bigram), lambda bigram: bigram.isin(vocabulary)
            )
        )

    def split_into_blocks(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            return evaluate_once(
                F.slice(words, offset + 1, stride + max_run_length + 2),
                lambda block: struct(
                    offset.alias("offset"),
                    block.alias("words"),
                    find_known_bigrams(block).alias("known"),
                ),
            )

        blocks = transform(sequence(lit(0), size(words) - 1, lit(stride)), build_block)
        return F.filter(blocks, lambda block: size(block["known"]) > 0)

    # A block's first word is only left context for its runs, so prepend an empty word to the text.
    padded_words = array_prepend(_words(col("text")), "")
    shared_bigrams = array_intersect("known", "wording")
    # Keep only the join row for the first shared bigram, so each block-template pair appears once.
    is_candidate = (get(shared_bigrams, 0) == col("bigram")) & (
        size(shared_bigrams) >= col("shortest")
    )
    runs = (
        select_texts(docs, id_col, text_col)
        .select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            inline(evaluate_once(padded_words, split_into_blocks)),
        )
        .withColumn("bigram", explode("known"))
        .join(
            broadcast(template_bigrams.withColumn("bigram", explode("wording"))),
            "bigram",
        )
        .filter(when(size("known") >= col("shortest"), is_candidate))
        .withColumn("pairs", _pair_adjacent_words(col("words")))
        .withColumn(
            "agrees",
            transform("pairs", lambda bigram: array_contains("wording", bigram)),
        )
        .select(
            "doc_id",
            "text_hash",
            "license",
            inline(_find_matching_runs(stride, threshold)),
        )
    )
    return _suppress_overlapping_runs(runs)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all ``licenses`` and the best match (``license``, ``dice``, ``passage``) per ``doc_id``.

    Combines ``match_license_passages`` and ``match_license_runs``. Matches are ranked by highest Dice
    score, then licence name, then passages before runs, then passage text. A document with no match,
    such as a null or empty one, has no licences and a null best match. Rows that share an id, including
    null, count as one document. Empty input gives empty output. Texts are never truncated, and other
    columns are ignored regardless of their names.
    """
    passages = match_license_passages(
        docs, templates, threshold=threshold, id_col=id_col, text_col=text_col
    )
    runs = match_license_runs(
        docs, templates, threshold=threshold, id_col=id_col, text_col=text_col
    )
    all_doc_ids = select_texts(docs, id_col, text_col).select("doc_id")
    sort_key = when(
        isnotnull("dice"), struct(-col("dice"), "license", "is_run", "passage", "dice")
    )
    return (
        passages.withColumn("is_run", lit(False))
        .unionByName(runs.withColumn("is_run", lit(True)))
        .unionByName(all_doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.min(sort_key).alias("best"),
        )
        .select("doc_id", "licenses", "best.license", "best.dice", "best.passage")
    )


def _find_matching_runs(stride: int, threshold: float) -> Column:
    """Return the runs that start in the first ``stride`` words of a row's block and match its template."""
    bigrams = col("pairs")
    in_template = col("agrees")
    template = col("wording")
    indices = sequence(lit(0), size(bigrams) - 1)

    def is_run_start(index: Column) -> Column:
        return (
            index.between(1, stride)
            & in_template[index]
            & (~get(in_template, index - 1) | (bigrams[index] == template[0]))
        )

    def is_run_end(index: Column) -> Column:
        is_last = (bigrams[index] == element_at("in_order", -1)) | (
            index == size(bigrams) - 1
        )
        return when(in_template[index], is_last).otherwise(get(in_template, index - 1))

    def find_runs_from(start: Column, ends: Column) -> Column:
        def compute_dice(end: Column) -> Column:
            return evaluate_once(
                array_distinct(F.slice(bigrams, start + 1, end - start + 1)),
                lambda run: 2
                * size(array_intersect(run, template))
                / (size(run) + size(template)),
            )

        def is_match(end: Column) -> Column:
            return (end - start + 1).between(col("shortest"), col("longest")) & (
                compute_dice(end) >= threshold
            )

        def build_run(end: Column) -> Column:
            return struct(
                (col("offset") + start).alias("start"),
                (col("offset") + end + 1).alias("end"),
                array_join(F.slice("words", start + 1, end - start + 2), " ").alias(
                    "passage"
                ),
                compute_dice(end).alias("dice"),
            )

        return transform(F.filter(ends, is_match), build_run)

    def find_all_runs(ends: Column) -> Column:
        return flatten(
            transform(
                F.filter(indices, is_run_start),
                lambda start: find_runs_from(start, ends),
            )
        )

    return evaluate_once(F.filter(indices, is_run_end), find_all_runs)


def _suppress_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Greedily select runs by score, then length, dropping any at least half covered by selected runs."""

    def select_run(selected: Column, run: Column) -> Column:
        def add_overlap(total: Column, other: Column) -> Column:
            overlap = least(run["end"], other["end"]) - greatest(
                run["start"], other["start"]
            )
            return total + greatest(overlap, lit(0))

        has_low_overlap = (
            2 * aggregate(selected, lit(0), add_overlap) < run["end"] - run["start"]
        )
        return when(has_low_overlap, array_append(selected, run)).otherwise(selected)

    window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_keys = [-col("dice"), col("start") - col("end"), "license"]
    ranked_runs = sort_array(
        collect_set(struct(*sort_keys, "start", "end", "passage", "dice"))
    )
    return (
        runs.withColumn("apart", col("start") >= max_previous_end)
        .withColumn("stretch", count_if("apart").over(window))
        .groupBy("doc_id", "text_hash", "stretch")
        .agg(ranked_runs.alias("rivals"))
        .select(
            "doc_id", inline(aggregate("rivals", F.slice("rivals", 1, 1), select_run))
        )
        .select("doc_id", "passage", "license", "dice")
    )


def _words(text: Column) -> Column:
    return split(normalise(text), " ")


def _pair_adjacent_words(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, index: concat_ws(" ", words[index], word))


def _compute_min_size_ratio(threshold: float) -> float:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return threshold / (2 - threshold) - _EPSILON


def _collect_vocabulary(template_bigrams: DataFrame) -> list[str]:
    return [
        bigram
        for (bigram,) in template_bigrams.select(explode("wording"))
        .distinct()
        .collect()
    ]


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    templates_json = json.dumps(
        [{"license": name, "wording": text} for name, text in templates]
    )
    rows = inline(
        from_json(lit(templates_json), "array<struct<license string, wording string>>")
    )
    bigram_cols = {
        "wording": extract_bigrams(col("wording")),
        "in_order": evaluate_once(_words(col("wording")), _pair_adjacent_words),
    }
    template_bigrams = (
        spark.range(1, numPartitions=1).select(rows).withColumns(bigram_cols)
    )
    return template_bigrams.filter(size("wording") > 0)
