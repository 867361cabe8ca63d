"""Recognising licences by the Dice coefficient over word bigrams, with built-in functions only.

A licence may be a whole file, a paragraph of a header, a line or a sentence, so all of these passages are
compared. It may also span several of them or lie inside one. So a template is also compared with every window of
as many words as it has, and with every run of lines and sentences up to the length that the size bound allows.

Two bounds choose what is worth comparing, and neither loses a match. Sets of sizes `a` and `b` reach at most
2 min(a, b) / (a + b). And a match can lack only so many of a template's bigrams, so it has one of any larger
number of them; the longest ones serve as these anchors. Only documents that have an anchor anywhere are cut into
passages, and windows and runs are cut only where enough of the template's bigrams stand together.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_sort,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from callblotter.llm.frames import (
    join_lookup_by_size,
    indices,
    normalised_words,
    short_digest,
    clean_text,
)
from callblotter.llm.license_templates import build_standard_templates
from callblotter.operators.joins import join_group_summary
from callblotter.plans.evaluation import with_columns_once
from callblotter.plans.sizing import BROADCAST_LIMIT_BYTES, measure_size_bytes
from callblotter.plans.workspace import checkpoint

DICE_PERCENT = 80

# What ends a paragraph (a line without letters or digits, as in a comment block), a line and a sentence.
_BOUNDARY_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, percent: int = DICE_PERCENT
) -> DataFrame:
    """For each row its `doc_id`, its best `license` with its `dice`, and all `licenses` found, in name order.

    `templates` has a `license` and a `text`, with any number of texts per licence. A licence is found if a
    passage has a Dice coefficient of at least `percent` with one of them, regardless of case and punctuation.
    A passage is the text, a paragraph, a line, a sentence, any window of the template's length, or any run of
    lines and sentences of at most (200 - `percent`) / `percent` times that length.
    Of equally good licences the one that sorts first is the best. Without any, `license` and `dice` are null.

    Null texts and texts of fewer than two words match nothing, and templates without a licence are ignored.
    Texts of any length are read whole. Repeated rows each get a row, and rows that share only their id, or have
    none, are judged apart. Other columns are ignored; no rows give no rows.
    """
    templates = (
        build_standard_templates(docs.sparkSession) if templates is None else templates
    )
    known = _with_bigrams(
        templates.select("license", clean_text().alias("passage")).dropna().distinct()
    )
    known = known.withColumn("template", xxhash64("bigrams", "length"))
    known = checkpoint(
        known.withColumnsRenamed({"bigrams": "expected", "length": "template_length"})
    )

    texts = docs.select("doc_id", clean_text()).withColumn(
        "digest", short_digest("text")
    )
    passes = (
        _candidates(texts, wanted, percent)
        for wanted in _batch_templates_for_broadcast(known, percent)
    )

    shared = F.size(array_intersect("bigrams", "expected"))
    compared = join_lookup_by_size(
        reduce(DataFrame.unionByName, passes), known, ["template"], "inner"
    )
    scored = with_columns_once(
        compared, dice=2 * shared / (F.size("bigrams") + F.size("expected"))
    )
    found = (
        scored.filter(col("dice") >= percent / 100)
        .groupBy("digest")
        .agg(
            min_by("license", struct(-col("dice"), "license")).alias("license"),
            F.max("dice").alias("dice"),
            array_sort(collect_set("license")).alias("licenses"),
        )
    )
    judged = join_group_summary(texts.drop("text"), found, ["digest"], "left")
    return judged.select(
        "doc_id", "license", "dice", coalesce("licenses", array()).alias("licenses")
    )


def _bigrams_in_order(words: Column) -> Column:
    return transform(
        indices(F.size(words) - 1),
        lambda at: concat(words[at], lit(" "), words[at + 1]),
    )


def _with_bigrams(rows: DataFrame) -> DataFrame:
    """Replace `passage` by its distinct `bigrams` and its `length` in bigrams, and drop the rows that have none."""
    words = col("words")
    split = with_columns_once(rows, words=normalised_words(col("passage"))).filter(
        F.size(words) > 1
    )
    sets = with_columns_once(
        split,
        bigrams=array_distinct(_bigrams_in_order(words)),
        length=F.size(words) - 1,
    )
    return sets.drop("passage", "words")


def _min_overlap(size: Column, percent: int) -> Column:
    """How many of a template's bigrams every match has."""
    return ceil(size * percent / (200 - percent)).cast("int")


def _batch_templates_for_broadcast(known: DataFrame, percent: int) -> list[DataFrame]:
    """Each `template`, its size and length with every `bigram` and `is_anchor`, in groups that fit into a broadcast.

    Every group costs a pass over the corpus. One holds whole templates with about 130,000 bigrams.
    """

    def longest_first(a: Column, b: Column) -> Column:
        return F.length(b) - F.length(a)

    size = col("template_size")
    ranked = known.withColumn("template_size", F.size("expected").cast("long")).select(
        "template",
        size,
        "template_length",
        posexplode(array_sort("expected", longest_first)).alias("at", "bigram"),
    )
    wanted = ranked.withColumn(
        "is_anchor", col("at") <= size - _min_overlap(size, percent)
    ).drop("at")
    groups = max(1, math.ceil(2 * measure_size_bytes(wanted) / BROADCAST_LIMIT_BYTES))
    group = pmod("template", lit(groups))
    return [broadcast(wanted.filter(group == number)) for number in range(groups)]


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Each text's `digest` with every `bigram` and its `place`."""
    words, place = col("words"), col("place")
    split = with_columns_once(texts, words=normalised_words(col("text")))
    places = split.select(
        "digest", "words", explode(indices(F.size(words) - 1)).alias("place")
    )
    return places.select(
        "digest",
        "place",
        concat(words[place], lit(" "), words[place + 1]).alias("bigram"),
    )


def _filter_anchored_texts(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """The distinct texts that hold any anchor."""
    anchored = checkpoint(
        _explode_bigrams(texts)
        .join(anchors, "bigram", "left_semi")
        .select("digest")
        .distinct()
    )
    return (
        join_lookup_by_size(texts, anchored, ["digest"], "left_semi")
        .select("digest", "text")
        .distinct()
    )


def _candidates(texts: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Each text's `digest` and the `bigrams` of each of its passages, with every `template` that passes the bounds."""
    anchors = wanted.filter("is_anchor")
    anchored = checkpoint(_filter_anchored_texts(texts, anchors))
    return _find_single_passage_candidates(anchored, anchors, percent).unionByName(
        _find_window_and_run_candidates(anchored, wanted, percent)
    )


def _find_single_passage_candidates(
    texts: DataFrame, anchors: DataFrame, percent: int
) -> DataFrame:
    """The candidates among whole texts, paragraphs, lines and sentences."""
    passages = array_distinct(
        concat(
            array("text"), *(F.split("text", border) for border in _BOUNDARY_PATTERNS)
        )
    )
    sets = _with_bigrams(texts.select("digest", explode(passages).alias("passage")))
    own_size = F.size("bigrams").cast("long")
    sizes_fit = 200 * least(own_size, "template_size") >= percent * (
        own_size + col("template_size")
    )
    anchored = sets.withColumn("bigram", explode("bigrams")).join(anchors, "bigram")
    return anchored.filter(sizes_fit).select("digest", "bigrams", "template").distinct()


def _find_candidate_regions(
    texts: DataFrame, wanted: DataFrame, percent: int
) -> DataFrame:
    """Each `digest` with the `stretches` in which a window or a run has enough of a `template` to match it.

    A hit is a place with one of the template's bigrams. A passage that starts from `earliest` to `first_hit` has
    enough hits once it includes `last_hit`, and may be `longest` bigrams long. No start lies in two stretches.
    """
    hits, at = col("hits"), col("at")
    needed = _min_overlap(col("template_size"), percent)
    gathered = (
        _explode_bigrams(texts)
        .join(wanted, "bigram")
        .groupBy("digest", "template", "template_size", "template_length")
        .agg(
            sort_array(collect_set("place")).alias("hits"),
            bool_or("is_anchor").alias("is_anchored"),
        )
        .filter(col("is_anchored") & (F.size(hits) >= needed))
    )
    bounded = (
        gathered.select("*", posexplode(hits).alias("at", "first_hit"))
        .withColumn("last_hit", get(hits, at + needed - 1))
        .withColumn(
            "longest",
            floor(col("template_length").cast("long") * (200 - percent) / percent).cast(
                "int"
            ),
        )
        .filter(col("last_hit") - col("first_hit") < col("longest"))
        .withColumn(
            "earliest",
            greatest(get(hits, at - 1), col("last_hit") - col("longest"), lit(-1)) + 1,
        )
    )
    stretch = struct(
        "template", "template_length", "longest", "earliest", "first_hit", "last_hit"
    )
    return bounded.groupBy("digest").agg(collect_list(stretch).alias("stretches"))


def _find_window_and_run_candidates(
    texts: DataFrame, wanted: DataFrame, percent: int
) -> DataFrame:
    """The candidates among windows of a template's length and runs of lines and sentences."""

    def first_word_marked(part: Column) -> Column:
        return transform(normalised_words(part), lambda _, at: at == 0)

    marks = flatten(
        transform(F.split("text", "|".join(_BOUNDARY_PATTERNS)), first_word_marked)
    )
    promising = join_group_summary(
        texts, _find_candidate_regions(texts, wanted, percent), ["digest"]
    )
    split = with_columns_once(
        promising,
        words=normalised_words(col("text")),
        borders=array_append(marks, True),
    )
    ordered = with_columns_once(split, in_order=_bigrams_in_order(col("words")))

    start = col("start")
    length = col("length")
    window = col("template_length")
    shortest = col("last_hit") - start + 1
    lengths = when(get("borders", start), sequence(shortest, "longest")).when(
        window >= shortest, array(window)
    )
    return (
        ordered.select("digest", "in_order", "borders", inline("stretches"))
        .withColumn("start", explode(sequence("earliest", "first_hit")))
        .withColumn("length", explode(lengths))
        .filter(
            (start + length <= F.size("in_order"))
            & ((length == window) | get("borders", start + length + 1))
        )
        .select(
            "digest",
            array_distinct(F.slice("in_order", start + 1, length)).alias("bigrams"),
            "template",
        )
    )
