"""Finding benchmark items in documents by SimHash, with built-in functions only.

A window is as many consecutive words of a document as an item has. Its SimHash is cut into blocks and looked
up in a multi-index of the items' fingerprints: two fingerprints within the radius have a block that differs
in at most `radius // BLOCKS` bits, and the index lists every such variant of every block. Candidates within
the radius are verified by the weighted Jaccard similarity of their shingles, in which a shingle weighs as
much as it has characters, since long words are rare and tell more.

A window is fingerprinted unless its weight of benchmark shingles is provably too low to pass verification.
That spares nearly all of a clean corpus, which is read once and not shuffled.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    bit_count,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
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
from callblotter.plans.evaluation import with_columns_once
from callblotter.plans.sizing import BROADCAST_LIMIT_BYTES, measure_size_bytes
from callblotter.plans.workspace import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 6

# At a similarity of 0.8 fingerprints are 10 bits apart on average, with a standard deviation of 3.
RADIUS = 17


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Each `doc_id` and `item_id` that match, with `start`, `n_words`, `distance` and `similarity` of the best window.

    A window matches if its fingerprint is within `radius` bits of the item's and its `width`-word shingles have
    at least that `similarity`. Case and punctuation don't count, and `start` is in words. Of equally good
    windows the first is reported. An item with fewer words than a shingle matches only verbatim.

    Null texts and texts without words match nothing, on either side. A document shorter than an item is one
    window, reported with the item's `n_words`. Texts of any length are read whole. Rows with one id, null included,
    are reported together. Other columns are ignored; if either table is empty, so is the result.
    """
    items = benchmark.select(
        "item_id", normalised_words(clean_text()).alias("words")
    ).distinct()
    items = checkpoint(
        _with_simhash(
            items.withColumn("n_words", F.size("words")).filter("n_words > 0"), width
        )
    )
    words = with_columns_once(
        docs.select("doc_id", clean_text()), words=normalised_words(col("text"))
    ).drop("text")
    windows = _with_simhash(
        _find_candidate_windows(words, items, width, similarity, broadcast_limit), width
    )

    probes = windows.select(
        "*", posexplode(_blocks(col("fingerprint"))).alias("block", "bits")
    )
    near = join_lookup_by_size(
        probes,
        checkpoint(_build_multi_index(items, radius)),
        ["n_words", "block", "bits"],
        "inner",
    )
    difference = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    is_within_reach = transform(
        _blocks(difference), lambda bits: bit_count(bits) <= radius // BLOCKS
    )
    is_first_meeting = array_position(is_within_reach, True) == col("block") + 1
    candidates = near.withColumn("distance", bit_count(difference)).filter(
        (col("distance") <= radius) & is_first_meeting
    )

    item_sets = items.select(
        "item_id",
        "n_words",
        col("fingerprint").alias("item_fingerprint"),
        col("shingles").alias("item_shingles"),
    )
    shared = _shingle_weight(array_intersect("shingles", "item_shingles"))
    exact = with_columns_once(
        join_lookup_by_size(
            candidates, item_sets, ["n_words", "item_fingerprint"], "inner"
        ),
        similarity=shared / _shingle_weight(array_union("shingles", "item_shingles")),
    )
    window = struct("start", "n_words", "distance", "similarity")
    best = min_by(window, struct(-col("similarity"), window)).alias("best")
    matches = (
        exact.filter(col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(best)
    )
    return matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows, unchanged, in whose text `find_benchmark_passages` finds nothing. Ids play no part."""
    keyed = docs.select(
        short_digest(clean_text()).alias("doc_id"), "text", struct("*").alias("row")
    )
    contaminated = checkpoint(
        find_benchmark_passages(keyed, benchmark, **options).select("doc_id").distinct()
    )
    return join_lookup_by_size(
        keyed.drop("text"), contaminated, ["doc_id"], "left_anti"
    ).select("row.*")


def _shingles(words: Column, width: int) -> Column:
    """The shingles in order, as texts. Fewer words than `width` are one shingle."""
    starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _shingle_weight(shingles: Column) -> Column:
    return aggregate(
        shingles, lit(0).cast("long"), lambda total, shingle: total + F.length(shingle)
    )


def _with_simhash(rows: DataFrame, width: int) -> DataFrame:
    """Replace `words` by their distinct `shingles` and 64-bit `fingerprint`: per bit, the shingles' weighted vote."""

    def ballot(shingle: Column) -> Column:
        return struct(
            xxhash64(shingle).alias("hash"), F.length(shingle).alias("weight")
        )

    def add_bit(fingerprint: Column, mask: Column) -> Column:
        def add_vote(total: Column, vote: Column) -> Column:
            return when(
                vote["hash"].bitwiseAND(mask) != 0, total + vote["weight"]
            ).otherwise(total - vote["weight"])

        is_set = aggregate("ballots", lit(0).cast("long"), add_vote) > 0
        return when(is_set, fingerprint.bitwiseOR(mask)).otherwise(fingerprint)

    sets = with_columns_once(
        rows, shingles=array_distinct(_shingles(col("words"), width))
    ).drop("words")
    voted = with_columns_once(sets, ballots=transform("shingles", ballot))
    masks = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    return with_columns_once(
        voted, fingerprint=aggregate(masks, lit(0).cast("long"), add_bit)
    ).drop("ballots")


def _block_bit_ranges() -> list[range]:
    return [
        range(64 * block // BLOCKS, 64 * (block + 1) // BLOCKS)
        for block in range(BLOCKS)
    ]


def _blocks(fingerprint: Column) -> Column:
    return array(
        *(
            shiftright(fingerprint, bits.start).bitwiseAND(2 ** len(bits) - 1)
            for bits in _block_bit_ranges()
        )
    )


def _build_multi_index(items: DataFrame, radius: int) -> DataFrame:
    """For each size and `item_fingerprint`, all `bits` of each `block` that a fingerprint in the radius may show."""

    def flips(length: int) -> Column:
        return lit(
            [mask for mask in range(2**length) if mask.bit_count() <= radius // BLOCKS]
        )

    distinct = items.select(
        "n_words", col("fingerprint").alias("item_fingerprint")
    ).distinct()
    blocks = distinct.select(
        "*", posexplode(_blocks(col("item_fingerprint"))).alias("block", "bits")
    )
    flips_by_block = array(*(flips(len(bits)) for bits in _block_bit_ranges()))
    flipped = blocks.withColumn("flip", explode(flips_by_block[col("block")]))
    return flipped.withColumn("bits", col("bits").bitwiseXOR(col("flip"))).drop("flip")


def _find_candidate_windows(
    words: DataFrame,
    items: DataFrame,
    width: int,
    similarity: float,
    broadcast_limit: int,
) -> DataFrame:
    """`doc_id`, `n_words`, `start` and `words` of the windows that share enough weight with an item of their size.

    The items' shingles are broadcast. If they exceed the limit, the items are taken in as many groups as it
    needs, each with a pass over the corpus. So are items that are too short for a full shingle.
    """
    anchors = items.select(
        "n_words",
        col("fingerprint").alias("item"),
        floor(_shingle_weight(col("shingles")) * similarity).alias("needed"),
        explode("shingles").alias("shingle"),
    ).select(
        "n_words",
        "item",
        "needed",
        xxhash64("shingle").alias("hash"),
        F.length("shingle").alias("weight"),
    )
    groups = max(1, math.ceil(2 * measure_size_bytes(anchors) / broadcast_limit))
    item_width = least("n_words", lit(width))
    widths = [row[0] for row in items.select(item_width).distinct().collect()] or [
        width
    ]
    passes = (
        _find_anchored_windows(
            words,
            anchors.filter((item_width == each) & (pmod("item", lit(groups)) == group)),
            each,
        )
        for each, group in itertools.product(widths, range(groups))
    )
    return reduce(DataFrame.unionByName, passes)


def _find_anchored_windows(
    words: DataFrame, anchors: DataFrame, width: int
) -> DataFrame:
    """One pass of `_promising_windows`.

    A document is cut into stretches of twice the item's size that overlap by half, so every window lies in the
    stretch in whose first half it starts. Only stretches with a hit are shuffled, however long the document is.
    """
    size, place = col("n_words"), col("place")
    places = words.withColumn("place", explode(indices(F.size("words") - width + 1)))
    shingle = concat_ws(" ", *(col("words")[place + step] for step in range(width)))
    hits = places.withColumn("hash", xxhash64(shingle)).join(broadcast(anchors), "hash")
    stretches = (
        hits.withColumn(
            "first", explode(array(place - place % size, place - place % size - size))
        )
        .filter("first >= 0")
        .withColumn("words", F.slice("words", col("first") + 1, 2 * size))
        .groupBy("doc_id", "item", "n_words", "needed", "first", "words")
        .agg(
            collect_set(struct((place - col("first")).alias("place"), "weight")).alias(
                "hits"
            )
        )
    )

    def is_promising(start: Column) -> Column:
        inside = F.filter(
            "hits", lambda hit: hit["place"].between(start, start + size - width)
        )
        return aggregate(
            inside, lit(0).cast("long"), lambda total, hit: total + hit["weight"]
        ) >= col("needed")

    room = greatest(F.size("words") - size + 1, (col("first") == 0).cast("int"))
    starts = F.filter(indices(least(size, room)), is_promising)
    return stretches.withColumn("start", explode(starts)).select(
        "doc_id",
        "n_words",
        (col("first") + col("start")).alias("start"),
        F.slice("words", col("start") + 1, size).alias("words"),
    )
