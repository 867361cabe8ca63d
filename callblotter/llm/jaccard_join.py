"""Group near duplicates using an exact Jaccard similarity join over parity sketches.

1. Identical texts collapse into one node. Each node emits blocks of its sketch as signatures, and equal signatures
   form a bucket. Similar nodes are guaranteed to share a bucket, even after each is pruned from its largest ones.
2. Each node is verified against one leader, the most central node of its buckets. This connects a large cluster
   of near duplicates with one comparison per node.
3. The remaining candidates share a bucket but belong to different groups. These pairs are filtered, in tiles of
   bounded size, by set size and sketch Hamming distance. Each node's nearest candidates are verified first,
   followed by any others that are still in different groups.

Only candidate pairs that are already connected are skipped, so the groups match those of the full join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from callblotter.llm.arrays import build_list_array, build_shingle_sets, split_words
from callblotter.llm.frames import (
    Batches,
    join_lookup_by_size,
    map_text_chunks,
    short_digest,
    clean_text,
    with_text_results,
)
from callblotter.llm.parity_sketch import (
    BANDS,
    SKETCH_WORDS,
    PigeonholeBlocker,
    build_dense_sketches,
    count_spare_blocks,
)
from callblotter.operators.components import EDGES_PER_CHUNK, with_component
from callblotter.operators.joins import join_group_summary
from callblotter.operators.ranking import top_per_group
from callblotter.plans.evaluation import with_columns_once
from callblotter.plans.workspace import checkpoint

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TILE_SIDE = 1024
CLOSEST_FIRST = 8

# Shuffling a row costs about as much as comparing this many sketches.
_COMPARISONS_PER_ROW = 100


def find_near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size`, `digest` and `is_first` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are connected if their sets of
    `width`-word shingles, compared by 64-bit hashes, have a Jaccard similarity of at least `percent`.
    `component_id` is the smallest id in the connected component, and `component_size` is its row count.
    `is_first` marks the rows with that id, breaking ties between different texts by the smallest `digest`.

    A text shorter than `width` words has one shingle. A null or blank text has none and matches nothing. Texts are
    never truncated. Duplicate rows are preserved, and different texts with the same id are evaluated separately.
    `component_id` is null only if all ids in the group are null. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = docs.select("doc_id", clean_text()).withColumn(
        "digest", short_digest("text")
    )

    def count_shingles(chunk: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_build_shingles(chunk, width)[0]], ["n_shingles"]
        )

    labels = _label_candidate_texts(texts, width, percent)
    shingle_counts = with_text_results(texts, count_shingles, "n_shingles long").drop(
        "text"
    )
    labelled = checkpoint(
        join_group_summary(shingle_counts, labels, ["digest"], "left").withColumn(
            "label", coalesce("label", "digest")
        )
    )

    sort_key = struct(col("doc_id").isNull().alias("is_unnamed"), "doc_id", "digest")
    groups = (
        labelled.filter("n_shingles > 0")
        .groupBy("label")
        .agg(F.min(sort_key).alias("first"), count("*").alias("rows"))
    )
    representative = coalesce("first", sort_key)
    return join_group_summary(labelled, groups, ["label"], "left").select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        coalesce("rows", lit(1)).alias("component_size"),
        "digest",
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id per group. Texts without words are always kept."""
    duplicates = find_near_duplicate_groups(docs, width, percent).filter(
        "component_size > 1"
    )
    keep_flags = checkpoint(
        duplicates.select("doc_id", "digest", "is_first").distinct()
    )
    keyed = docs.select(
        "doc_id", short_digest(clean_text()).alias("digest"), struct("*").alias("row")
    )
    flagged = join_lookup_by_size(keyed, keep_flags, ["doc_id", "digest"])
    representatives = flagged.filter("is_first").dropDuplicates(["digest"])
    return (
        flagged.filter(col("is_first").isNull())
        .unionByName(representatives)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` once for each similar pair of distinct texts.

    Similarity is defined as in `find_near_duplicate_groups`. Each text is identified by its smallest id, and the
    smaller id of a pair comes first. `n` near duplicates can produce n(n - 1) / 2 pairs, so use this to inspect
    matches, not to group a corpus.
    """
    texts = docs.select("doc_id", clean_text()).withColumn(
        "digest", short_digest("text")
    )
    members, shingle_sets = _candidates(texts, width, percent)
    sketched = checkpoint(
        _attach_sketches(
            checkpoint(
                _find_unresolved_buckets(members, _init_singleton_labels(shingle_sets))
            ),
            shingle_sets,
        )
    )
    verified_pairs = _verify_pairs(
        _find_candidate_pairs(sketched, percent), shingle_sets, percent
    )
    doc_ids = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    pairs_with_ids = join_group_summary(
        join_group_summary(verified_pairs, doc_ids, ["digest"]),
        doc_ids.toDF("other_digest", "other_id"),
        ["other_digest"],
    )
    endpoints = array_sort(
        array(
            expr("(doc_id, digest)"),
            expr("(other_id AS doc_id, other_digest AS digest)"),
        )
    )
    distinct_pairs = pairs_with_ids.select(
        endpoints.alias("ends"), "jaccard"
    ).distinct()
    return distinct_pairs.selectExpr(
        "ends[0].doc_id AS doc_id", "ends[1].doc_id AS other_id", "jaccard"
    )


def _build_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return build_shingle_sets(split_words(pc.ascii_lower(texts)), width)


def _candidates(
    texts: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of buckets that may contain a similar pair, and their shingle sets.

    Buckets identify a text by a 64-bit `key`, which is cheaper to shuffle. Edges connect digests, so a key
    collision never merges unrelated texts.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent."
        )
    keyed = texts.select(xxhash64("text").alias("key"), "digest", "text")
    members = checkpoint(
        _prune_largest_buckets(checkpoint(_find_shared_buckets(keyed, width, percent)))
    )
    candidates = join_lookup_by_size(
        keyed, checkpoint(members.select("key").distinct()), ["key"], "left_semi"
    )
    return members, checkpoint(
        _with_shingle_sets(candidates.dropDuplicates(["digest"]), width)
    )


def _init_singleton_labels(shingle_sets: DataFrame) -> DataFrame:
    """Return initial labels that assign each text to its own group."""
    return shingle_sets.select("key", "digest", col("digest").alias("label"))


def _label_candidate_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the `digest` and group `label` of each text that has a candidate match."""
    members, shingle_sets = _candidates(texts, width, percent)
    labels = _merge_components(
        _init_singleton_labels(shingle_sets),
        _verify_pairs(_pair_with_leaders(members), shingle_sets, percent),
    )

    sketched = checkpoint(
        _attach_sketches(
            checkpoint(_find_unresolved_buckets(members, labels)), shingle_sets
        )
    )
    candidate_pairs = _find_candidate_pairs(sketched, percent)
    nearest_pairs = checkpoint(
        top_per_group(
            candidate_pairs, ["key"], ["distance", "partner"], CLOSEST_FIRST, "rank"
        )
    )
    labels = _merge_components(
        labels, _verify_pairs(nearest_pairs, shingle_sets, percent)
    )

    pending_keys = nearest_pairs.filter(col("rank") == CLOSEST_FIRST).select(
        "key", lit(True).alias("is_unfinished")
    )
    if not pending_keys.isEmpty():
        state = labels.select("key", col("label").alias("merged_label")).join(
            pending_keys, "key", "left"
        )
        is_unresolved = expr("b.is_unfinished AND a.merged_label != b.merged_label")
        remaining_pairs = _find_candidate_pairs(
            join_group_summary(sketched, state, ["key"]), percent, is_unresolved
        )
        labels = _merge_components(
            labels, _verify_pairs(remaining_pairs, shingle_sets, percent)
        )
    return labels.select("digest", "label")


def _find_shared_buckets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return (`bucket`, `key`) rows for buckets that contain more than one text.

    Two rows are enough to show that a bucket is shared. Any further rows from the same chunk are salted with their
    own `lane` to limit skew, so a hot bucket sends only two rows per chunk to a single task.
    """

    def emit_signatures(chunks: Batches) -> Batches:
        for chunk in chunks:
            keys, unique_indices = np.unique(chunk["key"].to_numpy(), return_index=True)
            text_indices, buckets = PigeonholeBlocker(percent).signatures(
                *_build_shingles(chunk["text"].take(unique_indices), width)
            )
            order = np.argsort(buckets)
            is_salted = np.zeros(len(buckets), bool)
            is_salted[order[2:]] = buckets[order[2:]] == buckets[order[:-2]]
            salts = pa.array(keys[text_indices], mask=~is_salted)
            yield pa.record_batch(
                [buckets, keys[text_indices], salts], ["bucket", "key", "lane"]
            )

    signatures = map_text_chunks(
        texts.select("key", "text"), emit_signatures, "bucket long, key long, lane long"
    )
    salted_window = Window.partitionBy("bucket", "lane")
    is_shared = col("lane").isNotNull() | (
        F.min("key").over(salted_window) != F.max("key").over(salted_window)
    )
    return (
        signatures.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .select("bucket", "key")
        .distinct()
    )


def _prune_largest_buckets(members: DataFrame) -> DataFrame:
    """Remove each text from its largest buckets, one per spare block. Such buckets are caused by boilerplate.

    A text's `centrality` is the total size of its buckets, which is highest for the original of many copies.
    """
    with_bucket_sizes = join_group_summary(
        members, members.groupBy("bucket").count(), ["bucket"]
    )
    band = pmod("bucket", lit(BANDS)).cast("int")
    rank_window = Window.partitionBy("key", "band").orderBy(desc("count"), "bucket")
    spare_blocks = lit([count_spare_blocks(band_index) for band_index in range(BANDS)])[
        col("band")
    ]
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_bucket_sizes.withColumn("band", band).withColumns(
        {
            "stays": row_number().over(rank_window) > spare_blocks,
            "centrality": F.sum("count").over(unbounded_window),
        }
    )
    return ranked.filter("stays").select("bucket", "key", "centrality")


def _with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def build_shingles_and_sketches(chunk: pa.Array) -> pa.StructArray:
        sizes, hashes = _build_shingles(chunk, width)
        sketches = build_list_array(
            np.full(len(sizes), SKETCH_WORDS),
            build_dense_sketches(sizes, hashes).ravel(),
        )
        return pa.StructArray.from_arrays(
            [build_list_array(sizes, hashes.view(np.int64)), sketches],
            ["shingles", "sketch"],
        )

    return with_text_results(
        texts, build_shingles_and_sketches, "shingles array<long>, sketch array<long>"
    ).drop("text")


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each `key` with one `partner`: the most frequent leader across its buckets."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "key")).alias("leader")
    )
    non_leaders = join_group_summary(members, leaders, ["bucket"]).filter(
        col("key") != col("leader.key")
    )
    pair_counts = non_leaders.groupBy("key", col("leader.key").alias("partner")).count()
    return pair_counts.groupBy("key").agg(
        F.max(struct("count", "partner"))["partner"].alias("partner")
    )


def _find_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    `members` is the bucket size, `main` is its largest group, and `outsiders` counts the members of other groups.
    """
    labelled = join_group_summary(
        members.select("bucket", "key"), labels.select("key", "label"), ["key"]
    )
    bucket_stats = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max(struct("count", "label"))["label"].alias("main"),
        )
    )
    return join_group_summary(
        labelled, bucket_stats.filter("outsiders > 0"), ["bucket"]
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge a `main` group's unresolved buckets when that is cheaper, since near misses share dozens of buckets."""
    cost = F.sum(col("outsiders").cast("double") + _COMPARISONS_PER_ROW).alias("work")
    sizes = struct(
        count("*").alias("members"),
        count_if(col("label") != col("main")).alias("outsiders"),
    )
    merged_buckets = (
        members.groupBy("main", "key", "label")
        .agg(cost)
        .groupBy("main")
        .agg(sizes.alias("pool"), F.sum("work").alias("work"))
        .filter(col("pool.members") <= col("work") / col("pool.outsiders"))
        .select("main", col("pool").withField("bucket", xxhash64("main")).alias("pool"))
    )
    target_bucket = coalesce("pool", struct("members", "outsiders", "bucket"))
    assignments = join_group_summary(members, merged_buckets, ["main"], "left").select(
        "main", "key", "label", target_bucket.alias("place")
    )
    return assignments.select("main", "key", "label", "place.*").distinct()


def _attach_sketches(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    sketches = shingle_sets.select(
        "key", size("shingles").cast("long").alias("size"), "sketch"
    )
    return join_group_summary(_merge_buckets(members), sketches, ["key"])


def _find_candidate_pairs(
    sketched: DataFrame, percent: int, extra_condition: Column | bool = True
) -> DataFrame:
    """Return `key`, `partner` and `distance` for cross-group pairs that pass the size and sketch filters.

    `key` is always outside the bucket's main group. `extra_condition` is an additional predicate on the
    partner (alias `a`) and the key (alias `b`).
    """

    def count_strips(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_SIDE)

    def assign_tiles(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        partitioned = df.withColumn(
            f"{partition_axis}_strip", pmod("key", count_strips(partition_axis))
        )
        return partitioned.withColumn(
            f"{replication_axis}_strip",
            explode(sequence(lit(0), count_strips(replication_axis) - 1)),
        )

    all_members = assign_tiles(sketched, "members", "outsiders").alias("a")
    non_main_members = assign_tiles(
        sketched.filter("label != main"), "outsiders", "members"
    ).alias("b")
    is_new_pair = expr("a.label = a.main OR a.label < b.label")
    hamming_distance = sum(
        bit_count(col("a.sketch")[i].bitwiseXOR(col("b.sketch")[i]))
        for i in range(SKETCH_WORDS)
    )
    distance_lower_bound = greatest(
        hamming_distance, F.abs(col("a.size") - col("b.size"))
    )
    is_candidate = distance_lower_bound * (100 + percent) <= (
        col("a.size") + col("b.size")
    ) * (100 - percent)
    pairs = all_members.join(
        non_main_members, ["bucket", "members_strip", "outsiders_strip"]
    )
    candidate_pairs = pairs.filter(is_new_pair & extra_condition & is_candidate)
    return candidate_pairs.select(
        "b.key", col("a.key").alias("partner"), distance_lower_bound.alias("distance")
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return `digest`, `other_digest` and the exact `jaccard` for pairs that meet the similarity threshold."""
    shingles = shingle_sets.select("key", "digest", "shingles")
    with_left_shingles = join_group_summary(
        pairs.select("key", "partner").distinct(), shingles, ["key"]
    )
    with_both_shingles = join_group_summary(
        with_left_shingles,
        shingles.toDF("partner", "other_digest", "other_shingles"),
        ["partner"],
    )
    overlaps = with_columns_once(
        with_both_shingles,
        shared=size(array_intersect("shingles", "other_shingles")).cast("long"),
    )
    intersection_size = col("shared")
    union_size = size("shingles") - col("shared") + size("other_shingles")
    verified_pairs = overlaps.filter(intersection_size * 100 >= union_size * percent)
    return verified_pairs.select(
        "digest", "other_digest", (intersection_size / union_size).alias("jaccard")
    )


def _merge_components(labels: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    """Merge the groups connected by `verified_pairs` and return the updated labels.

    Edges are coalesced into full chunks to minimise the number of passes.
    """
    edges = checkpoint(
        verified_pairs.drop("jaccard").union(
            labels.select("digest", "label").filter("digest != label")
        )
    )
    merged = with_component(
        labels, "digest", edges.coalesce(1 + edges.count() // EDGES_PER_CHUNK)
    )
    return checkpoint(merged.select("key", "digest", col("component").alias("label")))
