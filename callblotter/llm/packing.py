"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

A document is split only if it is longer than a sequence. Piece lengths are bucketed into a histogram of at
most `SIZE_CLASSES` bins, from which `cutting_stock` plans how many sequences use each pattern. Pieces are
then ranked within their size class, and each rank maps to one slot in the plan.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from callblotter.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from callblotter.llm.cutting_stock import plan_bins
from callblotter.llm.frames import Batches, map_text_chunks, clean_text
from callblotter.llm.tokens import Encoder, load_tokenizer_definition
from callblotter.operators.ordered import ROWS_PER_BLOCK, with_running_aggregate
from callblotter.plans.workspace import checkpoint

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 2
SIZE_CLASSES = 512

_MIN_BLOCKS = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eod_token_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `ids`, `sequence_id`, `offset`.

    A document is encoded as its token ids followed by `eod_token_id`, and each token belongs to exactly one piece.
    `start` is the piece's position in its document and `offset` is its position in its sequence, which has no gaps.
    `ids_crc32` is the checksum of the ids as little-endian 32-bit integers. If `with_ids` is false, `ids` is omitted.

    A null or empty text is encoded as just `eod_token_id`, and a long text spans as many sequences as needed. Every
    row is packed, including duplicates and rows with a null id. If document ids are unique, the order of pieces
    within a size class depends only on their content. Other columns are ignored. Empty input returns no rows.
    """
    pieces = _tokenize_and_split(
        docs,
        load_tokenizer_definition(tokenizer_path),
        sequence_length,
        eod_token_id,
        with_ids,
    )
    salted = pieces.withColumn(
        "salt", when(col("is_repeat"), monotonically_increasing_id())
    ).drop("is_repeat")
    return _assign_to_sequences(checkpoint(salted), sequence_length).drop("salt")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_token_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, piece start `offsets` and `n_tokens` before padding.

    A sequence is padded to `sequence_length` unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    ids = concat(
        flatten("pieces.ids"), array_repeat(lit(pad_token_id), padding.cast("int"))
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
    )


def _tokenize_and_split(
    docs: DataFrame,
    definition: str,
    sequence_length: int,
    eod_token_id: int,
    with_ids: bool,
) -> DataFrame:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    encoder_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def split_into_pieces(chunks: Batches) -> Batches:
        for chunk in chunks:
            if "encoder" not in encoder_state.value:
                encoder_state.value["encoder"] = Encoder(
                    encoder_state.value["definition"]
                )
            offsets, ids = encoder_state.value["encoder"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eod_token_id).astype("<i4")
            doc_tokens = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-doc_tokens // sequence_length)
            doc_indices = counts_to_parent_indices(piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * sequence_length
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            checksums = np.fromiter(
                map(zlib.crc32, np.split(ids, counts_to_offsets(lengths)[1:-1])),
                np.int64,
            )
            is_duplicate = (
                pc.index_in(chunk["doc_id"], chunk["doc_id"]).to_numpy()[doc_indices]
                < doc_indices
            )
            pieces = pa.record_batch(
                [
                    chunk["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    checksums,
                    doc_tokens[doc_indices],
                    is_duplicate,
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "is_repeat"],
            )
            yield (
                pieces.append_column("ids", build_list_array(lengths, ids))
                if with_ids
                else pieces
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, is_repeat boolean"
    return map_text_chunks(
        docs.select("doc_id", clean_text()),
        split_into_pieces,
        schema + (", ids array<int>" if with_ids else ""),
    )


def _assign_to_sequences(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add `sequence_id` and `offset` to each piece. `salt` spreads duplicate rows across blocks to avoid skew.

    Lengths are rounded up to a multiple of the bucket width, wasting half a bucket of padding per piece on average.
    """
    bucket_width = math.ceil(sequence_length / SIZE_CLASSES)
    capacity = sequence_length // bucket_width
    bucketed = pieces.withColumn(
        "size", least(ceil(col("length") / bucket_width), lit(capacity))
    )
    demand = np.zeros(capacity + 1, np.int64)
    for size, count in bucketed.groupBy("size").count().collect():
        demand[size] = count

    order_cols = ["doc_id", "start", "length", "ids_crc32"]
    block = pmod(
        xxhash64(*order_cols, "salt"),
        lit(max(_MIN_BLOCKS, int(demand.max()) // ROWS_PER_BLOCK)),
    )
    rank_input = bucketed.withColumn("one", lit(1))
    ranked = with_running_aggregate(
        rank_input, "rank", F.sum, "one", keys=["size"], order=order_cols, block=block
    )

    # Safe to broadcast: the plan has at most two patterns per size class, regardless of corpus size.
    rank_ranges = pieces.sparkSession.createDataFrame(
        _build_rank_ranges(plan_bins(demand))
    )
    rank_offset = col("rank") - col("first_rank")
    assigned = (
        ranked.join(broadcast(rank_ranges), "size")
        .filter(
            (rank_offset >= 0) & (rank_offset < col("per_sequence") * col("sequences"))
        )
        .select(
            *pieces.columns,
            (col("first_sequence") + floor(rank_offset / col("per_sequence"))).alias(
                "sequence_id"
            ),
        )
    )
    running_window = (
        Window.partitionBy("sequence_id")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned.withColumn(
        "offset", F.sum("length").over(running_window) - col("length")
    )


def _build_rank_ranges(plan: list[tuple[np.ndarray, int]]) -> pa.Table:
    """Return, per size and pattern, the rank range starting at `first_rank` that fills the pattern's sequences."""
    rows, next_ranks, next_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        for size in np.flatnonzero(pattern):
            first_rank = next_ranks.get(size, 1)
            rows.append((size, first_rank, next_sequence, n_sequences, pattern[size]))
            next_ranks[size] = first_rank + n_sequences * pattern[size]
        next_sequence += n_sequences
    columns = ["size", "first_rank", "first_sequence", "sequences", "per_sequence"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
