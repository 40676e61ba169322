"""Sum-of-squares bin packing of tokenized documents into training sequences (Csirik et al., 2006).

pieces = cut_pieces(docs)             # token ids, split only when a document is too long
packed = pack_pieces(pieces)          # adds sequence_id and offset
sequences = assemble_sequences(packed)
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from arrivalcast.llm.frames import as_table, quoted_columns, unique_column_name
from arrivalcast.llm.text import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    select_id_and_text,
    ranges,
)
from arrivalcast.llm.tokens import TextEncoder, read_vocabulary
from arrivalcast.operators.partitioning import spread

SEQUENCE_TOKENS = 2048
_NO_FIT = 2**62


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. An empty text yields one piece containing only
    ``end_id``. Rows are processed independently, so duplicate rows yield duplicate pieces and a null ``doc_id`` is
    preserved.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Returns:
        ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``, and ``ids``
        encoded as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_definition = read_vocabulary(tokenizer_path, "byte_bpe_50k.json")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_definition)
        for chunk in iter_chunks(batches):
            token_ids, doc_offsets = encoder.encode(chunk["text"])
            n_full_pieces, remainders = np.divmod(np.diff(doc_offsets), capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), n_full_pieces + 1)
            piece_indices = ranges(np.zeros_like(remainders), n_full_pieces + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": remainders[doc_indices]
                    + 1
                    + piece_indices * capacity
                    - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(token_ids, doc_offsets[1:], end_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing those columns if present.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed independently. Each shard
    is a representative sample of the lengths, so sharding costs about one partially filled sequence per shard.
    Duplicate rows are all packed, in different shards if there are enough. The result does not depend on row order or
    input partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = quoted_columns(pieces)
    count_col, salt_col, shard_col, hash_col = (
        unique_column_name(pieces, name) for name in ("copies", "turn", "shard", "draw")
    )
    piece_counts = as_table(
        pieces.groupBy(*columns).agg(F.count("*").alias(count_col)), "pieces"
    )
    n_pieces, max_length = piece_counts.agg(
        zeroifnull(F.sum(count_col)), zeroifnull(F.max("length"))
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    n_shards = max(1, -(-n_pieces // shard_pieces))
    sharded = piece_counts.withColumn(
        salt_col, explode(sequence(lit(1), least(count_col, lit(n_shards))))
    ).select(
        *columns,
        xxhash64(*columns).alias(hash_col),
        ((pmod(xxhash64(*columns), lit(n_shards)) + col(salt_col)) % n_shards).alias(
            shard_col
        ),
        expr(f"({count_col} - {salt_col}) div {n_shards} + 1").alias(count_col),
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        order = np.lexsort([rows[hash_col].to_numpy(), -rows["length"].to_numpy()])
        rows = rows.take(np.repeat(order, rows[count_col].to_numpy()[order]))
        sequence_ids, offsets = pack_by_sum_of_squares(
            rows["length"].to_numpy(), capacity
        )
        packed = rows.append_column(
            "sequence_id",
            pa.array(sequence_ids * n_shards + rows[shard_col][0].as_py()),
        )
        return packed.append_column("offset", pa.array(offsets)).drop_columns(
            [hash_col, shard_col, count_col]
        )

    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        spread(sharded, [shard_col]).groupBy(shard_col).applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``offsets`` needed for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id as doc_ids", "parts.offset as offsets"
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's sequence id and offset.

    A sequence's gap is its remaining capacity. Each placement minimizes the sum, over all gap sizes, of the squared
    number of open sequences with that gap, breaking ties by best fit. This keeps a sequence available for every item
    length. Opening a new sequence is an option until the lower bound implied by the total length is reached; after
    that, one is opened only if the item fits nowhere else.
    """
    min_sequences = -(-int(lengths.sum()) // capacity)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares when a sequence is removed from, or added to, each gap bucket.
    removal_cost = np.full(capacity + 1, _NO_FIT)
    insertion_cost = np.ones(capacity + 1, np.int64)
    removal_cost[capacity] = insertion_cost[0] = n_sequences = 0

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        removal_cost[gap], insertion_cost[gap] = (
            1 - 2 * count if count else _NO_FIT
        ), 2 * count + 1

    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
            removal_cost[capacity] = 0 if n_sequences < min_sequences else _NO_FIT // 2
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets
