"""Exchange clustering for a class bigram model (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The items clustered are *units* with integer ids. Their bigram counts and class assignments stay sharded in Spark. In
each sweep, executors aggregate the counts into a profile per unit: how often each class precedes and follows it. An
exchange step needs only a profile and the class totals, and every sweep processes every unit.

Only the classes of a bounded number of the lowest-id units, which make up most of any unit's neighbours, are broadcast
to tasks. The classes of all other units are shuffled to their neighbours, so profiles are exact at any vocabulary size.

The leading units are so frequent that each reassignment shifts the totals, so they are reassigned sequentially. All
others are then reassigned in parallel on the executors. Units of equal weight are processed in id order, and ties
between classes go to the lowest class id.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from arrivalcast.llm.frames import as_table, working_tables
from arrivalcast.llm.sparse import (
    PACKED_SCHEMA,
    Counts,
    ShardLayout,
    CountCombiner,
    sum_counts_by_shard,
    unpack_rows,
)

# The end-of-text unit, which also precedes the next text. The class with the same id is reserved for it.
END = 0

_LEADING_UNITS = 9216
_SHARD_TOKENS = 2**20
_UNITS_AT_ONCE = 1024


class Shards(NamedTuple):
    """The partitioning of ``units`` units into ``size`` shards. The classes of the first ``told`` are broadcast."""

    units: int
    size: int
    leading: int
    told: int

    @classmethod
    def for_corpus(
        cls, num_units: int, num_tokens: int, num_broadcast_units: int
    ) -> "Shards":
        num_leading = min(num_units, _LEADING_UNITS)
        return cls(
            num_units,
            min(num_units, 1 + num_tokens // _SHARD_TOKENS),
            num_leading,
            max(num_leading, num_broadcast_units),
        )

    def contexts(self) -> ShardLayout:
        """Return the context layout: a row per unit, with a column per preceding unit, then per following unit."""
        return ShardLayout(self.units, 2 * self.units, self.size)

    def profiles(self, classes: int) -> ShardLayout:
        """Return the profile layout: like `contexts` with classes as columns, plus one for the unit's own class."""
        return ShardLayout(self.units, 2 * classes + 1, self.size)

    def count_bigrams(self, firsts: np.ndarray, seconds: np.ndarray) -> Counts:
        """Count the given bigrams by cell of the `contexts` layout."""
        cell_ids = []
        for units, neighbours, offset in (
            (seconds, firsts, 0),
            (firsts, seconds, self.units),
        ):
            # Broadcast units receive counts from non-broadcast neighbours through the shuffle, so skip those pairs.
            mask = (units >= self.told) | (neighbours < self.told)
            cell_ids.append(
                self.contexts().cells(units[mask], neighbours[mask]) + offset
            )
        return Counts(*np.unique(np.concatenate(cell_ids), return_counts=True))


class Clustering(NamedTuple):
    """The result of `cluster_units`.

    Attributes:
        unit_classes: ``unit`` and ``word_class`` for every unit.
        told_classes: the classes of the broadcast units, as an array.
        class_bigrams: how often each class (column) follows each class (row).
    """

    unit_classes: DataFrame
    told_classes: np.ndarray
    class_bigrams: np.ndarray


class _Sweep(NamedTuple):
    """Class assignments, by shard and for the broadcast units, with the resulting profiles and class totals."""

    assigned: DataFrame
    told: np.ndarray
    profiles: DataFrame
    totals: np.ndarray


def cluster_units(
    packed_counts: DataFrame, shards: Shards, classes: int, sweeps: int
) -> Clustering:
    """Cluster units from ``packed_counts``, the packed output of `Shards.count_bigrams`.

    Runs at most ``sweeps`` sweeps, stopping early when the corpus likelihood no longer improves.
    """
    with working_tables(packed_counts.sparkSession, "clustering") as materialize:
        contexts = materialize(_build_contexts(packed_counts, shards))
        best = _evaluate_assignment(
            _assign_round_robin(packed_counts.sparkSession, shards, classes),
            contexts,
            shards,
            classes,
            materialize,
        )
        for _ in range(sweeps):
            candidate = _evaluate_assignment(
                materialize(_run_exchange_sweep(best, shards)),
                contexts,
                shards,
                classes,
                materialize,
            )
            if class_log_likelihood(
                candidate.totals[:, classes:]
            ) <= class_log_likelihood(best.totals[:, classes:]):
                break
            best = candidate
        return Clustering(
            as_table(_explode_unit_classes(best.assigned, shards), "classes"),
            best.told,
            best.totals[:, classes:],
        )


def exchange_units(
    profiles: np.ndarray, assignments: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily reassign each unit, most frequent first, to the class with the largest likelihood gain.

    Neighbours keep the classes they had when the profiles were computed. Returns the new assignments and totals.
    """
    assignments = assignments.copy()
    totals = totals.copy()
    weights = profiles.sum(axis=1)
    class_sizes = totals.sum(axis=1)
    class_terms = _n_log_n(totals).sum(axis=1)
    for unit in np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]:
        if unit == END:
            continue
        profile = profiles[unit]
        weight = weights[unit]
        old_class = assignments[unit]
        totals[old_class] -= profile
        class_sizes[old_class] -= weight
        class_terms[old_class] = _n_log_n(totals[old_class]).sum()
        candidate_terms = _n_log_n(totals + profile).sum(axis=1)
        gains = (
            candidate_terms
            - class_terms
            - _n_log_n(class_sizes + weight)
            + _n_log_n(class_sizes)
        )
        gains[END] = -np.inf
        new_class = assignments[unit] = gains.argmax()
        totals[new_class] += profile
        class_sizes[new_class] += weight
        class_terms[new_class] = candidate_terms[new_class]
    return assignments, totals


def find_best_classes(
    profiles: np.ndarray, assignments: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the class that `exchange_units` would choose for each unit with all other assignments held fixed."""
    weights = profiles.sum(axis=1)
    class_sizes = totals.sum(axis=1)
    gains = -_n_log_n_delta(class_sizes, weights[:, None])
    for counts, class_counts in zip(profiles.T, totals.T):
        # Most counts are small, so there are few distinct values to evaluate.
        distinct_counts, inverse_indices = np.unique(counts, return_inverse=True)
        gains += _n_log_n_delta(class_counts, distinct_counts[:, None])[inverse_indices]
    current_class_gains = _n_log_n_delta(totals[assignments] - profiles, profiles).sum(
        axis=1
    ) - _n_log_n_delta(class_sizes[assignments] - weights, weights)
    gains[np.arange(len(assignments)), assignments] = current_class_gains
    gains[:, END] = -np.inf
    return gains.argmax(axis=1)


def class_log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return float(
        _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()
    )


def _assign_round_robin(spark: SparkSession, shards: Shards, classes: int) -> DataFrame:
    """Assign the initial ``classes`` of each shard's units round-robin."""
    units = sequence("id", lit(shards.units - 1), lit(shards.size))
    initial_classes = transform(
        units, lambda unit: when(unit == END, END).otherwise(1 + unit % (classes - 1))
    )
    return spark.range(shards.size).select(
        col("id").cast("int").alias("shard"), initial_classes.alias("classes")
    )


def _build_contexts(packed_counts: DataFrame, shards: Shards) -> DataFrame:
    """Aggregate the context counts of each non-empty shard.

    ``beside_told`` holds the counts with a broadcast neighbour, and ``of_untold`` all counts of non-broadcast units.
    """
    layout = shards.contexts()

    def split_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, counts in sum_counts_by_shard(batches):
            local_rows, columns = layout.places(shard, counts.cells)
            yield _build_shard_row(
                shard,
                beside_told=counts.part(columns % shards.units < shards.told).packed(),
                of_untold=counts.part(
                    layout.members(shard)[local_rows] >= shards.told
                ).packed(),
            )

    return layout.gather(packed_counts).mapInArrow(
        split_counts, "shard int, beside_told binary, of_untold binary"
    )


def _evaluate_assignment(
    assignments: DataFrame,
    contexts: DataFrame,
    shards: Shards,
    classes: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> _Sweep:
    broadcast_units = (
        _explode_unit_classes(assignments, shards)
        .filter(col("unit") < shards.told)
        .toArrow()
        .sort_by("unit")
    )
    broadcast_classes = (
        broadcast_units["word_class"].to_numpy().astype(np.min_scalar_type(classes))
    )
    contributions = _broadcast_unit_contributions(
        contexts, broadcast_classes, shards, classes
    ).union(_shuffled_unit_contributions(contexts, assignments, shards, classes))
    profiles = materialize(_aggregate_profiles(contributions, shards, classes))
    totals = (
        profiles.select(posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum("col").alias("n"))
        .toArrow()
    )
    return _Sweep(
        assignments,
        broadcast_classes,
        profiles,
        totals.sort_by("pos")["n"].to_numpy().reshape(classes, -1),
    )


def _broadcast_unit_contributions(
    contexts: DataFrame, broadcast_classes: np.ndarray, shards: Shards, classes: int
) -> DataFrame:
    """Compute the broadcast units' contributions to their neighbours' profiles, locally within each shard."""
    layout = shards.profiles(classes)

    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for shard, counts in unpack_rows(batches):
            local_rows, columns = shards.contexts().places(shard, counts.cells)
            is_successor = columns >= shards.units
            profile_columns = (
                broadcast_classes[columns - is_successor * shards.units]
                + is_successor * classes
            )
            sums = np.bincount(
                local_rows * layout.columns + profile_columns, counts.values
            )
            nonzero_cells = np.flatnonzero(sums)
            yield Counts(
                nonzero_cells + shard * layout.shard_cells,
                sums[nonzero_cells].astype(np.int64),
            )

    counts_df = contexts.select("shard", "beside_told")
    return counts_df.mapInArrow(
        lambda batches: CountCombiner(layout).send(sum_by_class(batches)), PACKED_SCHEMA
    )


def _shuffled_unit_contributions(
    contexts: DataFrame, assignments: DataFrame, shards: Shards, classes: int
) -> DataFrame:
    """Emit the non-broadcast units' contributions to their neighbours' profiles, and every unit's own class."""
    layout = shards.profiles(classes)

    def emit_contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for shard, counts, unit_classes in unpack_rows(batches):
            local_rows, columns = shards.contexts().places(shard, counts.cells)
            # Reverse the direction: a unit counts as a successor in the profiles of its predecessors.
            profile_columns = (
                unit_classes[local_rows] + (columns < shards.units) * classes
            )
            class_entries = (
                layout.cells(layout.members(shard), 2 * classes),
                unit_classes,
            )
            yield Counts.added(
                [
                    (
                        layout.cells(columns % shards.units, profile_columns),
                        counts.values,
                    ),
                    class_entries,
                ]
            )

    empty_counts = lit(Counts(*np.empty((2, 0), np.int64)).packed())
    counts_df = assignments.join(contexts, "shard", "left").select(
        "shard", coalesce("of_untold", empty_counts), "classes"
    )
    return counts_df.mapInArrow(
        lambda batches: CountCombiner(layout).send(emit_contributions(batches)),
        PACKED_SCHEMA,
    )


def _aggregate_profiles(
    packed_counts: DataFrame, shards: Shards, classes: int
) -> DataFrame:
    """Aggregate each shard's profiles, split into ``leading`` units and ``others``, with their ``totals`` by class."""
    layout = shards.profiles(classes)

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, counts in sum_counts_by_shard(batches):
            is_leading = (
                layout.members(shard)[layout.places(shard, counts.cells)[0]]
                < shards.leading
            )
            totals = _class_totals(*_to_dense_profiles(layout, shard, counts), classes)
            leading = counts.part(is_leading).packed()
            others = counts.part(~is_leading).packed()
            yield _build_shard_row(
                shard, leading=leading, others=others, totals=totals.ravel()
            )

    return layout.gather(packed_counts).mapInArrow(
        aggregate_shards,
        "shard int, leading binary, others binary, totals array<double>",
    )


def _run_exchange_sweep(sweep: _Sweep, shards: Shards) -> DataFrame:
    """Run one exchange sweep over all units and return each shard's updated ``classes``."""
    layout = shards.profiles(len(sweep.totals))
    leading_profiles = np.zeros((shards.leading, sweep.totals.shape[1]))
    leading_table = (
        sweep.profiles.filter(col("shard") < shards.leading)
        .select("shard", "leading")
        .toArrow()
    )
    for shard, counts in unpack_rows(leading_table.to_batches()):
        shard_view = leading_profiles[shard :: shards.size]
        shard_view[:] = _to_dense_profiles(layout, shard, counts)[0][: len(shard_view)]
    leading_classes, totals = exchange_units(
        leading_profiles, sweep.told[: shards.leading], sweep.totals
    )

    def reassign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, counts in unpack_rows(batches):
            (profiles, assignments), shard_leading_classes = (
                _to_dense_profiles(layout, shard, counts),
                leading_classes[shard :: shards.size],
            )
            assignments[: len(shard_leading_classes)] = shard_leading_classes
            for start in range(
                len(shard_leading_classes), len(assignments), _UNITS_AT_ONCE
            ):
                chunk = slice(start, start + _UNITS_AT_ONCE)
                assignments[chunk] = find_best_classes(
                    profiles[chunk], assignments[chunk], totals
                )
            yield _build_shard_row(shard, classes=assignments)

    return sweep.profiles.select("shard", "others").mapInArrow(
        reassign_units, "shard int, classes array<long>"
    )


def _to_dense_profiles(
    layout: ShardLayout, shard: int, counts: Counts
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a shard's sparse counts to a dense profile matrix and an array of class assignments."""
    matrix = np.zeros((len(layout.members(shard)), layout.columns))
    matrix.put(counts.cells - shard * layout.shard_cells, counts.values)
    return matrix[:, :-1], matrix[:, -1].astype(np.int64)


def _explode_unit_classes(assignments: DataFrame, shards: Shards) -> DataFrame:
    exploded_df = assignments.select(
        "shard", posexplode("classes").alias("member", "word_class")
    )
    return exploded_df.select(
        (col("member") * shards.size + col("shard")).alias("unit"),
        col("word_class").cast("int"),
    )


def _build_shard_row(shard: int, **columns: bytes | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            **{name: [value] for name, value in columns.items()},
        }
    )


def _class_totals(
    profiles: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    return np.stack(
        [profiles[assignments == class_id].sum(axis=0) for class_id in range(classes)]
    )


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
