"""Keyed state that a user-supplied rule updates or deletes in each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.joins import build_key_filter
from tallymill.sources.stored import KeyedTable, combine_in_version_order, newest
from tallymill.streaming.job import TableStreamJob
from tallymill.workspace import cached, materialise

StateRule = Callable[[DataFrame, DataFrame], DataFrame]
"""(new values, previous states for their keys) -> new states. Omitting a key deletes its state."""

Record = dict[str, Any]
StateUpdateFunction = Callable[[pa.RecordBatch, Record | None], Record | None]
"""(batch of a key's new values, its state or ``None``) -> new state, or ``None`` to delete it."""


class MergeableRule(NamedTuple):
    """A two-phase aggregation rule that allows publishing a batch without reading any state.

    ``summarise`` aggregates new values into one row per key: the state from those values alone,
    ``_restarted`` if they reset the previous state, and ``_removed`` if no state remains.
    ``combine`` merges an earlier and a later such row into one struct. It must be associative.
    """

    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[Column, Column], Column]


class KeyedState(TableStreamJob):
    """Apply ``rule`` to each batch and publish the states. Rows with a null key are dropped.

    The rule operates on DataFrames, so it can pre-aggregate skewed keys. Keys without new values
    keep their state. ``state_schema`` includes the key column.
    """

    batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        state_schema: str,
        rule: StateRule | MergeableRule,
    ) -> None:
        super().__init__(spark, folder)
        schema = f"{state_schema}, _removed boolean"
        merge_fn = newest
        if isinstance(rule, MergeableRule):
            schema += ", _restarted boolean"
            merge_fn = combine_in_version_order(
                StructType.fromDDL(schema).names, rule.combine
            )
        self.table = KeyedTable(
            spark, f"{folder}/states", schema, [key], merge_fn, "_removed"
        )
        self._key = key
        self._rule = rule

    def result(self) -> DataFrame:
        return self.table.read().drop("_removed", "_restarted")

    def publish(self, batch: DataFrame, version: int) -> None:
        values = batch.where(F.isnotnull(self._key))
        if isinstance(self._rule, MergeableRule):
            self.table.merge(
                self._rule.summarise(materialise(values, "batch")), version
            )
            return
        with cached(values):
            batch_keys = values.select(self._key).distinct()
            old_states = self.table.read_some(build_key_filter(batch_keys)).drop(
                "_removed"
            )
            new_states = self._rule(values, old_states).withColumn(
                "_removed", F.lit(False)
            )
            changes = batch_keys.join(new_states, self._key, "left").fillna(
                {"_removed": True}
            )
            self.table.merge(changes, version)


def make_per_key_rule(
    update_fn: StateUpdateFunction, key: str, order_by: Sequence[str] = ()
) -> StateRule:
    """Build a rule from a Python function of one key's new values and previous state.

    Values are passed as Arrow batches, sorted by ``order_by``. To bound memory use, large groups
    are split across calls, each receiving the state from the previous call. A single task still
    processes all of a key's values, as any order-dependent function requires. Prefer a
    ``MergeableRule`` when the logic can be expressed as an aggregation.
    """

    def rule(values: DataFrame, states: DataFrame) -> DataFrame:
        schema = to_arrow_schema(states.schema)

        def update_states(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key, state = None, None
            for batch in batches:
                final_states = []
                key_runs = pc.run_end_encode(batch[key])
                for start, end in pairwise([0, *key_runs.run_ends.to_numpy()]):
                    if (run_key := batch[key][start].as_py()) != current_key:
                        final_states += (
                            [] if state is None else [{**state, key: current_key}]
                        )
                        current_key = run_key
                        state = batch["_state"][start].as_py()
                    if len(new_values := batch["_value"][start:end].drop_null()):
                        state = update_fn(
                            pa.RecordBatch.from_struct_array(new_values), state
                        )
                yield pa.RecordBatch.from_pylist(final_states, schema)
            if state is not None:
                yield pa.RecordBatch.from_pylist([{**state, key: current_key}], schema)

        state_structs = states.select(
            key, F.struct(*states.drop(key).columns).alias("_state")
        )
        value_structs = values.select(key, F.struct("*").alias("_value"))
        return (
            state_structs.unionByName(value_structs, allowMissingColumns=True)
            .repartition(key)
            .sortWithinPartitions(
                key, F.isnull("_state"), *(f"_value.{name}" for name in order_by)
            )
            .mapInArrow(update_states, states.schema)
        )

    return rule
