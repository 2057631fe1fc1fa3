"""Operators that run caller-supplied Python functions.

Built-in column expressions cover every job of the library; these operators keep
the ability to plug in arbitrary logic.  They are the slow path, so they move
rows in Arrow batches, never one Python call per Spark row through a plain UDF:

* ``custom_map``: one output row per input row (a function, a predicate or a
  key extractor);
* ``custom_flat_map``: zero or more output rows per input row;
* ``custom_aggregate``: keyed or global aggregation with create / add /
  merge / finish functions.  Partial states are built per partition on the
  map side (like a combiner) and only those states are shuffled, so a hot
  key costs one state per partition, not one row per value.

Functions see a row as a dict of plain Python values: a null is ``None``, a long
an exact ``int``, binary ``bytes``, a timestamp a ``datetime`` with its time zone.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StructType

from cellflow.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Rows of output that one Arrow batch holds, and keys whose partial states a task keeps at a time.
BATCH_ROWS = 10_000
HELD_KEYS = 100_000


def _struct(schema: str | StructType, df: DataFrame) -> StructType:
    return schema if isinstance(schema, StructType) else df.sparkSession.createDataFrame([], schema).schema


def _batches(rows: Iterable[Any], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Tuples or dicts as Arrow batches of bounded size."""
    held: list[dict] = []
    for row in rows:
        held.append(row if isinstance(row, dict) else dict(zip(schema.names, row)))
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def custom_map(df: DataFrame, fn: Callable[[dict], Any], schema: str | StructType) -> DataFrame:
    """Apply ``fn(row_dict) -> tuple | dict`` to every row; one output row per input row."""
    return custom_flat_map(df, lambda row: (fn(row),), schema)


def custom_filter(df: DataFrame, predicate: Callable[[dict], bool]) -> DataFrame:
    """Keep the rows for which ``predicate(row_dict)`` is true."""

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            yield batch.filter(pa.array([bool(predicate(r)) for r in batch.to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def custom_key_by(df: DataFrame, key_fn: Callable[[dict], Any], key_type: str, alias: str = "key") -> DataFrame:
    """Add a key column computed by ``key_fn(row_dict)``."""
    key = _struct(f"`{alias}` {key_type}", df)
    kind = to_arrow_schema(key).field(0).type

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            keys = pa.array([key_fn(r) for r in batch.to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([keys, *batch.columns], [alias, *batch.schema.names])

    return df.mapInArrow(run, StructType([*key.fields, *df.schema.fields]))


def custom_flat_map(df: DataFrame, fn: Callable[[dict], Iterable[Any]], schema: str | StructType) -> DataFrame:
    """Apply ``fn(row_dict) -> iterable of tuples | dicts``; zero or more rows per input row."""
    out = _struct(schema, df)
    arrow = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]):
        yield from _batches((o for batch in batches for r in batch.to_pylist() for o in fn(r)), arrow)

    return df.mapInArrow(run, out)


def custom_aggregate(df: DataFrame, keys: Sequence[str], create: Callable[[], Any],
                     add: Callable[[Any, dict], Any], merge: Callable[[Any, Any], Any],
                     finish: Callable[[Any], Any], schema: str | StructType) -> DataFrame:
    """Aggregate with caller functions; ``keys=[]`` aggregates the whole table.

    ``schema`` describes the output: the key columns followed by the fields
    ``finish(state)`` returns (a tuple or dict).  A task hands its partial states on
    whenever it holds those of ``HELD_KEYS`` keys, so its memory is bounded.
    """
    keys = list(keys)
    out = _struct(schema, df)
    arrow = to_arrow_schema(out)
    # The state of a keyless aggregate is grouped by a constant.
    state = StructType([df.schema[k] for k in keys]).add("_all", IntegerType()).add("_state", BinaryType())
    state_arrow = to_arrow_schema(state)

    def partial(batches: Iterable[pa.RecordBatch]):
        def full():
            yield from _batches(((*k, 0, pickle.dumps(s)) for k, s in states.items()), state_arrow)
        states: dict = {}
        for batch in batches:
            for r in batch.to_pylist():
                k = tuple(r[c] for c in keys)
                states[k] = add(states[k] if k in states else create(), r)
            if len(states) >= HELD_KEYS:
                yield from full()
                states = {}
        yield from full()

    def final(table: pa.Table) -> pa.Table:
        total = None
        for i, blob in enumerate(table.column("_state")):
            s = pickle.loads(blob.as_py())
            total = s if i == 0 else merge(total, s)
        result = finish(total)
        values = result.values() if isinstance(result, dict) else result
        row = (*(table.column(c)[0].as_py() for c in keys), *values)
        return pa.Table.from_pylist([dict(zip(arrow.names, row))], arrow)

    return df.mapInArrow(partial, state).groupBy(*(keys or ["_all"])).applyInArrow(final, out)
