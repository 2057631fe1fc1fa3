"""Batches of mutations applied to a cell table as set-based jobs.

A *change* is ``(seq, op, row_key, family, qualifier, value, check_family,
check_qualifier, check_op, check_value)``.  ``seq`` orders changes and rows
sharing a ``seq`` are copies of one change (replayed deliveries).

Order-free mutations run as one aggregation keyed by cell:

* ``upsert``: the put with the largest ``seq`` wins (``max_by``; copies are
  harmless, so no de-duplication shuffle is needed);
* ``increment``: deltas are de-duplicated by ``seq`` and summed with map-side
  combining, so a hot counter is pre-aggregated on every executor;
* ``append``: the suffixes of a cell are concatenated in ``seq`` order.

Conditional puts depend on earlier changes and are folded in ``seq`` order.
The fold runs per *component*: the cells of one row that are linked through
a check (a change reading cell C and writing cell T links C and T).  Cells
that no check links form components of their own, so a hot row is split
cell by cell instead of becoming one group.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.bytes import bytes_to_long, long_to_bytes
from cellflow.functions.shipping import ship_by_value
from cellflow.operators.cells import CELL_KEY, current_cells

ship_by_value(__name__)

OPS = ("put", "check_put", "append", "increment")
CHECK_OPS = ("equal", "greater")
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1

CHANGE_COLUMNS = ["seq", "op", "row_key", "family", "qualifier", "value",
                  "check_family", "check_qualifier", "check_op", "check_value"]


# --- validation ------------------------------------------------------------------

def rejection_reason():
    """First reason a change cannot be applied, or null."""
    op = F.col("op")
    missing = (F.col("row_key").isNull() | F.col("family").isNull() | F.col("qualifier").isNull()
               | F.col("value").isNull())
    return (
        F.when(op.isNull() | ~op.isin(*OPS), "unknown_op")
        .when(missing, "missing_field")
        .when((op == "increment") & (F.octet_length("value") != 8), "bad_increment")
        .when((op == "check_put") & (F.col("check_family").isNull() | F.col("check_qualifier").isNull()
                                     | F.col("check_op").isNull() | ~F.col("check_op").isin(*CHECK_OPS)),
              "bad_check")
    )


def rejected_changes(changes: DataFrame) -> DataFrame:
    """``(seq, op, row_key, reason)`` of every change that cannot be applied, each seq once."""
    return (
        changes.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("seq", "op", "row_key", "reason")
        .dropDuplicates(["seq"])
    )


def valid_changes(changes: DataFrame, ops: Iterable[str] = OPS, dedupe: bool = True) -> DataFrame:
    """Changes that can be applied, restricted to ``ops``; replayed copies dropped by ``seq``."""
    v = changes.where(rejection_reason().isNull() & F.col("op").isin(*ops)).select(*CHANGE_COLUMNS)
    return v.dropDuplicates(["seq"]) if dedupe else v


# --- order-free mutations ----------------------------------------------------------

def upsert(cells: DataFrame, changes: DataFrame, keep_version: bool = True) -> DataFrame:
    """Current cells after the valid puts: per cell the put with the largest ``seq`` wins.

    Stored versions and puts meet in a single aggregation keyed by cell,
    ordered by ``(is_put, seq or ts)``; ``ts`` of a written cell is its seq.
    """
    puts = valid_changes(changes, ["put"], dedupe=False).select(
        *CELL_KEY, F.lit(1).alias("_src"), F.col("seq").alias("_ver"), "value")
    base = cells.select(*CELL_KEY, F.lit(0).alias("_src"), F.col("ts").alias("_ver"), "value")
    order = F.struct("_src", "_ver")
    out = base.unionByName(puts).groupBy(*CELL_KEY).agg(
        F.max_by("value", order).alias("value"), F.max_by("_ver", order).alias("ts"))
    return out.select(*CELL_KEY, "ts", "value") if keep_version else out.select(*CELL_KEY, "value")


def changes_contain(changes: DataFrame, family: str, qualifier: str, value: bytes) -> DataFrame:
    """Per distinct put: does it write ``value`` to ``family:qualifier``?  The table is not read."""
    hit = ((F.col("family") == family) & (F.col("qualifier") == qualifier)
           & (F.col("value") == F.lit(bytearray(value))))
    return (
        changes.where(F.col("op") == "put")
        .groupBy("seq")
        .agg(F.max(F.coalesce(hit, F.lit(False))).alias("contains"))
    )


def append(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Cells with at least one append: current bytes (empty if absent) + suffixes in ``seq`` order.

    Replayed copies go first, by ``seq``.  Stored versions and appends then meet in
    one aggregation keyed by cell, which joins the suffixes once, in order.
    """
    apps = changes.where((F.col("op") == "append") & F.col("row_key").isNotNull()
                         & F.col("family").isNotNull() & F.col("qualifier").isNotNull()
                         & F.col("value").isNotNull()).dropDuplicates([*CELL_KEY, "seq"])
    both = cells.select(*CELL_KEY, F.col("ts"), F.col("value"), F.lit(None).cast("long").alias("seq")) \
        .unionByName(apps.select(*CELL_KEY, F.lit(None).cast("long").alias("ts"), "value", "seq"))
    grouped = both.groupBy(*CELL_KEY).agg(
        F.max_by(F.when(F.col("seq").isNull(), F.col("value")), F.col("ts")).alias("_cur"),
        F.expr("listagg(IF(seq IS NULL, NULL, value)) WITHIN GROUP (ORDER BY seq)").alias("_suffix"),
        F.max("seq").alias("_seq"),
    ).where(F.col("_seq").isNotNull())
    return grouped.select(*CELL_KEY, F.concat(F.coalesce("_cur", F.lit(bytearray(b""))), "_suffix").alias("value"),
                          F.col("_seq").alias("ts"))


def increment(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Counters after the valid increments: ``(row_key, family, qualifier, value, status, ts)``.

    A current value that is not 8 bytes is reported as ``not_a_counter``;
    an absent counter starts at 0.  Sums overflow with an error (ANSI mode).
    """
    incs = valid_changes(changes, ["increment"]).select(
        *CELL_KEY, bytes_to_long("value").alias("delta"), "seq")
    sums = incs.groupBy(*CELL_KEY).agg(F.sum("delta").alias("_delta"), F.max("seq").alias("_seq"))
    base = cells.join(sums.select(*CELL_KEY), CELL_KEY, "left_semi")
    cur = current_cells(base).select(*CELL_KEY, F.col("value").alias("_cur"))
    j = sums.join(cur, CELL_KEY, "left")
    is_counter = F.col("_cur").isNull() | (F.octet_length("_cur") == 8)
    value = F.when(is_counter, F.coalesce(bytes_to_long("_cur"), F.lit(0).cast("long")) + F.col("_delta"))
    return j.select(*CELL_KEY, value.alias("value"),
                    F.when(is_counter, "ok").otherwise("not_a_counter").alias("status"),
                    F.col("_seq").alias("ts"))


def write_back(cells: DataFrame, changed: DataFrame) -> DataFrame:
    """The whole table: current cells with ``changed`` cells (row_key, family, qualifier, ts, value) replaced."""
    new = changed.select(*CELL_KEY, F.struct("ts", "value").alias("_new"))
    # Unlike an anti-join and a union, a full join computes the changed cells only once.
    joined = current_cells(cells).join(new, CELL_KEY, "full")
    return joined.select(*CELL_KEY, *(
        F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in ("ts", "value")))


# --- ordered folds -----------------------------------------------------------------

FOLD_SCHEMA = ("kind string, row_key string, family string, qualifier string, value binary, "
               "ts long, seq long, applied boolean")


def _component_map(changes: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, comp)`` for cells linked to another cell by a check.

    Per row, the distinct (checked cell, target cell) links are merged with
    union-find; ``comp`` is the smallest cell of the component.  Only rows
    with a check across two different cells appear; all other cells are
    their own component.
    """
    links = (
        changes.where((F.col("op") == "check_put")
                      & ((F.col("check_family") != F.col("family"))
                         | (F.col("check_qualifier") != F.col("qualifier"))))
        .select("row_key",
                F.concat_ws("\u0000", "check_family", "check_qualifier").alias("a"),
                F.concat_ws("\u0000", "family", "qualifier").alias("b"))
        .distinct()
    )

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict[str, str] = {}

        def find(x: str) -> str:
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(pdf["a"], pdf["b"]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        rows = []
        for cell in list(parent):
            fam, qual = cell.split("\u0000", 1)
            rows.append((pdf["row_key"].iloc[0], fam, qual, find(cell)))
        return pd.DataFrame(rows, columns=["row_key", "family", "qualifier", "comp"])

    return links.groupBy("row_key").applyInPandas(
        merge, "row_key string, family string, qualifier string, comp string")


def _with_component(df: DataFrame, comp_map: DataFrame) -> DataFrame:
    m = comp_map.withColumnRenamed("comp", "_comp")
    return df.join(m, CELL_KEY, "left").withColumn(
        "comp", F.coalesce("_comp", F.concat_ws("\u0000", "family", "qualifier"))).drop("_comp")


STREAM_COLUMNS = ["row_key", "comp", "kind", "seq", "op", "family", "qualifier", "value",
                  "check_family", "check_qualifier", "check_op", "check_value"]


def _fold_stream(batches):
    """Fold sorted ``(row_key, comp, kind, seq)`` rows: stored versions (kind 0, in ts order) then changes.

    Only the current component's cells are held in memory, so a component
    with very many changes (a hot counter) is streamed, never collected.
    """
    group = None
    last_seq = None
    state: dict = {}
    version: dict = {}
    written: set = set()
    out: list = []

    def flush():
        for fam, qual in written:
            out.append(("cell", group[0], fam, qual, state[(fam, qual)], version[(fam, qual)], None, None))

    for batch in batches:
        for (row_key, comp, kind, seq, op, fam, qual, value, cfam, cqual, cop, cval) in zip(
                *(batch.column(c).to_pylist() for c in STREAM_COLUMNS)):
            if (row_key, comp) != group:
                if group is not None:
                    flush()
                group, state, version, written, last_seq = (row_key, comp), {}, {}, set(), None
            if kind == 1 and seq == last_seq:
                continue  # a replayed copy of the change just applied
            last_seq = seq if kind == 1 else None
            target = (fam, qual)
            if kind == 0:
                state[target] = value
                version[target] = seq
                continue
            applied = False
            if op == "put":
                state[target] = value
                applied = True
            elif op == "check_put":
                stored = state.get((cfam, cqual))
                if stored is None:
                    ok = cval is None
                elif cval is None:
                    ok = False
                elif cop == "equal":
                    ok = stored == cval
                else:  # greater: the given value is greater than the stored bytes
                    ok = cval > stored
                if ok:
                    state[target] = value
                    applied = True
            elif op == "append":
                state[target] = state.get(target, b"") + value
                applied = True
            elif op == "increment":
                stored = state.get(target, bytes(8))
                if len(stored) == 8:
                    total = int.from_bytes(stored, "big", signed=True) + int.from_bytes(value, "big", signed=True)
                    if total < LONG_MIN or total > LONG_MAX:
                        raise ArithmeticError(f"counter overflow at seq {seq}")
                    state[target] = total.to_bytes(8, "big", signed=True)
                    applied = True
            if applied:
                written.add(target)
                version[target] = seq
            out.append(("change", row_key, None, None, None, None, seq, applied))
        if len(out) >= 10_000:
            yield _fold_batch(out)
            out = []
    if group is not None:
        flush()
    if out:
        yield _fold_batch(out)


def _fold_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Typed columns, so that numbers beside nulls stay exact 64-bit integers."""
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    names = ["kind", "row_key", "family", "qualifier", "value", "ts", "seq", "applied"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def ordered_apply(cells: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold valid ``changes`` over ``cells`` in ``seq`` order.

    Replayed copies of a change (same ``seq``) meet side by side in the
    sorted stream and are applied once, so no separate de-duplication
    shuffle is needed.

    Returns ``(written, flags)``: the final value and version of every cell a
    change wrote, and ``(seq, row_key, applied)`` per change.  Each change
    sees every earlier change of ``changes`` on its row.

    Stored cells and changes are hash partitioned by ``(row_key, component)``
    and sorted within each partition, then folded in one streaming pass.
    """
    # The changes feed the component map, the touched cells and the fold: read them once.
    changes = changes.checkpoint(eager=True)
    comp_map = _component_map(changes)
    ch = _with_component(changes, comp_map)
    touched = changes.select("row_key", "family", "qualifier").unionByName(
        changes.where(F.col("op") == "check_put").select(
            "row_key", F.col("check_family").alias("family"), F.col("check_qualifier").alias("qualifier"))
    ).distinct()
    # Stored versions go into the stream as they are: sorted by ts, the newest
    # one is the last a cell's state sees, so no separate version pick is needed.
    base = _with_component(cells.join(touched, CELL_KEY, "left_semi").select(*CELL_KEY, "ts", "value"), comp_map)
    nulls = {c: F.lit(None).cast("string").alias(c) for c in ("op", "check_family", "check_qualifier", "check_op")}
    stored = base.select(
        "row_key", "comp", F.lit(0).alias("kind"), F.col("ts").alias("seq"), nulls["op"], "family", "qualifier",
        "value", nulls["check_family"], nulls["check_qualifier"], nulls["check_op"],
        F.lit(None).cast("binary").alias("check_value"))
    pending = ch.select("row_key", "comp", F.lit(1).alias("kind"), "seq", "op", "family", "qualifier", "value",
                        "check_family", "check_qualifier", "check_op", "check_value")
    stream = (stored.unionByName(pending)
              .repartition("row_key", "comp")
              .sortWithinPartitions("row_key", "comp", "kind", "seq"))
    # Cells and flags are read apart: fold once for both.
    folded = stream.mapInArrow(_fold_stream, FOLD_SCHEMA).checkpoint(eager=True)
    written = folded.where(F.col("kind") == "cell").select(*CELL_KEY, "ts", "value")
    flags = folded.where(F.col("kind") == "change").select("seq", "row_key", "applied")
    return written, flags


# --- the whole log ----------------------------------------------------------------

def _checked_cells(changes: DataFrame) -> DataFrame:
    """Cells whose changes must be folded in order: targets and checked cells of conditional puts."""
    target = F.struct("family", "qualifier")
    checked = F.struct(F.col("check_family").alias("family"), F.col("check_qualifier").alias("qualifier"))
    both = changes.where(F.col("op") == "check_put").select("row_key", F.explode(F.array(target, checked)).alias("cell"))
    return both.select("row_key", "cell.family", "cell.qualifier").distinct()


def _unchecked_summary(free: DataFrame) -> DataFrame:
    """Per cell: the last put, then the increments and appends that follow it.

    ``(row_key, family, qualifier, p_seq, p_val, n_inc, inc_sum, first_inc, apps, last_seq)``
    per cell.  Every part is an aggregate with map-side combining, and only appends are
    gathered (they form the output value).  Replayed copies are dropped by ``seq`` first.
    """
    puts = free.where(F.col("op") == "put").groupBy(*CELL_KEY).agg(
        F.max("seq").alias("p_seq"), F.max_by("value", "seq").alias("p_val"))
    after = (
        free.where(F.col("op").isin("append", "increment"))
        .join(puts.select(*CELL_KEY, "p_seq"), CELL_KEY, "left")
        .where(F.col("p_seq").isNull() | (F.col("seq") > F.col("p_seq")))
        .dropDuplicates(["seq"])
    )
    is_inc = F.col("op") == "increment"
    ops = after.groupBy(*CELL_KEY).agg(
        F.count(F.when(is_inc, 1)).alias("n_inc"),
        F.sum(F.when(is_inc, bytes_to_long("value"))).alias("inc_sum"),
        F.min(F.when(is_inc, F.col("seq"))).alias("first_inc"),
        F.array_sort(F.collect_list(F.when(~is_inc, F.struct("seq", "value")))).alias("apps"),
        F.max("seq").alias("last_seq"),
    )
    return puts.join(ops, CELL_KEY, "full")


def apply_log(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Every cell written by the valid ``changes`` applied in ``seq`` order: ``(row_key, family,
    qualifier, ts, value)`` with ``ts`` the seq of the last change applied to the cell.

    Cells that no conditional put reads or writes are computed set-based: the
    last put (if any) gives the starting value, then the increments that
    follow are summed (added when the value is a counter, i.e. absent or 8
    bytes) and the appends concatenated in seq order; when both follow, only
    the increments inside the window where the value is 8 bytes long apply.
    A hot counter is therefore summed with map-side combining.  Only cells
    linked by conditional puts go through the ordered fold.
    """
    valid = changes.select(*CHANGE_COLUMNS)
    checked = _checked_cells(valid).withColumn("_chk", F.lit(True))
    # The flagged log and the per-cell summary feed several branches; writing them
    # once to the checkpoint folder keeps each branch from re-reading the log.
    flagged = valid.join(checked, CELL_KEY, "left").checkpoint(eager=True)
    free = flagged.where(F.col("_chk").isNull()).drop("_chk")

    summary = _unchecked_summary(free).checkpoint(eager=True)
    is_mixed = (F.coalesce("n_inc", F.lit(0)) > 0) & (F.size(F.coalesce("apps", F.array())) > 0)
    mixed = summary.where(is_mixed)
    simple = summary.where(~is_mixed)
    touched = summary.select(*CELL_KEY)
    base = current_cells(cells.join(touched, CELL_KEY, "left_semi")).select(
        *CELL_KEY, F.col("value").alias("b_val"))
    s = simple.join(base, CELL_KEY, "left").withColumn("v0", F.coalesce("p_val", "b_val"))
    n_inc = F.coalesce("n_inc", F.lit(0))
    counter = F.col("v0").isNull() | (F.octet_length("v0") == 8)
    suffix = F.aggregate(F.coalesce("apps", F.array()), F.lit(bytearray(b"")),
                         lambda acc, x: F.concat(acc, x["value"]))
    value = (
        F.when(n_inc == 0, F.concat(F.coalesce("v0", F.lit(bytearray(b""))), suffix))
        .when(counter, long_to_bytes(F.coalesce(bytes_to_long("v0"), F.lit(0).cast("long")) + F.col("inc_sum")))
        .otherwise(F.col("v0"))
    )
    # Skipped increments (the value is not a counter) leave the version at the last put.
    version = F.when((n_inc > 0) & ~counter, F.col("p_seq")).otherwise(
        F.greatest(F.coalesce("p_seq", F.lit(None).cast("long")), F.col("last_seq")))
    closed = s.where(~((n_inc > 0) & ~counter & F.col("p_seq").isNull())).select(
        *CELL_KEY, version.alias("ts"), value.alias("value"))
    return closed.unionByName(_mixed_cells(mixed, base, free)).unionByName(
        _fold_checked(cells, flagged))


def _mixed_cells(mixed: DataFrame, base: DataFrame, free: DataFrame) -> DataFrame:
    """Cells with both appends and increments after their last put, computed set-based.

    Appends only grow a value and increments keep it at 8 bytes, so the
    increments that apply are exactly those whose seq falls in the one window
    during which the value is 8 bytes long.  The window is found by folding
    over the cell's appends (gathered anyway: they form the value); the
    increments in it are summed with map-side combining and added to the
    first 8 bytes, which are the value at that time.
    """
    m = mixed.join(base, CELL_KEY, "left").withColumn("v0", F.coalesce("p_val", "b_val"))
    first_app = F.element_at("apps", 1)["seq"]
    start = F.when(F.col("v0").isNotNull(), F.col("v0")).when(
        F.col("first_inc") < first_app, F.lit(bytearray(8))).otherwise(F.lit(bytearray(b"")))
    m = m.withColumn("_start", start)
    length0 = F.octet_length("_start")
    init = F.struct(length0.cast("long").alias("cum"),
                    F.when(length0 == 8, F.lit(LONG_MIN)).cast("long").alias("lo"),
                    F.lit(None).cast("long").alias("hi"))

    def step(acc, x):
        grow = F.octet_length(x["value"]).cast("long")
        cum = acc["cum"] + grow
        hi = F.when(acc["hi"].isNull() & acc["lo"].isNotNull() & (grow > 0), x["seq"]).otherwise(acc["hi"])
        lo = F.when(acc["lo"].isNull() & (cum == 8), x["seq"]).otherwise(acc["lo"])
        return F.struct(cum.alias("cum"), lo.alias("lo"), hi.alias("hi"))

    m = m.withColumn("_win", F.aggregate("apps", init, step))
    # One row per mixed cell with a window: only these cells' increments are read again.
    bounds = m.where(F.col("_win.lo").isNotNull()).select(
        *CELL_KEY, "p_seq", F.col("_win.lo").alias("lo"), F.col("_win.hi").alias("hi"))
    in_window = (
        free.where(F.col("op") == "increment").join(bounds, CELL_KEY)
        .where((F.col("p_seq").isNull() | (F.col("seq") > F.col("p_seq")))
               & (F.col("seq") > F.col("lo")) & (F.col("hi").isNull() | (F.col("seq") < F.col("hi"))))
        .dropDuplicates(["seq"])
        .groupBy(*CELL_KEY)
        .agg(F.sum(bytes_to_long("value")).alias("w_sum"), F.max("seq").alias("w_seq"))
    )
    full = F.concat("_start", F.aggregate("apps", F.lit(bytearray(b"")), lambda acc, x: F.concat(acc, x["value"])))
    bumped = F.concat(long_to_bytes(bytes_to_long(F.substring(full, 1, 8)) + F.col("w_sum")),
                      F.substring(full, 9, F.octet_length(full)))
    value = F.when(F.col("w_sum").isNotNull(), bumped).otherwise(full)
    version = F.greatest(F.col("p_seq"), F.element_at("apps", -1)["seq"], F.col("w_seq"))
    return m.join(in_window, CELL_KEY, "left").select(*CELL_KEY, version.alias("ts"), value.alias("value"))


def _fold_checked(cells: DataFrame, flagged: DataFrame) -> DataFrame:
    """Cells linked by conditional puts, folded in seq order."""
    folded, _ = ordered_apply(cells, flagged.where(F.col("_chk").isNotNull()).drop("_chk"))
    return folded
