"""Change capture and replay.

A change log has ``op`` (``I``, ``U`` or ``D``), ``change_time``,
``change_seq`` (a tie-breaker, may be NULL) and the table's columns.  ``I``
and ``U`` carry the whole new row; ``D`` carries the key.

Replay never loops over the log.  Keys are independent and ``I``/``U`` carry
whole rows, so the state of each key after a window has a closed form:

* its last ``I`` or ``D`` decides whether it is alive; with neither, it is
  alive if the base table has it;
* a live key with changes takes the payload of its last ``I`` or ``U``;
* a key without changes keeps its base row.

That is one aggregation by key (``max_by``, combined map-side, so a hot key
costs one row per map task) and one outer join with the base.  A plain
"last change wins" upsert would be wrong: it revives a row on ``U`` after
``D`` and creates one on ``U`` for an absent key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.instants import instant
from tidemark.operators.scan import latest_in_key, max_before, previous_in_key

OPS = ("I", "U", "D")

LOG_META = ("op", "change_time", "change_seq")


def op_rank(op: Column) -> Column:
    """Order of operations that share change_time and change_seq: deletes
    first, so a key moved by one statement is freed before it is taken again."""
    return F.when(op == "D", 0).when(op == "I", 1).when(op == "U", 2)


def order_columns(df: DataFrame) -> DataFrame:
    """Add NOT NULL columns that order a key's changes: time, then sequence
    (NULL first), then D, I, U."""
    return (
        df.withColumn("_o_seq_set", F.col("change_seq").isNotNull())
        .withColumn("_o_seq", F.coalesce(F.col("change_seq"), F.lit(0)))
        .withColumn("_o_op", F.coalesce(op_rank(F.col("op")), F.lit(3)))
    )


ORDER = ("change_time", "_o_seq_set", "_o_seq", "_o_op")


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def is_valid(keys: Sequence[str]) -> Column:
    cond = F.col("op").isin(*OPS)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def change_window(log: DataFrame, from_ts, to_ts, time_col: str = "change_time") -> DataFrame:
    """Changes with ``from_ts < time <= to_ts``; every row and column as logged.

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    t = F.col(time_col)
    return log.filter((t > instant(from_ts)) & (t <= instant(to_ts)))


def settle_changes(changes: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key: the deciding ``I``/``D`` (``_last_id``) and last ``I``/``U`` row (``_last_row``).

    Also keeps the ordering values of both (``_id_at``, ``_row_at``) so that
    settled states can be merged again later, in any grouping.
    """
    valid = order_columns(changes.filter(is_valid(keys)))
    ok = order_key()
    row = F.struct(*[F.col(c) for c in payload])
    # Rows that tie on time, sequence and operation are told apart by their
    # payload, so a rerun always picks the same one.
    row_at = F.struct(*[F.col(c) for c in ORDER], row.alias("_payload"))
    return valid.groupBy(*keys).agg(
        F.max_by(F.col("op"), F.when(F.col("op") != "U", ok)).alias("_last_id"),
        F.max(F.when(F.col("op") != "U", ok)).alias("_id_at"),
        F.max_by(row, F.when(F.col("op") != "D", row_at)).alias("_last_row"),
        F.max(F.when(F.col("op") != "D", row_at)).alias("_row_at"),
    )


def merge_settled(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine two settled states of disjoint change sets (any order)."""
    both = a.unionByName(b)
    return both.groupBy(*keys).agg(
        F.max_by("_last_id", "_id_at").alias("_last_id"),
        F.max("_id_at").alias("_id_at"),
        F.max_by("_last_row", "_row_at").alias("_last_row"),
        F.max("_row_at").alias("_row_at"),
    )


def apply_settled(base: DataFrame | None, settled: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """The table after applying settled changes to ``base`` (or to an empty table).

    One full outer join by key.
    """
    payload = [c for c in columns if c not in keys]
    if base is None:
        live = settled.filter(F.col("_last_id") == "I")
        return live.select(*[F.col(k) for k in keys], *[F.col("_last_row")[c].alias(c) for c in payload]) \
            .select(*columns)
    changed = F.col("_last_row").isNotNull()
    joined = base.select(*columns).withColumn("_in_base", F.lit(True)).join(settled, list(keys), "full")
    alive = F.when(F.col("_last_id").isNotNull(), F.col("_last_id") == "I").otherwise(
        F.col("_in_base").isNotNull()
    )
    return joined.filter(alive).select(
        *[F.col(k) for k in keys],
        *[F.when(changed, F.col("_last_row")[c]).otherwise(F.col(c)).alias(c) for c in payload],
    ).select(*columns)


def replay_changes(base: DataFrame | None, log: DataFrame, keys: Sequence[str],
                   from_ts=None, to_ts=None, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply the window ``(from_ts, to_ts]`` of ``log`` to ``base`` as a
    row-by-row replay in time order would.

    Invalid rows (unknown operation, NULL key) are ignored; report them with
    ``replay_conflicts``.  ``base`` may be None for an empty table, then
    ``columns`` names the table's columns.
    """
    if not keys:
        raise ValueError("replay needs a key")
    if columns is None:
        columns = base.columns
    window = log if from_ts is None else change_window(log, from_ts, to_ts)
    settled = settle_changes(window, keys, [c for c in columns if c not in keys])
    return apply_settled(base, settled, keys, columns)


def replay_outcomes(base: DataFrame, log: DataFrame, keys: Sequence[str], from_ts=None, to_ts=None) -> DataFrame:
    """How many keys a window inserts, updates, deletes or leaves without effect.

    ``inserted``: absent from the base and alive after; ``updated``: in the
    base and alive with a new row; ``deleted``: in the base and gone;
    ``no_effect``: absent before and after (an update of a missing key, or
    an insert deleted again).  Keys without valid changes are not counted.
    """
    window = log if from_ts is None else change_window(log, from_ts, to_ts)
    payload = [c for c in base.columns if c not in keys]
    settled = settle_changes(window, keys, payload).select(*keys, "_last_id")
    in_base = base.select(*keys).join(settled.select(*keys), list(keys), "left_semi") \
        .withColumn("_in_base", F.lit(True))
    flagged = settled.join(in_base, list(keys), "left")
    was = F.col("_in_base").isNotNull()
    alive = F.when(F.col("_last_id").isNotNull(), F.col("_last_id") == "I").otherwise(was)
    outcome = (F.when(was & alive, "updated").when(was, "deleted")
               .when(alive, "inserted").otherwise("no_effect"))
    return flagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).cast("long").alias("keys"))


def replay_conflicts(base: DataFrame, log: DataFrame, keys: Sequence[str],
                     from_ts=None, to_ts=None, chunks: int = 200) -> DataFrame:
    """Log rows of the window that a strict row-by-row replay would abort on.

    One row per offending occurrence and kind: ``unknown_op``, ``null_key``,
    ``repeated_change`` (same key, time and sequence as another row, NULLs
    equal) and ``insert_on_live_key``.  Rows are first counted per
    (op, key, time, sequence), so exact copies cost one row each however
    many there are; occurrences are expanded only at the end.
    """
    if not keys:
        raise ValueError("replay needs a key")
    window = log if from_ts is None else change_window(log, from_ts, to_ts)
    ident = ["op", *keys, "change_time", "change_seq"]
    groups = window.groupBy(*ident).agg(F.count(F.lit(1)).alias("_n"))

    def occurrences(df: DataFrame, kind: str, n: Column) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), *ident, n.alias("_k")).filter(F.col("_k") > 0)

    unknown = occurrences(groups.filter(~F.coalesce(F.col("op").isin(*OPS), F.lit(False))),
                          "unknown_op", F.col("_n"))
    null_cond = F.lit(False)
    for k in keys:
        null_cond = null_cond | F.col(k).isNull()
    nulls = occurrences(groups.filter(null_cond), "null_key", F.col("_n"))

    same = [*keys, "change_time", "change_seq"]
    totals = groups.groupBy(*same).agg(F.sum("_n").alias("_total")).filter(F.col("_total") > 1)
    cond = None
    for c in same:
        e = groups[c].eqNullSafe(totals[c])
        cond = e if cond is None else cond & e
    repeated = occurrences(groups.join(totals, cond, "left_semi"), "repeated_change", F.col("_n"))

    # Inserts on live keys: only I and D change liveness.
    ids = order_columns(groups.filter(is_valid(keys) & F.col("op").isin("I", "D")))
    with_prev = previous_in_key(ids, keys, list(ORDER), "op", "_prev", chunks)
    inserts = with_prev.filter(F.col("op") == "I")
    # Base keys that receive an insert: a semi join that adaptive execution
    # turns into a broadcast when the inserts are few, so the base is not shuffled.
    in_base = base.select(*keys).join(inserts.select(*keys).distinct(), list(keys), "left_semi") \
        .withColumn("_in_base", F.lit(True))
    inserts = inserts.join(in_base, list(keys), "left")
    first_live = F.when(F.col("_prev").isNotNull(), F.col("_prev") == "I").otherwise(
        F.col("_in_base").isNotNull()
    )
    n_conflicts = F.col("_n") - 1 + F.when(first_live, 1).otherwise(0)
    live = occurrences(inserts, "insert_on_live_key", n_conflicts)

    found = unknown.unionByName(nulls).unionByName(repeated).unionByName(live)
    return found.select(
        "kind", F.explode(F.array_repeat(F.struct(*ident), F.col("_k").cast("int"))).alias("r")
    ).select("kind", *[F.col("r")[c].alias(c) for c in ["op", *keys, "change_time", "change_seq"]])


def capture_changes(events: DataFrame, key: str | Sequence[str], before: str = "before", after: str = "after",
                    time_col: str = "event_time", seq_col: str = "event_seq") -> DataFrame:
    """Turn before/after row events into a change log keyed by ``key``, one column or several.

    Insert (no before) gives ``I`` with the after row; update with an
    unchanged key gives ``U`` with the after row; delete gives ``D`` with the
    old key only; an update that moves the key gives ``D`` (old key) and
    ``I`` (new row).  Events with neither image give nothing.  No shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = events.schema[after].dataType.fieldNames()
    b, a = F.col(before), F.col(after)

    def change(op: str, image: Column, key_only: bool) -> Column:
        cols = [
            (image[f] if (f in keys or not key_only) else F.lit(None).cast(events.schema[after].dataType[f].dataType)).alias(f)
            for f in fields
        ]
        return F.struct(F.lit(op).alias("op"), *cols)

    same_key = F.struct(*[b[k] for k in keys]).eqNullSafe(F.struct(*[a[k] for k in keys]))
    first = (
        F.when(b.isNull() & a.isNotNull(), change("I", a, False))
        .when(b.isNotNull() & a.isNotNull() & same_key, change("U", a, False))
        .when(b.isNotNull(), change("D", b, True))
    )
    second = F.when(b.isNotNull() & a.isNotNull() & ~same_key, change("I", a, False))
    return (
        events.select(
            F.col(time_col).alias("change_time"),
            F.col(seq_col).alias("change_seq"),
            F.explode(F.filter(F.array(first, second), lambda x: x.isNotNull())).alias("c"),
        )
        .select(F.col("c.op").alias("op"), "change_time", "change_seq",
                *[F.col("c")[f].alias(f) for f in fields])
    )


def row_history(log: DataFrame, keys: Sequence[str], columns: Sequence[str], chunks: int = 200) -> DataFrame:
    """Every version of every row that replaying ``log`` on an empty table goes through.

    A version is the key, ``valid_from``, ``valid_to`` (NULL if it still holds) and the other ``columns``.  States
    are taken after all changes of one ``change_time``, by the rules of ``replay_changes``; equal ones that follow each other are one
    version, so versions of a key never overlap.  A key with many changes is scanned in chunks.
    """
    payload = [c for c in columns if c not in keys]
    settled = settle_changes(log, [*keys, "change_time"], payload).select(*keys, "change_time", "_last_id", "_last_row")
    states = latest_in_key(settled, keys, ["change_time"], ["_last_id", "_last_row"], chunks)
    state = F.when(F.col("_last_id") == "I", F.struct(F.col("_last_row").alias("row")))  # NULL while the row is absent
    states = previous_in_key(states.select(*keys, "change_time", state.alias("state")).withColumn("held", F.struct("state")), keys, ["change_time"], "held", "before", chunks)
    turns = states.filter(~F.col("state").eqNullSafe(F.col("before.state"))).withColumn("back", F.expr("timestamp_ntz'1970-01-01' - change_time"))
    versions = previous_in_key(turns, keys, ["back"], "change_time", "valid_to", chunks)
    return versions.filter("state is not null").select(
        *keys, F.col("change_time").alias("valid_from"), "valid_to", *[F.col("state.row")[c].alias(c) for c in payload])


def capture_gaps(events: DataFrame, key: str, before: str = "before", after: str = "after",
                 time_col: str = "event_time", seq_col: str = "event_seq", chunks: int = 200) -> DataFrame:
    """Row events whose before image contradicts what earlier events left: changes were lost or misordered.

    An event is compared with the latest earlier one that names its old key.  Several may tie, and one
    that left exactly the before image is enough.  Kind ``absent``: they left no row; ``changed``: they left other rows.
    The first event of a key has nothing to contradict.  Repeated events count once.
    """
    place = [key, time_col, seq_col]
    events = events.select(time_col, seq_col, before, after).distinct().checkpoint()
    b, a = F.col(before), F.col(after)
    # what an event leaves under each key that it names
    old = events.select(b[key].alias(key), time_col, seq_col, F.when(a[key] == b[key], a).alias("left"))
    new = events.filter(~a[key].eqNullSafe(b[key])).select(a[key].alias(key), time_col, seq_col, a.alias("left"))
    named = old.union(new).filter(F.col(key).isNotNull())
    marks = named.groupBy(*place).agg(F.count("left").alias("rows")).withColumn("mark", F.struct(time_col, seq_col, "rows"))
    marks = previous_in_key(marks, [key], [time_col, seq_col], "mark", "last", chunks).filter("last is not null")
    checked = events.select(b[key].alias(key), time_col, seq_col, b.alias("held")).join(marks.select(*place, "last"), place)
    left = named.filter("left is not null").select(F.col(key).alias("k"), F.col(time_col).alias("t"), F.col(seq_col).alias("s"), "left")
    sound = (F.col(key) == F.col("k")) & (F.col(f"last.{time_col}") == F.col("t")) & (F.col(f"last.{seq_col}") == F.col("s")) & F.col("held").eqNullSafe(F.col("left"))
    return checked.join(left, sound, "left_anti").select(
        time_col, seq_col, key, F.when(F.col("last.rows") == 0, "absent").otherwise("changed").alias("kind"))


def late_changes(log: DataFrame, key: str, chunks: int = 200) -> DataFrame:
    """Log rows stamped earlier than a change logged before them (by sequence).

    ``ahead_time`` is the greatest ``change_time`` among rows with a smaller
    ``change_seq``; rows without a sequence take no part.  Copies are
    reported once.  The running maximum is a chunked scan, not a global
    window, so it spreads over the cluster.
    """
    rows = (
        log.filter(F.col("change_seq").isNotNull())
        .select(key, "op", "change_seq", "change_time")
        .distinct()
    )
    scanned = max_before(rows, "change_seq", "change_time", "ahead_time", chunks)
    return scanned.filter(F.col("change_time") < F.col("ahead_time")).select(
        key, "op", "change_seq", "change_time", "ahead_time",
        F.timestamp_diff("SECOND", F.col("change_time"), F.col("ahead_time")).cast("long")
        .alias("lag_seconds"),
    )

