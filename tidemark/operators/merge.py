"""Key-based merge of winning changes into a table, as DataFrame joins.

One winner per key acts on every target row with an equal key (NULL keys
match nothing):

==========  ===================================  ==========================
action      key present in the target            key absent
==========  ===================================  ==========================
delete      rows removed; feed ``delete``        nothing (``delete_of_missing``)
upsert      rows replaced; feed pre/post image   inserted; feed ``insert``
insert      nothing (``insert_on_existing``)     inserted; feed ``insert``
NULL        nothing (``unknown_op``)             nothing (``unknown_op``)
==========  ===================================  ==========================

Plan shape, chosen so that the target table is never shuffled when the batch
is small:

* ``target LEFT JOIN winners`` — the winners side is the build side; Spark
  broadcasts it when its measured size is under the broadcast threshold
  (callers persist the winners first so the size is exact), and falls back to a
  sort-merge join otherwise. One pass over the target emits kept rows,
  replacements, pre-images, post-images and deletes through one ``explode``.
* Matched keys come from the same join, reduced with ``distinct`` (bounded by
  the batch, not the table). One pass over ``winners LEFT JOIN matched`` then
  emits inserts and the winners that changed nothing.

Every output row carries ``_section`` (``rows`` for the merged table,
``changes`` for the row-change feed, ``ignored`` for winners that changed
nothing) and ``_change_type`` (the feed change type, or the reason a winner
was ignored).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import (
    DELETE,
    INSERT,
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)

SECTION = "_section"
ROWS, CHANGES, IGNORED, QUARANTINE = "rows", "changes", "ignored", "quarantine"

A_DELETE, A_UPSERT, A_INSERT = "delete", "upsert", "insert"

UNKNOWN_OP = "unknown_op"
INSERT_ON_EXISTING = "insert_on_existing"
DELETE_OF_MISSING = "delete_of_missing"

_K, _A = "__k", "__a"

#: A target may also be given as stored rows of several versions, each with its version and
#: whether the version wrote the row or removed it.
VERSION, WRITTEN = "__version", "__written"


def op_action(op: Column, insert_overwrites: bool = False) -> Column:
    """Merge action of a change row's operation code, compared exactly."""
    return (
        F.when(op == OP_DELETE, A_DELETE)
        .when(op == OP_UPDATE, A_UPSERT)
        .when(op == OP_INSERT, A_UPSERT if insert_overwrites else A_INSERT)
    )


def change_action(change_type: Column, insert_overwrites: bool = False) -> Column:
    """Merge action of a feed row's change type."""
    return (
        F.when(change_type == DELETE, A_DELETE)
        .when(change_type == UPDATE_POSTIMAGE, A_UPSERT)
        .when(change_type == INSERT, A_UPSERT if insert_overwrites else A_INSERT)
    )


def _new(i: int) -> str:
    return f"__n{i}"


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str | None) -> str:
    """A string literal (or a typed NULL) for SQL text."""
    return "CAST(NULL AS STRING)" if value is None else "'" + value.replace("'", "''") + "'"


def _event(section: str, change: str | None, columns: Sequence[str], values: Sequence[str]) -> str:
    """SQL for one row of a merge's events."""
    fields = ", ".join(f"{sql_string(c)}, {v}" for c, v in zip(columns, values))
    return f"named_struct('{SECTION}', {sql_string(section)}, '_change_type', {sql_string(change)}, {fields})"


def merge_events(
    target: DataFrame,
    winners: DataFrame,
    key: str,
    action: Column,
    columns: Sequence[str] | None = None,
    sections: Sequence[str] = (ROWS, CHANGES),
) -> DataFrame:
    """Merge ``winners`` (at most one row per key) into ``target`` on ``key``.

    ``winners`` must hold the target's ``columns`` (the new row images);
    ``action`` is evaluated on ``winners``. Returns rows tagged with
    ``_section`` and ``_change_type`` followed by ``columns``; only the requested
    sections are produced. Each branch is one ``inline`` over a SQL ``CASE``
    producing an array of row structs, so a target row passes through a single
    generator and the plan is built with a handful of calls.

    If ``target`` has ``VERSION`` and ``WRITTEN``, its rows under a key (never NULL) are those
    that the key's last version wrote. Rows and winners then meet in one shuffle by key, which suits
    a target of little more than the batch's own keys; its ``rows`` can't be asked for.

    If ``winners`` have ``VERSION`` too, they belong to several merges, one per version and
    at most one per key in each. Events then carry their ``_commit_version``.
    """
    if VERSION in winners.columns and VERSION in target.columns:
        return _successive_events(target, winners, key, action, list(columns), sections)
    if VERSION in target.columns:
        return _versioned_events(target, winners, key, action, list(columns), sections)
    cols = list(columns or target.columns)
    w = winners.select(
        F.col(key).alias(_K),
        action.alias(_A),
        *[F.col(c).alias(_new(i)) for i, c in enumerate(cols)],
    )

    def old(section: str, change: str | None) -> str:
        return _event(section, change, cols, [sql_name(c) for c in cols])

    def new(section: str, change: str | None) -> str:
        return _event(section, change, cols, [_new(i) for i in range(len(cols))])

    def arr(items: list[str]) -> str:
        return f"array({', '.join(items)})" if items else "NULL"

    want_rows, want_changes = ROWS in sections, CHANGES in sections
    on_delete = [old(CHANGES, DELETE)] if want_changes else []
    on_upsert = ([new(ROWS, None)] if want_rows else []) + (
        [old(CHANGES, UPDATE_PREIMAGE), new(CHANGES, UPDATE_POSTIMAGE)] if want_changes else []
    )
    on_keep = [old(ROWS, None)] if want_rows else []

    joined = target.join(w, target[key] == w[_K], "left")
    pieces: list[DataFrame] = []
    if want_rows or want_changes:
        events = (
            f"inline(CASE WHEN {_A} = '{A_DELETE}' THEN {arr(on_delete)} "
            f"WHEN {_A} = '{A_UPSERT}' THEN {arr(on_upsert)} ELSE {arr(on_keep)} END)"
        )
        # Without the table rows, only touched rows can produce feed entries.
        source = joined if want_rows else joined.where(F.col(_K).isNotNull())
        pieces.append(source.selectExpr(events))

    # Keys of the batch that exist in the target: bounded by the batch size.
    matched = joined.where(F.col(_K).isNotNull()).select(_K).distinct().withColumn("__m", F.lit(True))
    side = w.join(matched, _K, "left")
    found, missing = "__m IS NOT NULL", "__m IS NULL"

    cases: list[str] = []
    ins_items = ([new(ROWS, None)] if want_rows else []) + ([new(CHANGES, INSERT)] if want_changes else [])
    if ins_items:
        cases.append(f"WHEN {_A} IN ('{A_UPSERT}', '{A_INSERT}') AND {missing} THEN {arr(ins_items)}")
    if IGNORED in sections:
        cases.append(f"WHEN {_A} IS NULL THEN {arr([new(IGNORED, UNKNOWN_OP)])}")
        cases.append(f"WHEN {_A} = '{A_INSERT}' AND {found} THEN {arr([new(IGNORED, INSERT_ON_EXISTING)])}")
        cases.append(f"WHEN {_A} = '{A_DELETE}' AND {missing} THEN {arr([new(IGNORED, DELETE_OF_MISSING)])}")
    if cases:
        pieces.append(side.selectExpr(f"inline(CASE {' '.join(cases)} END)"))

    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def _versioned_events(
    stored: DataFrame, winners: DataFrame, key: str, action: Column, cols: list[str], sections: Sequence[str]
) -> DataFrame:
    """``merge_events`` for stored rows of several versions, without the ``rows`` section."""
    before = [sql_name(c) for c in cols]
    after = [f"__new.{c}" for c in before]
    new = winners.withColumn(_A, action).selectExpr(*before, f"CAST(NULL AS BIGINT) AS {VERSION}", f"CAST(NULL AS BOOLEAN) AS {WRITTEN}", _A)
    old = stored.selectExpr(*before, VERSION, WRITTEN, f"CAST(NULL AS STRING) AS {_A}")
    same_key = f"OVER (PARTITION BY {sql_name(key)})"
    met = old.unionAll(new).selectExpr(
        *before,
        VERSION,
        WRITTEN,
        f"max(CASE WHEN {VERSION} IS NOT NULL THEN struct({VERSION}, {WRITTEN}) END) {same_key} AS __last",
        f"first(CASE WHEN {VERSION} IS NULL THEN struct({', '.join(before)}, {_A}) END, true) {same_key} AS __new",
    )
    do, held = f"__new.{_A}", f"{WRITTEN} AND {VERSION} = __last.{VERSION}"
    found = f"coalesce(__last.{WRITTEN}, false)"
    cases = [
        f"WHEN {VERSION} IS NOT NULL AND NOT ({held}) THEN NULL",
        f"WHEN {VERSION} IS NOT NULL AND {do} = '{A_DELETE}' THEN array({_event(CHANGES, DELETE, cols, before)})",
        f"WHEN {VERSION} IS NOT NULL AND {do} = '{A_UPSERT}' "
        f"THEN array({_event(CHANGES, UPDATE_PREIMAGE, cols, before)}, {_event(CHANGES, UPDATE_POSTIMAGE, cols, after)})",
        f"WHEN {VERSION} IS NOT NULL THEN NULL",
        f"WHEN {do} IN ('{A_UPSERT}', '{A_INSERT}') AND NOT {found} THEN array({_event(CHANGES, INSERT, cols, before)})",
    ]
    if IGNORED in sections:
        cases += [
            f"WHEN {do} IS NULL THEN array({_event(IGNORED, UNKNOWN_OP, cols, before)})",
            f"WHEN {do} = '{A_INSERT}' THEN array({_event(IGNORED, INSERT_ON_EXISTING, cols, before)})",
            f"WHEN {do} = '{A_DELETE}' AND NOT {found} THEN array({_event(IGNORED, DELETE_OF_MISSING, cols, before)})",
        ]
    return met.selectExpr(f"inline(CASE {' '.join(cases)} END)")


def _successive_events(
    stored: DataFrame, winners: DataFrame, key: str, action: Column, cols: list[str], sections: Sequence[str]
) -> DataFrame:
    """``_versioned_events`` of several merges, each into what the one before it left.

    Stored rows tell what the first delete or update of their key did to them. Later changes
    of the key find copies of the last row written, as many as the update before them replaced.
    """
    names = [sql_name(c) for c in cols]
    row, own_key = f"struct({', '.join(names)})", sql_name(key)
    new = winners.withColumn(_A, action).selectExpr(*names, VERSION, f"CAST(NULL AS BOOLEAN) AS {WRITTEN}", _A, "true AS __new")
    old = stored.selectExpr(*names, VERSION, WRITTEN, f"CAST(NULL AS STRING) AS {_A}", "false AS __new")
    same_key = f"OVER (PARTITION BY {own_key})"
    before = f"OVER (PARTITION BY {own_key} ORDER BY {VERSION} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    writes = f"__new AND ({_A} = '{A_UPSERT}' OR {_A} = '{A_INSERT}' AND NOT __found)"
    met = (
        old.unionAll(new)
        .selectExpr(
            "*",
            f"max(CASE WHEN NOT __new THEN struct({VERSION}, {WRITTEN}) END) {same_key} AS __last",
            f"min(CASE WHEN __new AND {_A} IN ('{A_DELETE}', '{A_UPSERT}') THEN struct({VERSION}, {_A}, {row} AS __row) END) {same_key} AS __first",
            f"last(CASE WHEN {_A} IS NOT NULL THEN {_A} <> '{A_DELETE}' END, true) {before} AS __left",
        )
        .selectExpr(
            "*",
            f"NOT __new AND {WRITTEN} AND {VERSION} = __last.{VERSION} AS __held",
            f"{own_key} IS NOT NULL AND coalesce(__left, __last.{WRITTEN}, false) AS __found",
        )
        .selectExpr(
            "*",
            f"last(CASE WHEN {writes} THEN {row} END, true) {before} AS __old",
            f"CASE WHEN max({writes} AND NOT __found) {before} THEN 1 ELSE CAST(count_if(__held) {same_key} AS INT) END AS __copies",
        )
    )
    first, found = [f"__first.__row.{c}" for c in names], [f"__old.{c}" for c in names]

    def copies(*events: str) -> str:
        return f"flatten(array_repeat(array({', '.join(events)}), __copies))"

    cases = [
        "WHEN NOT __new AND NOT __held THEN NULL",
        f"WHEN NOT __new AND __first.{_A} = '{A_DELETE}' THEN array({_event(CHANGES, DELETE, cols, names)})",
        f"WHEN NOT __new AND __first.{_A} = '{A_UPSERT}' "
        f"THEN array({_event(CHANGES, UPDATE_PREIMAGE, cols, names)}, {_event(CHANGES, UPDATE_POSTIMAGE, cols, first)})",
        "WHEN NOT __new THEN NULL",
        f"WHEN {_A} IN ('{A_UPSERT}', '{A_INSERT}') AND NOT __found THEN array({_event(CHANGES, INSERT, cols, names)})",
        f"WHEN {_A} = '{A_DELETE}' AND __found AND __old IS NOT NULL THEN {copies(_event(CHANGES, DELETE, cols, found))}",
        f"WHEN {_A} = '{A_UPSERT}' AND __old IS NOT NULL "
        f"THEN {copies(_event(CHANGES, UPDATE_PREIMAGE, cols, found), _event(CHANGES, UPDATE_POSTIMAGE, cols, names))}",
    ]
    if IGNORED in sections:
        cases += [
            f"WHEN {_A} IS NULL THEN array({_event(IGNORED, UNKNOWN_OP, cols, names)})",
            f"WHEN {_A} = '{A_INSERT}' THEN array({_event(IGNORED, INSERT_ON_EXISTING, cols, names)})",
            f"WHEN {_A} = '{A_DELETE}' AND NOT __found THEN array({_event(IGNORED, DELETE_OF_MISSING, cols, names)})",
        ]
    version = f"CASE WHEN __new THEN {VERSION} ELSE __first.{VERSION} END AS _commit_version"
    return met.selectExpr(version, f"inline(CASE {' '.join(cases)} END)")


def merged_rows(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The merged table from ``merge_events`` output."""
    return events.where(F.col(SECTION) == ROWS).select(*columns)


def apply_merge(
    target: DataFrame,
    winners: DataFrame,
    key: str,
    action: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The target after the merge, one row per stored row."""
    cols = list(columns or target.columns)
    return merged_rows(merge_events(target, winners, key, action, cols, sections=(ROWS,)), cols)
