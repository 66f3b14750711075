"""Link the rows of several tables on a shared join key.

A linked row is an *entity*. It contains the key, an ``in_<table>`` flag for every table, and each
table's other columns as ``<table>_<column>``, which are null if the table has no matching row.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, isnotnull, when

from firmweave.operators.frames import union_all
from firmweave.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    find_hot_keys,
    repartition_salted,
    explode_salts,
)
from firmweave.workspace import run_concurrently


def link(
    tables: Mapping[str, DataFrame],
    key: str,
    ambiguous: str | None = None,
    admit: Column | None = None,
    keep_set_aside: bool = True,
    from_files: bool = False,
) -> DataFrame:
    """Full outer join the tables on ``key``, returning one entity per combination of matching rows.

    With an ambiguous table and two others, every row is shuffled only once.

    Args:
        tables: Two or more tables by name.
        ambiguous: The table, if any, in which a duplicate key does not identify a single entity. Each of
            its rows with such a key becomes a standalone entity, with ``set_aside`` true.
        admit: A predicate on the key. Rows that fail it or have a null key are dropped.
            Unlike a filter on the input tables, it is not re-evaluated during hot key detection.
        keep_set_aside: If false, ``set_aside`` entities are dropped, before the shuffle in the case of hot keys.
        from_files: Whether all tables are read from files with no intermediate shuffle. Row order is then
            deterministic across task retries, so hot key rows need not be read separately and sorted.
    """
    if len(tables) < 2:
        raise ValueError("Linking needs at least two tables.")
    value_cols = {
        name: [column for column in df.columns if column != key]
        for name, df in tables.items()
    }
    key_filter = isnotnull(key) if admit is None else isnotnull(key) & admit
    sides = {
        name: _pack_row_struct(df.where(key_filter), key, value_cols[name], name)
        for name, df in tables.items()
    }
    hot_keys, ambiguous_hot_keys = _detect_link_hot_keys(tables, key, ambiguous)
    if ambiguous_hot_keys and not keep_set_aside:
        sides[ambiguous], ambiguous_hot_keys = sides[ambiguous].where(
            ~ambiguous_hot_keys.matches()
        ), HotKeys(col(key))
    if hot_keys or ambiguous_hot_keys:
        linked_df = _link_salted(
            sides, key, ambiguous, hot_keys, ambiguous_hot_keys, from_files
        )
    else:
        linked_df = _link_tables(sides, [key], ambiguous)
    if not keep_set_aside:
        linked_df = linked_df.where("NOT set_aside")
    flag_exprs = (f"{name} IS NOT NULL AS in_{name}" for name in tables)
    value_exprs = (
        f"{name}.`{column}` AS `{name}_{column}`"
        for name in tables
        for column in value_cols[name]
    )
    return linked_df.selectExpr(f"`{key}`", "set_aside", *flag_exprs, *value_exprs)


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs exactly once. All rows of a duplicate key are dropped, including the first."""
    first_values = (
        F.first(column).alias(column) for column in df.columns if column != key
    )
    return (
        df.groupBy(key)
        .agg(count(key).alias("_rows"), *first_values)
        .where("_rows = 1")
        .drop("_rows")
    )


def _pack_row_struct(
    df: DataFrame, key: str, columns: Sequence[str], name: str
) -> DataFrame:
    """Pack the non-key columns into a struct, so that a missing row can be distinguished from an all-null row."""
    fields = ", ".join(f"`{column}`" for column in columns)
    return df.selectExpr(f"`{key}`", f"struct({fields}) AS {name}")


def _detect_link_hot_keys(
    tables: Mapping[str, DataFrame], key: str, ambiguous: str | None
) -> list[HotKeys]:
    """Return the hot keys of the regular tables, where duplicates fan out, and those of the ambiguous table."""
    regular_tables = {name: df for name, df in tables.items() if name != ambiguous}
    if not ambiguous:
        return [find_hot_keys(regular_tables, col(key)), HotKeys(col(key))]
    jobs = (
        partial(find_hot_keys, group, col(key))
        for group in (regular_tables, {ambiguous: tables[ambiguous]})
    )
    return run_concurrently(tables[ambiguous].sparkSession, jobs)


def _link_tables(
    sides: Mapping[str, DataFrame], on: Sequence[str], ambiguous: str | None
) -> DataFrame:
    first, *others = (name for name in sides if name != ambiguous)
    if ambiguous:
        linked_df = _attach_unambiguous(
            union_all([sides[first], sides[ambiguous]]), on, first, ambiguous
        )
    else:
        linked_df = sides[first].selectExpr("*", "false AS set_aside")
    for name in others:
        linked_df = _join_linkable(linked_df, sides[name], on, name)
    return linked_df


def _attach_unambiguous(
    union_df: DataFrame, on: Sequence[str], base_table: str, ambiguous: str
) -> DataFrame:
    """Attach the ambiguous table's row to the base table's rows if it is the only one with that key.

    A single window replaces a count and a full outer join. Unlike that join, it leaves the
    rows partitioned by key for the next join.
    """
    quoted_keys = [f"`{column}`" for column in on]
    key_window = f"OVER (PARTITION BY {', '.join(quoted_keys)})"
    counts_df = union_df.selectExpr(
        "*",
        f"count({base_table}) {key_window} AS _hosts",
        f"first({ambiguous}, true) {key_window} AS _partner",
        f"count({ambiguous}) {key_window} > 1 {f'OR {SALT_COLUMN} < 0' if SALT_COLUMN in on else ''} AS _shared",
    )
    return counts_df.where(
        f"{base_table} IS NOT NULL OR _shared OR _hosts = 0"
    ).selectExpr(
        *quoted_keys,
        base_table,
        f"IF(_shared, {ambiguous}, _partner) AS {ambiguous}",
        f"_shared AND {base_table} IS NULL AS set_aside",
    )


def _join_linkable(
    linked_df: DataFrame, other_df: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Full outer join another table, leaving ``set_aside`` rows unmatched."""
    other_df = other_df.selectExpr(
        name, *(f"`{column}` AS `_other_{column}`" for column in on)
    )
    join_condition = " AND ".join(f"`{column}` = `_other_{column}`" for column in on)
    return linked_df.join(
        other_df, expr(f"{join_condition} AND NOT set_aside"), "full"
    ).selectExpr(
        *(f"coalesce(`{column}`, `_other_{column}`) AS `{column}`" for column in on),
        *(column for column in linked_df.columns if column not in (*on, "set_aside")),
        name,
        "coalesce(set_aside, false) AS set_aside",
    )


def _link_salted(
    sides: Mapping[str, DataFrame],
    key: str,
    ambiguous: str | None,
    hot_keys: HotKeys,
    ambiguous_hot_keys: HotKeys,
    from_files: bool,
) -> DataFrame:
    """Link with a salted join: salt the largest side of each hot key and replicate the other sides to every salt.

    Rows of the ambiguous table with a key in ``ambiguous_hot_keys`` are known to be standalone entities.
    They need no join match, so they are distributed over negative salts.
    """
    salted = {}
    for name, df in sides.items():
        side_hot_keys = hot_keys
        salts = hot_keys.salts(name)
        if name == ambiguous:
            side_hot_keys = ambiguous_hot_keys
            salts = when(
                ambiguous_hot_keys.matches(), array(-1 - ambiguous_hot_keys.one_salt())
            ).otherwise(salts)
        salted[name] = explode_salts(
            side_hot_keys.in_fixed_order(df, name, from_files), salts
        )
    if hot_keys:
        # The first table and the ambiguous one are shuffled together, matching the other sides' partition count.
        _, *others = (name for name in sides if name != ambiguous)
        salted |= {name: repartition_salted(salted[name], [key]) for name in others}

    # Drop replicas that are not real entities: copies of set-aside rows, and copies that matched no salted row.
    is_replica = when(col("set_aside"), col(SALT_COLUMN) > 0)
    for name in sides:
        is_replica = is_replica.when(hot_keys.held_by(name), col(name).isNull())
    return _link_tables(salted, [key, SALT_COLUMN], ambiguous).where(
        ~is_replica.otherwise(False)
    )
