"""Idempotent, order-independent field-level upserts.

Every value carries the version stamp of the row that set it, and the highest stamp wins. A merge
is then a plain aggregation over stored rows and patches, so duplicate or late patches are safe.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.operators.columns import named, with_computed_columns

SET_BY_COLUMN = "set_by"
ENTRY_STAMPS_TYPE = "array<struct<source: bigint, position: int>>"

# Number of consecutive sources that a single task replays per key.
SOURCES_PER_BUCKET = 1024


@dataclass(frozen=True)
class FieldMergeSpec:
    """A table's merge keys and its ``groups`` of fields that are always updated together.

    Stored rows and patches share a schema: keys, fields and ``set_by``, which holds one stamp
    per group (null if the group is not set). Every patch sets the first group.

    ``by_entry`` optionally names a map field in the first group to merge key by key. Its
    companion field ``<name>_set_by`` holds one stamp per map entry (null in a patch).
    """

    keys: Sequence[str]
    groups: Mapping[str, Sequence[str]]
    by_entry: str | None = None

    @property
    def fields(self) -> list[str]:
        """All field names, in table order."""
        return [name for group in self.groups.values() for name in group]

    def patches(
        self,
        df: DataFrame,
        order_columns: tuple[str, str],
        values: Mapping[str, Column],
        group_conditions: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Convert input rows to patches.

        ``order_columns`` names the columns holding a row's source and its position in that
        source. Keys and fields come from ``values``, falling back to the column of the same name.
        ``group_conditions`` determines when each group is set.
        """
        stamp = F.expr(
            "struct(bigint({}) AS source, int({}) AS position)".format(*order_columns)
        )
        conditions = group_conditions or {}
        stamps = {
            g: F.when(conditions[g], stamp) if g in conditions else stamp
            for g in self.groups
        }
        columns = [
            values[n].alias(n) if n in values else n for n in (*self.keys, *self.fields)
        ]
        return with_computed_columns(
            df, **{SET_BY_COLUMN: F.struct(*named(**stamps))}
        ).select(*columns, SET_BY_COLUMN)

    def merge(self, stored_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        """Return one row per key with the latest values of each field group."""
        packed_df = self._cells(stored_df.unionByName(patches_df))
        latest_df = (
            self._latest_entries(packed_df)
            if self.by_entry
            else self._latest(packed_df, self.keys)
        )
        values = [
            f"_{group}.{name}" for group, names in self.groups.items() for name in names
        ]
        stamps = ", ".join(f"_{group}.stamp AS {group}" for group in self.groups)
        return latest_df.selectExpr(
            *self.keys, *values, f"struct({stamps}) AS {SET_BY_COLUMN}"
        )

    def effects(
        self,
        stored_df: DataFrame,
        patches_df: DataFrame,
        tracked_fields: Collection[str] | None = None,
    ) -> DataFrame:
        """Return each patch's keys and ``created``/``modified`` flags, as if applied in sequence.

        A patch modifies a row if it changes any of the ``tracked_fields`` (default: all fields).
        A key's patches are replayed in buckets, each starting from the merged state of the
        preceding buckets, so that a hot key does not end up in a single task.
        """
        if tracked_fields is not None:
            return self._narrowed(tracked_fields).effects(stored_df, patches_df)
        first_group = f"_{next(iter(self.groups))}"
        bucketed_df = self._cells(patches_df).selectExpr(
            "*",
            f"{first_group}.stamp.source div {SOURCES_PER_BUCKET} AS stretch",
            f"{first_group}.stamp AS step",
        )
        combined_df = bucketed_df.unionByName(
            self._cells(stored_df), allowMissingColumns=True
        )
        initial_state_df = self._latest(
            combined_df, [*self.keys, "stretch"]
        ).selectExpr(
            *self.keys, "stretch", *self._state_before(self.keys, "stretch", "_")
        )
        replay_df = bucketed_df.unionByName(
            initial_state_df, allowMissingColumns=True
        ).selectExpr(
            "*", *self._state_before([*self.keys, "stretch"], "step", "before_")
        )
        # Wrap stamps in arrays so that a null compares lowest instead of making the result null.
        change_conditions = [
            f"(array(_{group}.stamp) > array(before_{group}.stamp)"
            f" AND NOT _{group}.{name} <=> before_{group}.{name})"
            for group, names in self.groups.items()
            for name in names
        ]
        return replay_df.filter("step IS NOT NULL").selectExpr(
            *self.keys,
            f"before{first_group} IS NULL AS created",
            f"before{first_group} IS NOT NULL AND ({' OR '.join(change_conditions) or 'false'}) AS modified",
        )

    def _narrowed(self, tracked_fields: Collection[str]) -> FieldMergeSpec:
        groups = {
            g: [name for name in names if name in tracked_fields]
            for g, names in self.groups.items()
        }
        first_group = next(iter(groups))
        return FieldMergeSpec(
            self.keys,
            {g: names for g, names in groups.items() if names or g == first_group},
        )

    def _cells(self, df: DataFrame) -> DataFrame:
        """Select the keys and pack each group's stamp and values into a struct."""
        group_structs = [
            "struct({}) AS _{}".format(
                ", ".join([f"{SET_BY_COLUMN}.{group} AS stamp", *names]), group
            )
            for group, names in self.groups.items()
        ]
        return df.selectExpr(*self.keys, *group_structs)

    def _latest(
        self, packed_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        latest_aggs = [
            F.expr(f"{_latest_value_sql(group)} AS _{group}") for group in self.groups
        ]
        return packed_df.groupBy(*keys).agg(*latest_aggs, *extra_aggs)

    def _latest_entries(self, packed_df: DataFrame) -> DataFrame:
        """Return the latest values per key, merging the ``by_entry`` map entry by entry.

        Only the latest patch for each set of map keys matters, so few maps are collected.
        """
        first_group = f"_{next(iter(self.groups))}"
        values = f"{first_group}.{self.by_entry}"
        stamps = f"{first_group}.{self.by_entry}_{SET_BY_COLUMN}"
        hashed_df = packed_df.withColumn(
            "_shape", F.expr(f"xxhash64(map_keys({values}), {stamps})")
        )
        entries_sql = f"""transform(map_entries({values}), (entry, n) -> struct(
            entry.key, nvl({stamps}[n], {first_group}.stamp) AS stamp, entry.value))"""
        entries_agg = F.expr(
            f"sort_array(flatten(collect_list({entries_sql}))) AS _entries"
        )
        latest_df = self._latest(
            self._latest(hashed_df, [*self.keys, "_shape"]), self.keys, entries_agg
        )
        is_last = "NOT entry.key <=> get(_entries, n + 1).key"
        deduped_df = with_computed_columns(
            latest_df, _kept=F.expr(f"filter(_entries, (entry, n) -> {is_last})")
        )
        merged = F.col(first_group).withField(
            self.by_entry, F.map_from_arrays("_kept.key", "_kept.value")
        )
        stamped = merged.withField(
            f"{self.by_entry}_{SET_BY_COLUMN}", F.col("_kept.stamp")
        )
        return deduped_df.withColumn(first_group, stamped)

    def _state_before(
        self, partition_by: Sequence[str], order_by: str, prefix: str
    ) -> list[str]:
        window = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} NULLS FIRST"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return [
            f"{_latest_value_sql(group)} OVER ({window}) AS {prefix}{group}"
            for group in self.groups
        ]


def _latest_value_sql(group: str) -> str:
    return f"max_by(_{group}, _{group}.stamp)"


def build_merge_count_aggregates() -> list[Column]:
    """Build the applied, upserted, matched and modified counts for :meth:`FieldMergeSpec.effects`."""
    return [
        F.expr("count(*) AS report_rows"),
        F.expr("count_if(created) AS upserted"),
        F.expr("count_if(NOT created) AS matched"),
        F.expr("count_if(modified) AS modified"),
    ]
