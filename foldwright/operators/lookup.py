"""Many-to-one lookups of per-key statistics across multiple key columns.

Frequencies, group statistics, target encodings and vocabularies all aggregate by a key and join the
result back to the input rows. A single ``LookupTable`` holds the entries for all key columns and
chooses a join strategy based on their measured size:

* Columns whose entries fit within Spark's broadcast threshold use a broadcast join.
* The remaining columns use a shuffle join with hot keys salted.
* The full input rows are shuffled at most once, regardless of the number of key columns.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from foldwright.functions.sql import array, is_in, quote, struct
from foldwright.operators.frames import (
    aggregate,
    create_local_table,
    project,
    shuffle_partitions,
)
from foldwright.schema import PART, row_key
from foldwright.workspace import materialize

FOUND = "_found"
ENTRY = "_entry"

HOT_KEY_SAMPLE_FRACTION = 0.01
_ENTRY_OVERHEAD_BYTES = 48
# Pack the entries into one array after this many joins, since whole-stage codegen limits the number of fields.
_JOINS_PER_STEP = 6


def keyed_cells(table: DataFrame, keys: Sequence[str], *extra_exprs: str) -> DataFrame:
    """Unpivot to one row per input row and key expression, with ``key_no``, a string ``key`` and ``extra_exprs``."""
    return table.selectExpr(
        f"posexplode({array(keys, 'string')}) AS (key_no, key)", *extra_exprs
    )


def lookup_field(key_no: int, field: str, entries_expr: str = FOUND) -> str:
    """Return a SQL expression for a field of the entry matched by ``LookupTable.attach`` (null if unmatched)."""
    return f"{entries_expr}[{key_no}].{quote(field)}"


@dataclass(frozen=True)
class LookupTable:
    """Materialized ``(key_no, key, fields...)`` entries with scalar fields. Key matching is null-safe.

    ``hot_entries`` holds (key hash, salt count) pairs like those from ``find_hot_keys``. They are used
    for streaming input, which cannot be sampled.
    """

    entries: DataFrame
    large_keys: list[int]
    hot_entries: Sequence[Sequence[int]] = ()

    @classmethod
    def of(
        cls, entries: DataFrame, materialized: DataFrame | None = None
    ) -> "LookupTable":
        """Materialize the entries, union any already ``materialized``, and find key columns too large to broadcast."""
        size_expr = f"sum(coalesce(octet_length(key), 0) + {_ENTRY_OVERHEAD_BYTES + 8 * len(entries.columns)})"
        entries = materialize(entries)
        if materialized is not None:
            entries = entries.unionByName(materialized)
        sizes = aggregate(entries, ["key_no"], {"size": size_expr}).collect()
        remaining_bytes = get_broadcast_threshold(entries.sparkSession)
        large_keys = []
        for column in sorted(sizes, key=lambda column: (column.size, column.key_no)):
            remaining_bytes -= column.size
            if remaining_bytes < 0:
                large_keys.append(column.key_no)
        if 0 < len(large_keys) < len(sizes):
            # Save small and large entries separately so that broadcasting a loaded table does not scan the large ones.
            entries = entries.selectExpr(
                "*", f"if({is_in('key_no', large_keys)}, 'large', 'small') AS {PART}"
            )
        return cls(entries, large_keys)

    @classmethod
    def summarising(
        cls,
        cells: DataFrame,
        measures: Mapping[str, str],
        materialized: DataFrame | None = None,
    ) -> "LookupTable":
        """Aggregate ``keyed_cells`` by key. Map-side aggregation reduces each hot key to one row per task."""
        return cls.of(aggregate(cells, ["key_no", "key"], measures), materialized)

    def with_hot_entries(self, count_field: str) -> "LookupTable":
        """Precompute hot keys for streaming input, using each entry's ``count_field`` as its expected frequency."""
        if not self.large_keys:
            return self
        key_counts = self._addressed(large=True).selectExpr(
            "xxhash64(_address) AS key_hash", f"{ENTRY}.{count_field} AS size"
        )
        return replace(self, hot_entries=list(_compute_salt_counts(key_counts).items()))

    def attach(
        self, table: DataFrame, keys: Sequence[str], source: DataFrame | None = None
    ) -> DataFrame:
        """Add ``_found``: an array with the matching entry for each key, or null for an unmatched key.

        Key columns too large to broadcast require extra scans of the input. If given, ``source`` is used
        for those scans. It must have the same rows and keys as ``table`` and should be cheaper to compute.
        """
        if not keys:
            entry_type = (
                self._addressed(large=False).schema[ENTRY].dataType.simpleString()
            )
            return table.selectExpr("*", f"{array([], entry_type)} AS {FOUND}")
        large = [key_no for key_no in range(len(keys)) if key_no in self.large_keys]
        small = {key_no: key for key_no, key in enumerate(keys) if key_no not in large}
        if not large:
            return self._attach_small(table, small)
        joined = self._join_large(
            table, table if source is None else source, keys, large
        )
        entries = {key_no: f"{ENTRY}_{key_no}" for key_no in large}
        if small:
            # Run the broadcast joins last to keep their entries out of the shuffle.
            joined = self._attach_small(joined, small)
            entries |= {
                key_no: f"get({FOUND}, {index})" for index, key_no in enumerate(small)
            }
        return project(
            joined,
            table.columns,
            {FOUND: array(entries[key_no] for key_no in range(len(keys)))},
        )

    def cells(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and key, with only the row key, ``key_no``, ``key`` and ``_entry``."""
        large_flags = sorted({key_no in self.large_keys for key_no in range(len(keys))})
        return reduce(
            DataFrame.unionByName,
            (self._cells(table, keys, large) for large in large_flags),
        )

    def _cells(self, table: DataFrame, keys: Sequence[str], large: bool) -> DataFrame:
        key_structs = [
            f"struct({key_no} AS key_no, string({key}) AS key)"
            for key_no, key in enumerate(keys)
            if (key_no in self.large_keys) == large
        ]
        columns = *row_key(table), f"inline({array(key_structs)})"
        sample = _sample_rows(table).selectExpr(*columns) if large else None
        return self._join(table.selectExpr(*columns), "key_no", "key", sample)

    def _attach_small(self, table: DataFrame, keys: Mapping[int, str]) -> DataFrame:
        """Join each key against one shared broadcast, in a single SQL query so that the plan is analysed once."""
        # Pack the input columns into a struct so that they do not inflate the generated code for each join.
        join_keys = array(
            _composite_join_key(str(key_no), key) for key_no, key in keys.items()
        )
        probe = project(table, [], {"own": "struct(*)", "addresses": join_keys})
        query = "SELECT *, array() AS found FROM {probe}"
        for indices in batched(range(len(keys)), _JOINS_PER_STEP):
            joins = " ".join(
                f"LEFT JOIN {{entries}} AS side_{n} ON side_{n}._address = addresses[{n}]"
                for n in indices
            )
            entries = array(f"side_{n}.{ENTRY}" for n in indices)
            query = f"SELECT own, addresses, concat(found, {entries}) AS found FROM ({query}) {joins}"
        # Rebind to the input's session: SQL only sees its own session's tables, and micro-batches use another session.
        small = (
            table.sparkSession.range(0)
            .select()
            .unionByName(self._addressed(large=False), allowMissingColumns=True)
        )
        joined = table.sparkSession.sql(query, probe=probe, entries=broadcast(small))
        return joined.selectExpr("own.*", f"found AS {FOUND}")

    def _join_large(
        self,
        table: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        large: Sequence[int],
    ) -> DataFrame:
        if len(large) < 2 or table.isStreaming:
            for key_no in large:
                table = self._join(
                    table, str(key_no), keys[key_no], _sample_rows(source)
                )
                table = table.withColumnRenamed(ENTRY, f"{ENTRY}_{key_no}")
            return table
        id_columns = row_key(table)
        pivoted = _pivot_entries(self._cells(source, keys, True), id_columns, large)
        # Force a sort-merge join: both sides have the full row count, whatever the optimizer estimates. Every row
        # with a row key has a match, but only a left join can be optimized away when no entries are read.
        return table.dropna(subset=id_columns).join(
            pivoted.hint("merge"), id_columns, "left"
        )

    def _join(
        self, table: DataFrame, key_no: str, key: str, sample: DataFrame | None
    ) -> DataFrame:
        """Use a salted join if a ``sample`` is given for hot key detection, and a broadcast join otherwise."""
        probe = table.selectExpr("*", f"{_composite_join_key(key_no, key)} AS _address")
        if sample is None:
            return probe.join(
                broadcast(self._addressed(large=False)), "_address", "left"
            ).drop("_address")
        hot_keys = (
            dict(self.hot_entries)
            if table.isStreaming
            else _find_hot_keys_in_sample(sample, _composite_join_key(key_no, key))
        )
        return salted_left_join(
            probe, self._addressed(large=True), "_address", hot_keys
        ).drop("_address")

    def _addressed(self, large: bool) -> DataFrame:
        if PART in self.entries.columns:
            is_large = f"({PART} = 'large')"
        else:
            is_large = is_in("key_no", self.large_keys) if self.large_keys else "false"
        fields = ", ".join(
            quote(name)
            for name in self.entries.columns
            if name not in ("key_no", "key", PART)
        )
        return self.entries.where(is_large if large else f"NOT {is_large}").selectExpr(
            f"{_composite_join_key('key_no', 'key')} AS _address",
            f"struct({fields}) AS {ENTRY}",
        )


def _pivot_entries(
    cells: DataFrame, id_columns: Sequence[str], key_nos: Sequence[int]
) -> DataFrame:
    """Pivot to one row per row key, with an ``_entry_<key_no>`` column for each lookup key.

    Each field is aggregated separately so that Spark can update the aggregation buffer in place.
    Collecting the entries into lists would require sorting and serialisation.
    """
    measures, entries = {}, {}
    for key_no in key_nos:
        fields = {
            name: f"_field_{key_no}_{index}"
            for index, name in enumerate(cells.schema[ENTRY].dataType.names)
        }
        values = {alias: f"{ENTRY}.{quote(name)}" for name, alias in fields.items()}
        values[f"_has_{key_no}"] = f"{ENTRY} IS NOT NULL"
        measures |= {
            alias: f"max(if(key_no = {key_no}, {value}, NULL))"
            for alias, value in values.items()
        }
        entries[f"{ENTRY}_{key_no}"] = f"if(_has_{key_no}, {struct(fields)}, NULL)"
    # Repartition first: a row's cells are in different partitions, so map-side aggregation would only widen them.
    return project(
        aggregate(cells.repartition(*id_columns), id_columns, measures),
        id_columns,
        entries,
    )


def _composite_join_key(key_no: str, key: str) -> str:
    """Build a join key prefixed with the key column's index: ``3:text``, or just ``3`` for a null key."""
    return f"concat_ws(':', string({key_no}), {key})"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def salted_left_join(
    probe: DataFrame,
    entries: DataFrame,
    key: str,
    hot_keys: dict[int, int] | None = None,
) -> DataFrame:
    """Left join on a key that is unique in ``entries``, salting hot keys to reduce skew."""
    hot_keys = find_hot_keys(probe, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return probe.join(entries.hint("merge"), key, "left")
    salt_counts = broadcast(
        create_local_table(
            probe.sparkSession, hot_keys.items(), "_key_hash bigint, _ways int"
        )
    )

    def add_salt(table: DataFrame, salt_expr: str) -> DataFrame:
        joined = table.selectExpr("*", f"xxhash64({key}) AS _key_hash").join(
            salt_counts, "_key_hash", "left"
        )
        return project(joined, table.columns, {"_salt": salt_expr})

    row_salt = f"int(pmod(xxhash64({', '.join(row_key(probe))}), coalesce(_ways, 1)))"
    all_salts = "explode(sequence(0, coalesce(_ways, 1) - 1))"
    joined = add_salt(probe, row_salt).join(
        add_salt(entries, all_salts).hint("merge"), [key, "_salt"], "left"
    )
    return joined.drop("_salt")


def find_hot_keys(probe: DataFrame, key: str) -> dict[int, int]:
    """Return a mapping of key hash to salt count for keys that would skew a shuffle partition.

    Key frequencies are estimated from a sample, which affects only partitioning, never the join result.
    Each salt covers a quarter of an average partition, which also bounds the number of hot keys.
    """
    return _find_hot_keys_in_sample(_sample_rows(probe), key)


def _sample_rows(table: DataFrame) -> DataFrame:
    return table.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)


def _find_hot_keys_in_sample(sample: DataFrame, key: str) -> dict[int, int]:
    return _compute_salt_counts(
        sample.selectExpr(f"xxhash64({key}) AS key_hash", "1 AS size")
    )


def _compute_salt_counts(key_counts: DataFrame) -> dict[int, int]:
    max_salts = 4 * shuffle_partitions(key_counts.sparkSession)
    counts = dict(
        key_counts.rollup("key_hash")
        .agg(F.sum("size").alias("size"))
        .orderBy(desc("size"))
        .take(max_salts + 1)
    )
    total_count = counts.pop(None, 0)
    salt_counts = {
        key_hash: count * max_salts // total_count for key_hash, count in counts.items()
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}
