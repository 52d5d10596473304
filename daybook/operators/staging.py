"""A staging model: the latest row per key of a history table, flattened and renamed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from daybook.functions.json_columns import raw_keys_sql
from daybook.functions.json_values import scalar_sql
from daybook.functions.sql_text import name_sql, string_sql, table_sql
from daybook.operators.forms import require_columns
from daybook.operators.latest import Ranking, latest_per_key, row_number_sql
from daybook.records import Kind, Record


@dataclass(frozen=True)
class Copy:
    """A history column passed through unchanged."""

    source: str


@dataclass(frozen=True)
class IsPresent:
    """A flag that is true when a history column is not SQL null."""

    source: str


@dataclass(frozen=True)
class JsonKey:
    """A key extracted from a JSON column and cast to the type declared in the record schema.

    Malformed JSON and missing or null keys yield null. A value of the wrong type fails the query,
    because a silent null would hide schema drift in the source.
    """

    source: str
    key: str


@dataclass(frozen=True)
class StagingModel:
    """Defines how to select the latest row per `key` and derive the output `columns` from it."""

    record: Record
    key: str
    ranking: Ranking
    columns: Mapping[str, Copy | IsPresent | JsonKey]

    def only(self, *names: str) -> StagingModel:
        """Return a copy with only the named output columns, so it reads fewer source columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def stage(self, history_df: DataFrame) -> DataFrame:
        """Apply the model with a single shuffle. JSON is parsed only after deduplication."""
        source_cols = self._sources()
        require_columns(history_df, source_cols)
        latest_df = latest_per_key(
            history_df.selectExpr(*map(name_sql, source_cols)), [self.key], self.ranking
        )
        return latest_df.selectExpr("*", *self._extracts()).selectExpr(*self._outputs())

    def view_sql(self, table: str) -> str:
        """Build the query for a view that applies the model to a Parquet table.

        Remaining ties go to the row stored last. Unlike a row's content, its file position is free
        to read, so queries on the view still benefit from column pruning. JSON columns are reduced
        to the values the view exposes before ranking, because the sorts hold all rows uncompressed.
        """
        tie_breakers = ["_metadata.file_name DESC", "_metadata.row_index DESC"]
        rank = row_number_sql([self.key], self.ranking, tie_breakers)
        select_list = ", ".join([*map(name_sql, self._sources()), *self._extracts()])
        ranked_query = f"SELECT {select_list}, {rank} AS _rank FROM {table_sql(table)}"
        return (
            f"SELECT {', '.join(self._outputs())} FROM ({ranked_query}) WHERE _rank = 1"
        )

    def _sources(self) -> list[str]:
        sort_cols = [sort_key.column for sort_key in self.ranking]
        projected_cols = [column.source for column in self.columns.values()]
        return list(dict.fromkeys([self.key, *sort_cols, *projected_cols]))

    def _extracts(self) -> list[str]:
        """Build SQL for the presence flags and raw, uncast JSON keys that the outputs need."""
        json_keys, flags = defaultdict(list), []
        for column in dict.fromkeys(self.columns.values()):
            if isinstance(column, JsonKey):
                json_keys[column.source].append(column.key)
            elif isinstance(column, IsPresent):
                flags.append(
                    f"{name_sql(column.source)} IS NOT NULL AS {_presence_column_sql(column.source)}"
                )
        parsed = [
            f"{raw_keys_sql(source, json_keys[source])} AS {_parsed_column_sql(source)}"
            for source in json_keys
        ]
        return [*parsed, *flags]

    def _outputs(self) -> list[str]:
        return [
            f"{self._value(spec)} AS {name_sql(name)}"
            for name, spec in self.columns.items()
        ]

    def _value(self, column: Copy | IsPresent | JsonKey) -> str:
        if isinstance(column, Copy):
            return name_sql(column.source)
        if isinstance(column, IsPresent):
            return _presence_column_sql(column.source)
        kind = self.record[column.source].record[column.key].kind
        raw = f"{_parsed_column_sql(column.source)}.{name_sql(column.key)}"
        if kind is Kind.TEXT:
            return scalar_sql(raw, kind)
        error_prefix = string_sql(f"{column.source}.{column.key} is no {kind}: ")
        return (
            f"CASE WHEN {raw} IS NOT NULL AND NOT is_variant_null({raw}) THEN"
            f" coalesce({scalar_sql(raw, kind)}, raise_error({error_prefix} || to_json({raw}))) END"
        )


def _parsed_column_sql(source: str) -> str:
    return name_sql(f"_parsed_{source}")


def _presence_column_sql(source: str) -> str:
    return name_sql(f"_present_{source}")
