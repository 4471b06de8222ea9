"""Helpers for profiling several numeric variables of a DataFrame in the same scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnan, lit, posexplode_outer
from pyspark.sql.types import NumericType

from stocktally.functions.arithmetic import finite
from stocktally.functions.literals import array_literal
from stocktally.functions.names import as_column, column_named
from stocktally.operators.joins import union_all

Label = tuple[str, ...]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


@dataclass(frozen=True)
class Variables:
    """Labelled numeric expressions over a DataFrame, with one variable per expression and row group.

    Nulls and NaN are excluded. Variables are defined in code and never derived from the data, so
    per-variable statistics stay small at any table size and can be inlined in a query plan as
    literals instead of joined.
    """

    frame: DataFrame
    label_columns: Label
    values: Mapping[Label, Column]
    groups: Mapping[Label, Column] = field(default_factory=lambda: {(): lit(True)})
    keep_infinities: bool = True

    @classmethod
    def of(cls, df: DataFrame, value: Column | str) -> Variables:
        """Create a single unlabelled variable."""
        return cls(df, (), {(): as_column(value)})

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str] | None = None
    ) -> Variables:
        """Create one variable per column, labelled in ``column_name``. Defaults to all numeric columns."""
        columns = get_numeric_columns(df) if columns is None else columns
        return cls(
            df, ("column_name",), {(name,): column_named(name) for name in columns}
        )

    def split(self, label_column: str, groups: Mapping[str, Column]) -> Variables:
        """Split each variable into one per row group. Groups are filter conditions and may overlap."""
        nested_groups = {
            (name, *label): outer & inner
            for name, outer in groups.items()
            for label, inner in self.groups.items()
        }
        return replace(
            self,
            label_columns=(label_column, *self.label_columns),
            groups=nested_groups,
        )

    def only_finite(self) -> Variables:
        """Return a copy that excludes infinite values."""
        return replace(self, keep_infinities=False)

    def __len__(self) -> int:
        return len(self.groups) * len(self.values)

    def stacked(self, *keep: str) -> DataFrame:
        """Unpivot to long format, with ``variable_no`` and a double ``value`` per input row and variable."""
        value = col("value")
        values = array(*(column.cast("double") for column in self.values.values()))
        return (
            self.frame.select(
                *keep,
                values.alias("values"),
                array(*self.groups.values()).alias("memberships"),
            )
            .select("*", posexplode_outer("memberships").alias("group_no", "is_member"))
            .filter("is_member")
            .select("*", posexplode_outer("values").alias("value_no", "value"))
            .filter(
                value.isNotNull() & ~isnan(value)
                if self.keep_infinities
                else finite(value).isNotNull()
            )
            .select(
                *keep,
                (col("group_no") * len(self.values) + col("value_no")).alias(
                    "variable_no"
                ),
                value,
            )
        )

    def aggregate(self, *figures: Column) -> DataFrame:
        """Aggregate ``value`` by ``variable_no``, including variables that have no values."""
        return (
            union_all([self.stacked(), self.numbers()])
            .groupBy("variable_no")
            .agg(*figures)
        )

    def numbers(self) -> DataFrame:
        """Return a DataFrame with one ``variable_no`` row per variable."""
        return self.frame.sparkSession.range(0, len(self), 1, 1).select(
            col("id").cast("int").alias("variable_no")
        )

    def labels(self) -> list[Column]:
        """Return the label column expressions for a DataFrame that has ``variable_no``."""
        labels = [
            group_label + value_label
            for group_label in self.groups
            for value_label in self.values
        ]
        return [
            per_variable([label[index] for label in labels], "string").alias(name)
            for index, name in enumerate(self.label_columns)
        ]


def per_variable(figures: Sequence[object], data_type: str = "double") -> Column:
    """Look up each row's ``variable_no`` in ``figures``, which holds one literal per variable."""
    return get(array_literal(figures, data_type), "variable_no")
