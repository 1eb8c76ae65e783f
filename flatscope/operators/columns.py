"""Column and schema transformations that need no shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null and dropping extra ones."""
    sources = {name: f"`{name}`" for name in df.columns}
    types = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(
            f"CAST({sources.get(name, 'NULL')} AS {types[name]}) AS `{name}`"
            for name in types
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if field.dataType == DoubleType()
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def labelled(column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, with a leading ``column`` that identifies each row's source table."""
    return union_by_name(
        df.select(F.lit(label).alias(column), "*") for label, df in tables.items()
    )


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value.

    Predicate pushdown through a projection inlines the expression at every reference, which would
    parse a document several times. The optimizer cannot push such a filter below a generator.
    """
    return F.explode(F.array(expr))
