"""Taking in newly delivered tables: quarantine of unfit rows, marts from text exports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, DoubleType, FloatType, NumericType, StringType,
                               StructType)

from shelfwise.functions.expressions import (DECIMAL_TEXT_PATTERN, WHOLE_TEXT_PATTERN, coerce_date, number_from_text,
                                             sum0)
from shelfwise.sources.contracts import JOB_REQUIREMENTS, MissingColumnsError, missing_columns
from shelfwise.sources.delimited import read_delimited

ACCEPTED, UNKNOWN_KEY, REPEATED_ROW = "accepted", "unknown_key", "repeated_row"
COPIES_AT_ONCE = 1000


def split_load(fact: DataFrame, rules: Sequence[tuple[str, str]], keys: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of ``fact`` with their Outcome: accepted, unknown_key or repeated_row.

    ``rules`` pairs key columns with targets, and ``keys`` holds each target's known
    keys in a column ``known``.  Equal rows travel as one row with a count, so a row
    delivered a million times never gathers in one task.
    """
    rows, unknown = fact.groupBy(*fact.columns).agg(F.count("*").alias("_copies")), F.lit(False)
    for n, (column, target) in enumerate(rules):
        known = keys[target].select(F.col("known").alias(f"_key{n}"))
        rows = rows.join(known, F.col(column) == F.col(f"_key{n}"), "left")
        unknown = unknown | (F.col(column).isNotNull() & F.col(f"_key{n}").isNull())
    last = F.col("_copies") - 1
    blocks = rows.select(*fact.columns, unknown.alias("_unknown"), last.alias("_last"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor(last / COPIES_AT_ONCE))).alias("_block"))
    first = F.col("_block") * COPIES_AT_ONCE
    copies = blocks.select(*fact.columns, "_unknown", F.explode(
        F.sequence(first, F.least(F.col("_last"), first + COPIES_AT_ONCE - 1))).alias("_copy"))
    return copies.select(*fact.columns, F.when(F.col("_unknown"), UNKNOWN_KEY).when(F.col("_copy") == 0, ACCEPTED)
                         .otherwise(REPEATED_ROW).alias("Outcome"))


#: Per row of a table read from text: the columns whose text could not be read as their type.
UNREADABLE = "Unreadable_Columns"


def typed_value(text: Column, kind: DataType) -> Column:
    """The value that a text stands for, or null if it stands for none of this type."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        return coerce_date(text)
    if isinstance(kind, (DoubleType, FloatType)):
        return number_from_text(text).cast(kind)
    if isinstance(kind, NumericType):
        pattern = DECIMAL_TEXT_PATTERN if isinstance(kind, DecimalType) else WHOLE_TEXT_PATTERN
        return F.when(text.rlike(pattern), text.try_cast(kind))
    return text.try_cast(kind)


def typed_rows(text: DataFrame, schema: StructType) -> DataFrame:
    """Every row of a text table with the given column types, and what was unreadable in it.

    Junk becomes null and is named in ``Unreadable_Columns``, which is null for a clean row.
    """
    given = [field for field in schema if field.name in text.columns]
    values = {field.name: typed_value(F.col(field.name), field.dataType) for field in given}
    unread = {field.name: F.col(field.name).isNotNull() & values[field.name].isNull()
              for field in given if not isinstance(field.dataType, StringType)}
    names = F.array_remove(F.array(*[F.when(failed, name).otherwise("") for name, failed in unread.items()]), "")
    junk = F.when(reduce(Column.__or__, unread.values(), F.lit(False)), names)
    return text.select(*[value.alias(name) for name, value in values.items()], junk.cast("array<string>").alias(UNREADABLE))


def read_exports(spark: SparkSession, exports: str, types: Mapping[str, StructType],
                 required: Callable[[str], Iterable[str]]) -> dict[str, DataFrame]:
    """The tables that lie in ``exports`` as headed text, a folder or file each, with the given column types.

    One error names every missing export and every column that is absent but ``required``
    of its table.  The region NA is North America and stays a value.
    """
    tables, problems = {}, []
    for name, schema in types.items():
        try:
            text = read_delimited(spark, f"{exports}/{name}", keep_tokens={"Region": ["NA"]}, multi_line=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            problems.append(f"{name}: no export")
            continue
        if missing := missing_columns(text, required(name)):
            problems.append(f"{name}: {', '.join(missing)}")
        tables[name] = typed_rows(text, schema)
    if problems:
        raise MissingColumnsError("the exports are incomplete -- " + "; ".join(problems))
    return tables


def needed_by_marts(table: str) -> set[str]:
    """The columns of a table that some mart needs."""
    return {column for needs in JOB_REQUIREMENTS.values() for column in needs.get(table, ())}


def reading_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of tables read from text: Rows, Filled (values), Junk (unreadable ones) and Total.

    Total adds up double and decimal columns and is null for others.
    """
    parts = []
    for name, table in tables.items():
        columns = []
        for field in table.drop(UNREADABLE).schema:
            adds = isinstance(field.dataType, (DoubleType, FloatType, DecimalType))
            columns.append(F.struct(
                F.lit(field.name).alias("Column"), F.count("*").alias("Rows"), F.count(field.name).alias("Filled"),
                F.count_if(F.array_contains(UNREADABLE, field.name)).alias("Junk"),
                (sum0(field.name) if adds else F.lit(None)).cast("double").alias("Total")))
        parts.append(table.agg(F.array(*columns).alias("_columns")).select(F.lit(name).alias("Table"), F.inline("_columns")))
    return reduce(DataFrame.unionByName, parts)


def control_sheet(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per mart column: the mart's rows, the column's non-null values and their sum.

    Texts, years and IDs have no sum.
    """
    sheet = None
    for name, mart in marts.items():
        measures = []
        for field in mart.schema:
            adds = (isinstance(field.dataType, NumericType) and field.name != "Year"
                    and not field.name.lower().endswith("_id"))
            measures.append(F.struct(
                F.lit(field.name).alias("Column"), F.count("*").alias("Rows"), F.count(field.name).alias("Filled"),
                (sum0(field.name) if adds else F.lit(None)).cast("double").alias("Total")))
        part = mart.agg(F.array(*measures).alias("_columns")).select(F.lit(name).alias("Mart"), F.inline("_columns"))
        sheet = part if sheet is None else sheet.unionByName(part)
    return sheet
