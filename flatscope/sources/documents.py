"""Parsers for raw downloads stored as one document per row in a ``body`` column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.columns import pushdown_barrier, union_by_name
from flatscope.operators.sizing import (
    input_bytes,
    shuffle_partitions,
    repartition_small_input,
)

LARGE_DOCUMENT_BYTES = 1 << 20

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_LINE_END = r"\r?\n|\z"
_FIELD_IN_FILE = rf"(?:{_QUOTED_FIELD}(?=,|{_LINE_END})|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD = rf"(?!{_LINE_END}){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD_BEFORE_COMMA = rf"({_QUOTED_FIELD}(?=,)|[^,]*+),"


def parse_json(documents: DataFrame, fields_ddl: str) -> DataFrame:
    """Replace ``body`` with a ``document`` struct defined by ``fields_ddl``, or null if the body is not valid JSON.

    Declare arrays as ``array<string>`` and parse each element separately, so a malformed element does not
    invalidate the rest. ``from_json`` ignores trailing content after the first value, so the body is wrapped
    in an array and must be followed directly by a sentinel element.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"_parts":['), "body", F.lit(',{"_seal":true}]}')),
        f"_parts array<struct<{fields_ddl}, _seal boolean>>, damage string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "damage",
        },
    )
    document, sentinel = (F.get("envelope._parts", index) for index in (0, 1))
    is_valid = (
        sentinel["_seal"]
        & (F.size("envelope._parts") == 2)
        & F.col("envelope.damage").isNull()
    )
    return (
        documents.withColumn("envelope", pushdown_barrier(envelope))
        .withColumn("document", F.when(is_valid, document.dropFields("_seal")))
        .drop("body", "envelope")
    )


def explode_documents(
    documents: DataFrame, explode_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``explode_fn`` and repartition the records of large documents to avoid downstream skew.

    Document sizes vary widely, so a single large document would otherwise cause a straggler task.
    """
    if input_bytes(documents) <= LARGE_DOCUMENT_BYTES:
        return explode_fn(repartition_small_input(documents))
    is_large = F.octet_length("body") > LARGE_DOCUMENT_BYTES
    small_doc_records = explode_fn(repartition_small_input(documents.where(~is_large)))
    large_doc_records = explode_fn(documents.where(is_large)).repartition(
        shuffle_partitions(documents.sparkSession)
    )
    return union_by_name([small_doc_records, large_doc_records])


def parse_csv(documents: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per CSV record, with ``record_no``, the file's ``header`` and raw ``fields``.

    Columns vary between files, and Spark's CSV reader cannot align them by name. Access fields with
    ``field_at`` or ``field_by_name``. Blank lines are skipped.
    """
    fields = pushdown_barrier(_split_fields(F.col("record")))
    return (
        explode_documents(documents, _extract_records)
        .withColumn("fields", fields)
        .drop("record")
    )


def field_at(position: Column | int) -> Column:
    """Return the field at a 1-based position in a ``parse_csv`` row, or null if it is empty or out of range."""
    value = _unquote(F.get("fields", position - 1))
    return F.when(value != "", value)


def field_by_name(name: str) -> Column:
    """Return the field whose header exactly matches ``name``, or null if the file has no such column."""
    return field_at(F.array_position("header", name).cast("int"))


def _extract_records(documents: DataFrame) -> DataFrame:
    header = F.transform(_split_fields(F.regexp_extract("body", _RECORD, 0)), _unquote)
    return (
        documents.withColumn("header", header)
        .select(
            "*",
            F.posexplode(F.regexp_extract_all("body", F.lit(_RECORD), 0)).alias(
                "record_no", "record"
            ),
        )
        .where(F.col("record_no") > 0)
        .drop("body")
    )


def _split_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_BEFORE_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
