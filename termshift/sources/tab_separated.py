"""Read and write the headerless TSV format produced by a database's command-line client.

Each row is one line, with no quoting. Nulls are written as ``NULL``, so that literal string also
reads back as null. Timestamps have second precision. Spark's CSV source cannot decode the backslash
escapes, so lines are read as text and parsed with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StructType

from termshift.functions.dates import format_time, parse_time
from termshift.sources.schemas import TEXT_TYPE, TIMESTAMP_TYPE

NULL = "NULL"
BACKSLASH = "\\"

# Control characters and their escape sequences. A literal backslash is escaped by doubling it.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(field: Column) -> Column:
    """Decode escapes, splitting on doubled backslashes first so they cannot start another escape."""
    unescapes = {escape: character for character, escape in ESCAPES.items()}
    segments = transform(
        split(field, r"\\\\"), lambda segment: _replace_all(segment, unescapes)
    )
    return when(field.contains(BACKSLASH), array_join(segments, BACKSLASH)).otherwise(
        field
    )


def _format_field(value: Column, data_type: DataType) -> Column:
    if data_type == TEXT_TYPE:
        value = _replace_all(value, {BACKSLASH: BACKSLASH * 2} | ESCAPES)
    elif data_type == TIMESTAMP_TYPE:
        value = format_time(value)
    return coalesce(value.cast(TEXT_TYPE), lit(NULL))


def _parse_field(field: Column, data_type: DataType) -> Column:
    """Strictly parse a field as ``data_type``, returning null for ``NULL`` or an invalid value."""
    if data_type == TEXT_TYPE:
        return when(field != NULL, _unescape(field))
    if data_type == TIMESTAMP_TYPE:
        return parse_time(field)
    fraction_pattern = (
        rf"(\.[0-9]{{0,{data_type.scale}}}0*)?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    return when(
        field.rlike(rf"\A-?[0-9]+{fraction_pattern}\z"), field.try_cast(data_type)
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame as UTF-8 TSV files in a new folder."""
    fields = (_format_field(col(field.name), field.dataType) for field in df.schema)
    df.select(concat_ws("\t", *fields)).write.mode("errorifexists").text(path)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into the schema's columns, setting ``problem`` on malformed rows."""
    raw_fields = {
        field.name: get("_fields", index) for index, field in enumerate(schema)
    }
    parsed_fields = {
        field.name: _parse_field(raw_fields[field.name], field.dataType)
        for field in schema
    }
    parse_error = when(size("_fields") != len(schema), "wrong field count")
    for field in schema:
        if field.dataType != TEXT_TYPE:
            is_malformed = col(field.name).isNull() & (raw_fields[field.name] != NULL)
            parse_error = parse_error.when(is_malformed, f"unreadable {field.name}")
    split_df = lines_df.withColumn("_fields", split("line", "\t"))
    return (
        split_df.withColumns(parsed_fields)
        .withColumn("problem", parse_error)
        .drop("_fields")
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read TSV files, which may be compressed, and parse them with :func:`parse_lines`."""
    return parse_lines(spark.read.text(path).toDF("line"), schema)
