"""CSV readers and writers with explicit quoting and null handling.

Spark's CSV defaults differ from the usual export conventions: quotes are
escaped with a backslash, leading and trailing spaces are trimmed on write,
and a quoted empty field reads back as null. These functions set the options
so that text survives a round trip unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

# Stand-ins for an empty field and a quoted empty field while reading: single
# private-use characters, which exports of real text do not contain.
_NULL_MARK = "\ue000"
_EMPTY_MARK = "\ue001"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}


def _field(name: str) -> Column:
    """The value as a CSV field, quoted if a reader could otherwise mistake it."""
    text = F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(r'^$|^\s|\s$|[,"\r\n]'), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write part files that each start with a header line.

    Nulls are empty fields. Text is never trimmed; it is quoted if it is empty,
    has white space at an end, or holds a comma, quote or line break. Booleans
    are ``true``/``false`` and floats keep full round-trip precision. Spark's own
    writer quotes either all fields, nulls included, or no padded text.
    """
    header = ",".join(df.columns)

    def below_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], ["value"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    lines = df.select(F.concat_ws(",", *[_field(c) for c in df.columns]).alias("value"))
    lines.mapInArrow(below_header, "value string").write.mode(mode).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read files written by ``write_csv`` back with ``schema``.

    Empty fields are null and quoted empty fields are empty strings.
    ``multiline`` allows line breaks inside quoted fields (such files are
    read one task per file, so keep it off for large single-line exports).
    """
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    reader = spark.read.schema(schema)
    for k, v in {**_COMMON, "multiLine": str(multiline).lower(), "nullValue": _NULL_MARK,
                 "emptyValue": _EMPTY_MARK}.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in strings})


def read_csv_with_null_tokens(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str],
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV export with a header and a fixed schema, no inference.

    Every field is first read as text; a field whose whole value is one of
    ``null_tokens`` (case-sensitive, the empty field included) becomes null,
    then values are cast to the declared types. Header names are not
    checked, so a blank first header (an index column) is fine. A missing
    path is an error.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    reader = spark.read.schema(text_schema)
    for k, v in {**_COMMON, "multiLine": str(multiline).lower(), "nullValue": _NULL_MARK,
                 "emptyValue": _EMPTY_MARK}.items():
        reader = reader.option(k, v)
    raw = reader.csv(path)
    tokens = list(null_tokens)
    cleaned = []
    for f in schema.fields:
        c = F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        value = F.when(c.isNull() | c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        if not isinstance(f.dataType, T.StringType):
            value = value.cast(f.dataType)
        cleaned.append(value.alias(f.name))
    return raw.select(*cleaned)
