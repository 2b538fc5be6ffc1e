"""Tables in the session's catalog, and choosing database column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from setlist.session import new_run_dir

VARCHAR_LIMIT = 255
#: Types of Spark's tables for those database types that have another name there.
TABLE_TYPES = {"TEXT": "STRING", "FLOAT": "DOUBLE", "DATETIME": "TIMESTAMP"}


def column_sql_types(df: DataFrame) -> DataFrame:
    """Database column type per column, from its data type and longest text.

    ``(column_name, position, sql_type, max_length, is_primary_key)``:
    integers are BIGINT, floats FLOAT, booleans BOOLEAN, timestamps DATETIME,
    text VARCHAR(255) up to 255 characters and TEXT beyond; only a column
    named exactly ``id`` is a primary key. One aggregate measures every text
    column.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    lengths = df.agg(*[F.coalesce(F.max(F.length(c)), F.lit(0)).cast("bigint").alias(c) for c in text],
                     F.lit(0).alias("__none"))
    entries = []
    for i, f in enumerate(df.schema.fields):
        dt = f.dataType
        if isinstance(dt, T.StringType):
            size = F.col(f.name)
            sql = F.when(size <= VARCHAR_LIMIT, F.lit(f"VARCHAR({VARCHAR_LIMIT})")).otherwise(F.lit("TEXT"))
        else:
            size = F.lit(None).cast("bigint")
            if isinstance(dt, T.BooleanType):
                name = "BOOLEAN"
            elif isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
                name = "BIGINT"
            elif isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
                name = "FLOAT"
            elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
                name = "DATETIME"
            else:
                name = "TEXT"
            sql = F.lit(name)
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("int").alias("position"),
            sql.alias("sql_type"), size.alias("max_length"), F.lit(f.name == "id").alias("is_primary_key"),
        ))
    return lengths.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def load_table_once(df: DataFrame, name: str, stored: bool = False) -> DataFrame:
    """Create catalog table ``name`` from ``df`` unless it exists; return its rows.

    Columns get the types that ``column_sql_types`` chooses, so ``df`` is read
    twice. It is written to the shared folder first, so that it isn't computed
    twice; pass ``stored=True`` when it is read from files already. If the rows can't be inserted, the new table is dropped again. When
    the table already exists nothing is written and its earlier rows are
    returned.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        if not stored:
            path = new_run_dir(spark, "load")
            df.write.parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        chosen = {r["column_name"]: r["sql_type"] for r in column_sql_types(df).collect()}
        columns = ", ".join(f"`{c}` {TABLE_TYPES.get(chosen[c], chosen[c])}" for c in df.columns)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")
        try:
            df.write.insertInto(name)
        except Exception:
            spark.sql(f"DROP TABLE {name}")
            raise
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Drop catalog table ``name`` if present and create it from ``df``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.writeTo(name).using("parquet").create()
    return spark.table(name)
