"""Table locations, schemas and readers.

Columns are always bound by name. Parquet carries its own schema; CSV text is
read as strings and cast by name, because an explicit CSV schema would bind by
position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Raw order lines as delivered: OrderDate is still text.
ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("LineID", T.StringType()),
    T.StructField("RowSeq", T.LongType()),
    T.StructField("OrderDate", T.StringType()),
    T.StructField("CategoryName", T.StringType()),
    T.StructField("SubcategoryName", T.StringType()),
    T.StructField("BrandName", T.StringType()),
    T.StructField("TeamID", T.LongType()),
    T.StructField("BuyerFirstName", T.StringType()),
    T.StructField("BuyerLastName", T.StringType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("ProductTitle", T.StringType()),
    T.StructField("UnitPrice", MONEY),
    T.StructField("Discount", MONEY),
    T.StructField("Cost", MONEY),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Stock", T.LongType()),
    T.StructField("LoadedAt", T.TimestampType()),
])

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

# The brand list: one row per listed brand.
BRANDS_SCHEMA = T.StructType([
    T.StructField("BrandName", T.StringType()),
    T.StructField("CategoryName", T.StringType()),
    T.StructField("TeamID", T.LongType()),
    T.StructField("BuyerFirstName", T.StringType()),
    T.StructField("BuyerLastName", T.StringType()),
    T.StructField("LaunchDate", T.DateType()),
    T.StructField("ListPrice", MONEY),
])

# The buying teams: one row per team.
TEAMS_SCHEMA = T.StructType([
    T.StructField("TeamID", T.LongType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("LeadFirstName", T.StringType()),
    T.StructField("LeadLastName", T.StringType()),
    T.StructField("OpenedOn", T.DateType()),
])


# What the CSV reader gives for a quoted empty field, to tell it from a missing one.
_EMPTY_FIELD = "\ue000empty\ue000"


@dataclass(frozen=True)
class LoadedTables:
    """A folder of tables whose order lines are read from their loaded copy.

    Named reports take it in place of the folder: they then parse no dates, and
    their date ranges reach the Parquet reader. ``lines`` reads the copy.
    """
    tables_dir: str
    lines: Callable[[SparkSession], DataFrame]


def table_path(tables_dir: str | LoadedTables, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    folder = tables_dir.tables_dir if isinstance(tables_dir, LoadedTables) else tables_dir
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | LoadedTables, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a known schema no job is spent inferring it.

    Parquet binds the declared columns to the file's columns by name.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_order_lines(spark: SparkSession, tables_dir: str | LoadedTables) -> DataFrame:
    """Raw order lines, columns in their documented order, or the typed ones of a loaded copy."""
    if isinstance(tables_dir, LoadedTables):
        return tables_dir.lines(spark)
    return read_table(spark, tables_dir, "order_lines", ORDER_LINES_SCHEMA)


def read_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "brands", BRANDS_SCHEMA)


def read_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams", TEAMS_SCHEMA)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The fields of CSV files with a header as they stand there, all as text.

    A quoted empty field is empty text, an unquoted one is null. Quotes inside a quoted field are
    doubled, and such a field may hold line breaks, so one file is read by one task.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("escape", '"').option("multiLine", True).option("emptyValue", _EMPTY_FIELD)
           .csv(path))
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY_FIELD, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from clean CSV files, cast by column name; a value that can't be read is an error.

    Columns the file lacks come back null, extra columns follow as text, and the file's column
    order does not matter. To load files that may hold bad values, use
    :func:`shelfsight.operators.text_lines.load_text_lines`.
    """
    raw = read_csv_text(spark, path)
    known = [(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDER_LINES_SCHEMA.fields]
    return raw.select(*known, *[f"`{c}`" for c in raw.columns if c not in ORDER_LINE_COLUMNS])


def read_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several CSV exports as one table of text, matched by column name.

    Each path is one export: a file, or a folder of files with the same header. Columns that only
    some exports have are kept and null for the others, so the order of the exports only changes
    the order of such columns, and known columns come first, in their documented order.
    """
    exports = [read_csv_text(spark, path) for path in paths]
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
    known = [c for c in ORDER_LINE_COLUMNS if c in lines.columns]
    return lines.select(*known, *sorted(f"`{c}`" for c in lines.columns if c not in known))


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A stream watches a folder or a glob. A single file is watched through a
    glob that matches exactly that file name.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and "*" not in name and "[" not in name:
        return f"{head}/[{name[0]}]{name[1:]}"
    return path
