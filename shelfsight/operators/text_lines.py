"""Loading order lines from text, value by value, so that a bad value costs only its own line.

Exports deliver every value as text. Each known column is read strictly; a value that can't be read
gives null and a reason such as ``Quantity: malformed``. Lines without a reason go to the typed
sales table, the others to a quarantine that keeps their text. Both are written in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.functions.dates import parse_order_date
from shelfsight.operators.ingest import enrich
from shelfsight.operators.load import QUARANTINE, STATUS, VALID
from shelfsight.sources.tables import ORDER_LINES_SCHEMA

# A number as text: digits, with a minus before and a fraction after them if need be.
NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
REJECTED, RAW = "Rejected", "RawText"
MISSING, MALFORMED, UNFIT = "missing", "malformed", "unfit"


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _number(text: Column, kind: T.DataType) -> Column:
    """The value of a number; null if the text is none, or if the type can't hold it exactly."""
    fraction = F.rtrim(F.regexp_extract(text, r"\.([0-9]+)\z", 1), F.lit("0"))
    places = kind.scale if isinstance(kind, T.DecimalType) else 0
    whole = text if places else F.regexp_extract(text, r"\A-?[0-9]+", 0)
    return F.when(text.rlike(NUMBER_PATTERN) & (F.length(fraction) <= places), whole.try_cast(kind))


def read_value(name: str, kind: T.DataType) -> Column:
    """The value of a text column; null for null and empty text, and if the text can't be read."""
    text = _quoted(name)
    if name == "OrderDate":
        return parse_order_date(text)
    return _number(text, kind) if isinstance(kind, (T.LongType, T.DecimalType)) else text.try_cast(kind)


def why_unread(name: str, kind: T.DataType, value: Column) -> Column:
    """The reason why a text column gave no value; null if it could be read.

    Null and empty text are no reason except for the order date, which every line needs.
    """
    text = _quoted(name)
    given = F.coalesce(text != "", F.lit(False))
    problem = F.lit(MALFORMED)
    if isinstance(kind, (T.LongType, T.DecimalType)):
        problem = F.when(text.rlike(NUMBER_PATTERN), UNFIT).otherwise(MALFORMED)
    problem = F.when(given & value.isNull(), problem)
    if name == "OrderDate":
        problem = F.when(~given, MISSING).otherwise(problem)
    return F.concat(F.lit(f"{name}: "), problem)


def read_values(raw: DataFrame) -> DataFrame:
    """Text lines with their known columns typed, ``Rejected`` (the reasons, sorted) and ``RawText``.

    ``raw`` holds any of the order-line columns as text, in any order; other columns, and known ones
    that already have another type, pass unchanged. ``RawText`` keeps the text of the typed columns
    for lines with a reason and is null for the others.
    """
    kinds = {f.name: T.DateType() if f.name == "OrderDate" else f.dataType for f in ORDER_LINES_SCHEMA.fields}
    text = {name for name, kind in raw.dtypes if kind == "string"}
    typed = [c for c in raw.columns if c in text and not isinstance(kinds.get(c, T.StringType()), T.StringType)]
    # Read from a one-element array, every value is computed once however often it is used afterwards.
    # The reasons stay outside: Spark doesn't compile a generator that holds array functions with a lambda.
    read = F.struct(*[read_value(c, kinds[c]).alias(c) for c in typed])
    reasons = F.array(*[why_unread(c, kinds[c], F.col("_read")[c]) for c in typed]).cast("array<string>")
    rows = (raw.select("*", F.explode(F.array(read)).alias("_read"))
            .select("*", F.array_sort(F.array_compact(reasons)).alias("_reasons")))
    kept = F.when(F.size("_reasons") > 0, F.struct(*map(_quoted, typed))) if typed else F.lit(None)
    return rows.select(*[F.col("_read")[c].alias(c) if c in typed else _quoted(c) for c in raw.columns],
                       F.col("_reasons").alias(REJECTED), kept.alias(RAW))


@dataclass(frozen=True)
class TextLoad:
    """Where text lines were loaded to, and the columns they have there."""
    root: str
    schema: T.StructType

    def all(self, spark: SparkSession) -> DataFrame:
        """Every line with its typed values and reasons, loaded or not."""
        return spark.read.schema(self.schema).parquet(self.root).drop(RAW, STATUS)

    def lines(self, spark: SparkSession) -> DataFrame:
        """The typed sales table: lines without a rejected value."""
        stored = spark.read.schema(self.schema).parquet(self.root)
        return stored.where(F.col(STATUS) == VALID).drop(REJECTED, RAW, STATUS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines with a rejected value: their values as delivered, and the reasons."""
        stored = spark.read.schema(self.schema).parquet(self.root).where(F.col(STATUS) == QUARANTINE)
        texts = {f.name for f in self.schema[RAW].dataType.fields}
        measures = set(self.schema.names[self.schema.names.index("Sales"):])
        return stored.select(*[F.col(RAW)[c].alias(c) if c in texts else _quoted(c)
                               for c in self.schema.names if c not in measures], REJECTED)


def load_text_lines(spark: SparkSession, raw: DataFrame, out_dir: str) -> TextLoad:
    """Type and enrich text lines and write them, and the quarantine, to ``out_dir``/lines in one job.

    ``raw`` needs OrderDate, UnitPrice, Discount, Cost, Quantity and Stock. The measures follow its
    columns; the buyer's name is added if both of its parts are there.
    """
    rows = read_values(raw)
    missing = [c for c in ("BuyerFirstName", "BuyerLastName") if c not in raw.columns]
    enriched = enrich(rows.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else rows)
    measures = ["Sales", "StockValue", "Profit", *([] if missing else ["BuyerName"])]
    status = F.when(F.size(REJECTED) > 0, QUARANTINE).otherwise(VALID).alias(STATUS)
    stored = enriched.select(*map(_quoted, raw.columns), *[F.col(c) for c in measures], REJECTED, RAW, status)
    root = f"{out_dir.rstrip('/')}/lines"
    stored.sortWithinPartitions(STATUS, "OrderDate").write.mode("errorifexists").partitionBy(STATUS).parquet(root)
    return TextLoad(root, stored.schema)
