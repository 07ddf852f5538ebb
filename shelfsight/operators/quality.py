"""Data-quality checks for a delivery of order lines.

The dimension lists (brands, teams) are tiny next to the lines; they are
joined as they are and Spark's size estimate decides whether to broadcast
them, so nothing is broadcast without a checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.dates import month_close
from shelfsight.operators.growth import dimension_column
from shelfsight.operators.ingest import PARSED, dated_sales, with_parsed_order_date
from shelfsight.sources.tables import ORDER_LINE_COLUMNS

# Lines loaded more than this many days after their order date count as late.
LATE_AFTER_DAYS = 7
_MICROS_PER_DAY = 86_400_000_000


def _with_catalog(lines: DataFrame, brands: DataFrame, teams: DataFrame) -> DataFrame:
    listed = brands.select("BrandName", F.col("CategoryName").alias("_brand_category"),
                           F.lit(True).alias("_brand_listed"))
    known = teams.select("TeamID", F.lit(True).alias("_team_known"))
    return lines.join(listed, "BrandName", "left").join(known, "TeamID", "left")


def late_arrival(order_date: Column, loaded_at: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """LoadedAt more than ``days`` days after the order date's midnight (UTC)."""
    deadline = (F.unix_date(order_date).cast("bigint") + days) * F.lit(_MICROS_PER_DAY)
    return F.unix_micros(loaded_at) > deadline


def _stacked(counts: DataFrame) -> DataFrame:
    """The columns of a single row as rows (check, lines)."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("lines"))
        for name in counts.columns])))


def quality_report(lines: DataFrame, brands: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per named check: (check, lines), every check present, 0 when nothing matches.

    Defects are counted in one global aggregate, which shuffles one row per
    task. Repeats and amended versions need the lines grouped, so a second scan
    reads and shuffles LineID and RowSeq only.
    """
    checked = with_parsed_order_date(_with_catalog(lines, brands, teams))
    parsed = F.col(PARSED)
    od = F.col("OrderDate")
    flags: dict[str, Column] = {
        "missing_order_date": od.isNull() | (od == ""),
        "unparsable_order_date": od.isNotNull() & (od != "") & parsed.isNull(),
    }
    flags |= {f"null_{c}": F.col(c).isNull() for c in ORDER_LINE_COLUMNS}
    flags |= {
        "zero_quantity": F.col("Quantity") == 0,
        "negative_quantity": F.col("Quantity") < 0,
        "unlisted_brand": F.col("BrandName").isNotNull() & F.col("_brand_listed").isNull(),
        "unknown_team": F.col("TeamID").isNotNull() & F.col("_team_known").isNull(),
        "late_arrival": parsed.isNotNull() & late_arrival(parsed, F.col("LoadedAt")),
    }
    defects = checked.agg(F.count(F.lit(1)).alias("rows"),
                          *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in flags.items()])
    # copies share RowSeq, and the versions of a line share LineID
    per_line = (lines.groupBy("LineID", "RowSeq").agg(F.count(F.lit(1)).alias("copies"))
                .groupBy("LineID").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")))
    repeats = per_line.agg((F.sum("copies") - F.sum("versions")).alias("repeated_rows"),
                           F.count_if(F.col("versions") > 1).alias("amended_line_ids"))
    return _stacked(defects).unionAll(_stacked(repeats))


def catalog_conformance(lines: DataFrame, brands: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per line (RowSeq) and issue with the brand and team lists.

    Issues: unlisted_brand, category_mismatch, missing_team, unknown_team.
    Text compares exactly. Copies of a row give one row per issue.
    Columns: RowSeq, Issue, LineID, BrandName, CategoryName, TeamID.
    """
    checked = _with_catalog(lines, brands, teams)
    listed = F.col("_brand_listed").isNotNull()
    issues = F.array_compact(F.array(
        F.when(~listed, F.lit("unlisted_brand")),
        F.when(listed & ~F.col("CategoryName").eqNullSafe(F.col("_brand_category")), F.lit("category_mismatch")),
        F.when(F.col("TeamID").isNull(), F.lit("missing_team")),
        F.when(F.col("TeamID").isNotNull() & F.col("_team_known").isNull(), F.lit("unknown_team")),
    ))
    flagged = checked.select("RowSeq", F.explode(issues).alias("Issue"), "LineID", "BrandName", "CategoryName",
                             "TeamID")
    # copies share RowSeq and every other column, so a whole-row distinct keeps one per issue
    return flagged.distinct()


def late_lines(lines: DataFrame, dim: str = "Team", grace_days: int = 7) -> DataFrame:
    """Per group, how many dated lines arrived after their month had closed.

    A line is late when LoadedAt is at or after its month's close (``grace_days``
    after the month's end). Repeated rows each count. Columns: <group>, Lines,
    LateLines, LateShare.
    """
    col = dimension_column(dim)
    dated = dated_sales(lines)
    late = F.col("LoadedAt") >= month_close(F.col("OrderDate"), grace_days)
    return (dated.groupBy(col).agg(F.count(F.lit(1)).alias("Lines"), F.count_if(late).alias("LateLines"))
            .withColumn("LateShare", F.col("LateLines") / F.col("Lines")))
