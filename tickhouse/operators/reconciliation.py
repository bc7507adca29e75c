"""Detect missing and duplicate rows by reconciling against reported totals and comparing files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import evaluate_once
from tickhouse.functions.dates import truncate_date
from tickhouse.operators.cleaning import (
    BAD_CODES,
    has_product_code,
    is_subtotal,
    nan_to_null,
)
from tickhouse.operators.skew import salted_join
from tickhouse.schemas import STATISTICS_SCHEMA
from tickhouse.session import materialize

# Reports contain whole numbers, so differences of up to 0.5 are rounding error.
TOLERANCE = 0.5


def reconcile_month_to_date(
    trading: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find days on which a product's reported month-to-date contracts differ from its running sum.

    A missing or duplicate row causes a mismatch on its own day and every later day of that month.
    """
    daily_totals = trading.groupBy("report_date", "product_code").agg(
        F.max("traded_contracts_month").alias("reported_mtd"),
        _sum_or_zero(F.col("traded_contracts")).alias("contracts"),
    )
    month = truncate_date("report_date", "month")
    mtd_window = Window.partitionBy("product_code", month).orderBy("report_date")
    return (
        daily_totals.withColumn("summed_mtd", F.sum("contracts").over(mtd_window))
        .withColumn("difference", F.col("reported_mtd") - F.col("summed_mtd"))
        .filter(F.abs("difference") > tolerance)
        .drop("contracts")
    )


def reconcile_subtotals(
    raw: DataFrame, bad_codes: Iterable[str] = BAD_CODES, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile subtotal rows against detail rows per product group and day, in one pass."""
    subtotal = is_subtotal()
    detail = has_product_code(bad_codes) & ~is_subtotal()
    contracts = F.col("traded_contracts")
    volume = F.col("volume_eur")
    totals = (
        nan_to_null(raw, ["traded_contracts", "volume_eur"])
        .dropna(subset=["report_date", "product_group"])
        .groupBy("report_date", "product_group")
        .agg(
            F.bool_or(subtotal).alias("has_subtotal"),
            _sum_or_zero(F.when(subtotal, contracts)).alias("reported_contracts"),
            _sum_or_zero(F.when(detail, contracts)).alias("detail_contracts"),
            _sum_or_zero(F.when(subtotal, volume)).alias("reported_volume_eur"),
            _sum_or_zero(F.when(detail, volume)).alias("detail_volume_eur"),
        )
    )
    max_difference = F.greatest(
        F.abs(F.col("reported_contracts") - F.col("detail_contracts")),
        F.abs(F.col("reported_volume_eur") - F.col("detail_volume_eur")),
    )
    groups_with_subtotals = totals.filter("has_subtotal").drop("has_subtotal")
    return groups_with_subtotals.withColumn("balanced", max_difference <= tolerance)


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file under another name, causing double counting.

    Duplicates contain the same multiset of rows, in any order. Each file is fingerprinted by sums of
    120-bit row hashes, which allow partial aggregation, so no file is shuffled to a single task.
    """
    digest = F.md5(F.to_json(F.struct(*STATISTICS_SCHEMA.names)))
    hash_parts = [F.conv(F.substring("digest", start, 15), 16, 10) for start in (1, 16)]
    files = (
        raw.select("source_file", "landed_at", evaluate_once(digest=digest))
        .groupBy("source_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("row_count"),
            F.array(*(F.sum(part.cast("decimal(28)")) for part in hash_parts)).alias(
                "fingerprint"
            ),
        )
    )
    files = materialize(files, "file-fingerprints")
    join_keys = ["row_count", "fingerprint"]
    original = F.min(F.struct("landed_at", "source_file"))["source_file"].alias(
        "original_file"
    )
    return (
        salted_join(files, files.groupBy(*join_keys).agg(original), join_keys)
        .filter(F.col("source_file") != F.col("original_file"))
        .select("source_file", "landed_at", "original_file", "row_count")
    )


def _sum_or_zero(measure: Column) -> Column:
    return F.coalesce(F.sum(measure), F.lit(0.0))
