"""Validate raw CSV lines from the registry feed, parse them into typed rows and audit each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmweave.functions.barrier import with_pushdown_barrier
from firmweave.operators.skew import rows_not_in
from firmweave.schemas import ENTRY_ID, FEED_LINE, RAW_REGISTRY

REJECT_REASONS = ("shape", "id", "date")

# Spark's CSV parser silently repairs malformed quoting, so validate against this strict grammar.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_ID = r"\A[0-9]{1,18}\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def validate_lines(feed: DataFrame) -> DataFrame:
    """Return each distinct data line with its typed ``record`` and rejection ``reason``, if any."""
    schema = StructType.fromDDL(RAW_REGISTRY)
    is_well_formed = F.col("line_text").rlike(
        rf"\A{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )

    def unquote_field(position: int) -> str:
        field = f"fields[{position}]"
        unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""nullif(if(startswith({field}, '"'), {unescaped}, {field}), '')"""

    reason = (
        F.when(F.col("fields").isNull(), "shape")
        .when(~F.coalesce(ENTRY_ID, F.lit("")).rlike(_ID), "id")
        .when(F.col("record.date_technique").isNull(), "date")
    )
    utc_timestamp = F.when(
        F.col("date_technique").rlike(_TIME), F.concat("date_technique", F.lit("Z"))
    )
    typed_columns = [
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return (
        feed.filter("line_no != 1")
        .select(*FEED_LINE, "line_text")
        .distinct()
        .withColumn("fields", with_pushdown_barrier(F.when(is_well_formed, fields)))
        .selectExpr(
            "*",
            *(f"{unquote_field(i)} AS {name}" for i, name in enumerate(schema.names)),
        )
        .withColumn("date_technique", utc_timestamp)
        .withColumn("record", F.struct(typed_columns))
        .select(*FEED_LINE, "line_text", "record", reason.alias("reason"))
    )


def accepted_records(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines as raw registry rows, with their file name and line number."""
    return validated_lines.filter("reason IS NULL").select(*FEED_LINE, "record.*")


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and the first applicable rejection reason."""
    return validated_lines.filter("reason IS NOT NULL").drop("record")


def audit_files(
    feed: DataFrame, validated_lines: DataFrame, raw_registry: DataFrame
) -> DataFrame:
    """Count each file's duplicate rows, lines by outcome and entries missing from the registry."""
    load_stats = feed.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.expr("count(*) - count(DISTINCT line_no) AS repeated_rows"),
    )
    outcomes = validated_lines.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.expr("count_if(reason IS NULL) AS accepted"),
        *(
            F.expr(f"count_if(reason = '{reason}') AS bad_{reason}")
            for reason in REJECT_REASONS
        ),
    )
    entries = accepted_records(validated_lines).select("file_name", ENTRY_ID).distinct()
    unknown_entries = rows_not_in(entries, raw_registry, [ENTRY_ID])
    new_entries = unknown_entries.groupBy("file_name").agg(
        F.count("*").alias("new_entries")
    )
    audit = load_stats.join(outcomes, "file_name", "left").join(
        new_entries, "file_name", "left"
    )
    return audit.fillna(0)
