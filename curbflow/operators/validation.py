"""Record validation against a feed's rules. A rule that evaluates to null counts as failed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import all_of
from curbflow.sources.feeds import Feed


def _build_rule_checks(feed: Feed) -> dict[str, Column]:
    return {field: rule(F.col(field)) for field, rule in feed.rules.items()}


def is_valid(feed: Feed) -> Column:
    """Return whether a record passes all rules; never null."""
    return all_of(_build_rule_checks(feed).values()).eqNullSafe(True)


def failed_rules(feed: Feed) -> Column:
    """Return the comma-separated names of the rules that a record fails."""
    return F.concat_ws(
        ",",
        *(
            F.when(check, None).otherwise(field)
            for field, check in _build_rule_checks(feed).items()
        )
    )


def accepted(records: DataFrame, feed: Feed) -> DataFrame:
    """Return valid records, including duplicates. The plain conjunction allows Parquet predicate pushdown."""
    return records.where(all_of(_build_rule_checks(feed).values()))


def rejected(records: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid records, including duplicates."""
    return records.where(~is_valid(feed))


def get_rejects_with_reasons(records: DataFrame, feed: Feed) -> DataFrame:
    """Return rejected records, including duplicates, with their failed rules."""
    return rejected(records, feed).withColumn("failed_rules", failed_rules(feed))


def build_reject_report(records: DataFrame, feed: Feed) -> DataFrame:
    """Return each distinct rejected record with its failed rules and occurrence count."""
    return (
        rejected(records, feed)
        .groupBy(*feed.fields)
        .agg(failed_rules(feed).alias("failed_rules"), F.count("*").alias("row_count"))
    )
