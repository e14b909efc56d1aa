"""Declarative data quality checks for the warehouse models.

Each model is first aggregated to row counts per check and ``offence``, where a null ``offence``
marks passing rows. The counts are additive across partitions, so a report over the full history
only needs to recount the partitions that changed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from apronlake.functions.delays import BUCKETS
from apronlake.operators.frames import union_all
from apronlake.operators.models import LATEST_VIEW, STAGING_VIEW, control_totals


@dataclass(frozen=True)
class NotNull:
    """Check that a column is not null. Each row with a null counts as one failure."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def violated(self) -> Column:
        return isnull(self.column)

    def offence(self) -> Column:
        return when(self.violated(), "null")

    @staticmethod
    def failures_in_tallies() -> Column:
        return F.sum(when(isnull("offence"), 0).otherwise(col("row_count")))


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column is null or in ``values``. Each distinct invalid value is one failure."""

    name: ClassVar[str] = "accepted_values"
    model: str
    column: str
    values: tuple[str, ...]

    def violated(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def offence(self) -> Column:
        return when(self.violated(), col(self.column))

    @staticmethod
    def failures_in_tallies() -> Column:
        return count_distinct("offence")

    def failures(self, df: DataFrame) -> DataFrame:
        """Return each invalid value with its row ``count``."""
        return df.filter(self.violated()).groupBy(self.column).count()


Check = NotNull | AcceptedValues

FLIGHT_NUMBER_CHECK = NotNull(STAGING_VIEW, "flight_number")
POLL_TIME_CHECK = NotNull(STAGING_VIEW, "ingested_at")
BUCKET_CHECK = AcceptedValues(STAGING_VIEW, "status_bucket", BUCKETS)

# The checks that run after every refresh.
CHECKS: tuple[Check, ...] = (
    FLIGHT_NUMBER_CHECK,
    POLL_TIME_CHECK,
    BUCKET_CHECK,
    NotNull(LATEST_VIEW, "flight_number"),
    NotNull(LATEST_VIEW, "scheduled_arrival_utc"),
    NotNull("recent_arrivals", "flight_number"),
    NotNull("delay_distribution", "origin_icao"),
    NotNull("delay_trend", "scheduled_arrival_date"),
)


def check_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one result row per check, including its model's row count."""
    return build_check_report(compute_check_counts(models, checks), checks)


def compute_check_counts(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = CHECKS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count rows by check, ``offence`` and the ``per`` columns, scanning each model once."""

    def aggregate_model(model: DataFrame, model_checks: Sequence[Check]) -> DataFrame:
        checks_by_alias = {
            f"_offence_{index}": check for index, check in enumerate(model_checks)
        }
        violations = [
            check.offence().alias(name) for name, check in checks_by_alias.items()
        ]
        check_structs = [
            _check_label(check).withField("offence", col(name))
            for name, check in checks_by_alias.items()
        ]
        counts = model.groupBy(*per, *violations).agg(*control_totals(model))
        return counts.select(
            inline(array(*check_structs)), "row_count", "delayed_flights", *per
        )

    return union_all(
        aggregate_model(model, model_checks)
        for model, model_checks in _group_checks_by_model(models, checks)
    )


def build_check_report(
    check_counts: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Aggregate counts to one row per check. An empty model has no counts and passes."""
    declared_checks = check_counts.sparkSession.tvf.inline(
        array(*map(_check_label, checks))
    )
    checks_by_type = {check.name: check for check in checks}
    failures = [
        when(col("check_name") == name, check.failures_in_tallies())
        for name, check in checks_by_type.items()
    ]
    return (
        union_all([check_counts, declared_checks])
        .groupBy("model", "column_name", "check_name")
        .agg(
            coalesce(*failures).alias("failures"),
            (coalesce(*failures) == 0).alias("passed"),
            zeroifnull(F.sum("row_count")).alias("model_rows"),
            zeroifnull(F.sum("delayed_flights")).alias("delayed_flights"),
        )
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return report.filter(~col("passed")).isEmpty()


def not_null_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return the rows that fail each not-null check, labelled with that check.

    Rows are labelled first and then filtered by label. Per-check filters would be pushed down into
    each model separately, preventing the models from reusing a single ranking of the history.
    """

    def get_failed_rows(model: DataFrame, model_checks: Sequence[Check]) -> DataFrame:
        labels = array(
            *(when(check.violated(), _check_label(check)) for check in model_checks)
        )
        return model.select(inline(labels), "*").filter("model IS NOT NULL")

    null_checks = [check for check in checks if isinstance(check, NotNull)]
    return union_all(
        get_failed_rows(model, model_checks)
        for model, model_checks in _group_checks_by_model(models, null_checks)
    )


def _group_checks_by_model(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[tuple[DataFrame, list[Check]]]:
    return [
        (model, model_checks)
        for name, model in models.items()
        if (model_checks := [check for check in checks if check.model == name])
    ]


@cache
def _check_label(check: Check) -> Column:
    label = {
        "model": check.model,
        "column_name": check.column,
        "check_name": check.name,
    }
    return struct(*(lit(value).alias(name) for name, value in label.items()))
