"""Exact arithmetic on counts, avoiding floating-point errors at threshold boundaries."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total rounded to two decimal places, or null if `total` is 0.

    Ties are rounded away from zero.
    """
    numerator, denominator = (
        F.abs(count.cast("decimal(20,0)")) for count in (part, total)
    )
    basis_points = call_function(
        "div", numerator * 20_000 + denominator, denominator * 2
    )
    sign = when((part < 0) == (total < 0), 1).otherwise(-1)
    return when(total != 0, sign * basis_points / 100)


@dataclass(frozen=True)
class VolumeThresholds:
    """Inclusive bounds on the ratio of a row count to the previous row count."""

    low: Decimal = Decimal("0.8")
    high: Decimal = Decimal("1.5")

    def dropped(self, count: Column, previous_count: Column) -> Column:
        """Check whether the count is below the lower threshold."""
        return count < previous_count * lit(self.low)

    def increased(self, count: Column, previous_count: Column) -> Column:
        """Check whether the count is above the upper threshold."""
        return count > previous_count * lit(self.high)

    def breach(self, count: Column, previous_count: Column) -> Column:
        """Return 'DROPPED' or 'INCREASED', or null if within bounds or `previous_count` is null."""
        return when(self.dropped(count, previous_count), "DROPPED").when(
            self.increased(count, previous_count), "INCREASED"
        )


DEFAULT_VOLUME_THRESHOLDS = VolumeThresholds()
