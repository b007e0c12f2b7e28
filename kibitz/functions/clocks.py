"""Clock annotations and move times as array expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock comment: the mover's remaining time after the move, H:MM:SS; tenths are ignored.
CLOCK_PATTERN = r"%clk (\d+:\d+:\d+)"


def clock_readings(movetext: Column) -> Column:
    """Every clock reading in the move text, in order, as whole seconds (hours may exceed 23)."""
    texts = F.regexp_extract_all(movetext, F.lit(CLOCK_PATTERN), 1)

    def to_seconds(reading: Column) -> Column:
        parts = F.split(reading, ":")
        return (parts[0].cast("int") * 3600 + parts[1].cast("int") * 60
                + parts[2].cast("int"))

    return F.transform(F.coalesce(texts, F.array().cast("array<string>")), to_seconds)


def side_readings(readings: Column, side: int) -> Column:
    """White's readings for side 0 (even positions), Black's for side 1 (odd positions)."""
    return F.filter(readings, lambda _, i: (i % 2) == side)


def move_times(side_clock: Column) -> Column:
    """Absolute differences of neighbouring readings: k readings give k - 1 times."""
    n = F.greatest(F.size(side_clock) - 1, F.lit(0))
    later = F.slice(side_clock, 2, n)
    earlier = F.slice(side_clock, 1, n)
    return F.zip_with(later, earlier, lambda a, b: F.abs(a - b))


def array_mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0).cast("double"), lambda acc, x: acc + x)
    return total / F.size(values)


def array_stddev(values: Column, mean: Column) -> Column:
    """Sample standard deviation given the mean."""
    def squares(m: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("double"), lambda acc, x: acc + (x - m) * (x - m))

    # As an array's only element, the mean is worked out once, not again for every value.
    return F.sqrt(F.transform(F.array(mean), squares)[0] / (F.size(values) - 1))


def think_time_mean(times: Column) -> Column:
    """Mean move time; 0 when the side has fewer than two move times."""
    return F.when(F.size(times) >= 2, array_mean(times)).otherwise(F.lit(0.0))


def think_time_stddev(times: Column) -> Column:
    """Sample deviation of move times; 0 when the side has fewer than two move times."""
    return F.when(F.size(times) >= 2, array_stddev(times, array_mean(times))).otherwise(F.lit(0.0))
