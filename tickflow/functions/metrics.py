"""Regression error metrics. The aggregates ignore rows where either value is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, sqrt

# Machine epsilon for doubles. Keeps the percentage error finite when the actual value is 0.
MIN_DENOMINATOR = 2.0**-52


def absolute_error(actual: str = "y_test", estimate: str = "y_pred") -> Column:
    return F.abs(col(actual) - col(estimate))


def root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))


def mse(actual: str = "y_test", estimate: str = "y_pred") -> Column:
    error = col(actual) - col(estimate)
    return avg(error * error)


def rmse(actual: str = "y_test", estimate: str = "y_pred") -> Column:
    return sqrt(mse(actual, estimate))


def mae(actual: str = "y_test", estimate: str = "y_pred") -> Column:
    return avg(absolute_error(actual, estimate))


def mape(actual: str = "y_test", estimate: str = "y_pred") -> Column:
    """Return the mean absolute percentage error as a fraction.

    On standardised prices, actual values near zero dominate the result.
    """
    return avg(
        absolute_error(actual, estimate) / greatest(F.abs(actual), lit(MIN_DENOMINATOR))
    )
