"""Forecast error metrics over the ``y_true`` and ``y_pred`` columns.

All metrics support partial aggregation, so they scale to any group size and also work on streams.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound on the sMAPE denominator.
SMAPE_FLOOR = 0.001


def residual() -> Column:
    """Return predicted minus observed."""
    return F.col("y_pred") - F.col("y_true")


def bias() -> Column:
    """Compute the mean residual."""
    return F.avg(residual()).alias("bias")


def mae() -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(residual())).alias("mae")


def rmse() -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(_mean_squared_error()).alias("rmse")


def r2() -> Column:
    """Compute the coefficient of determination (R-squared).

    The result is null for fewer than two samples. If ``y_true`` is constant, it is 1 for a perfect
    forecast and 0 otherwise.
    """
    is_exact = F.max(F.abs(residual())) == 0
    return (
        F.when(F.count("y_true") < 2, F.lit(None))
        .when(F.min("y_true") == F.max("y_true"), is_exact.cast("double"))
        .otherwise(1 - F.try_divide(_mean_squared_error(), F.var_pop("y_true")))
        .alias("r2")
    )


def smape() -> Column:
    """Compute the symmetric mean absolute percentage error (sMAPE), from 0 to 200."""
    denominator = F.greatest(F.abs("y_true") + F.abs("y_pred"), F.lit(SMAPE_FLOOR))
    return (F.avg(F.abs(residual()) / denominator) * 200).alias("smape")


def _mean_squared_error() -> Column:
    error = residual()
    return F.avg(error * error)
