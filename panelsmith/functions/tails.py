"""P-values for test statistics, computed in the JVM using the Commons Math library bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, nanvl, try_divide, try_reflect

# Above this many degrees of freedom, the t distribution changes by less than the beta function's rounding error.
MAX_DOF = 50_000_000


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with ``dof`` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def student_t_two_sided_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom."""
    squared = statistic * statistic
    dof = least(dof, lit(MAX_DOF))
    return 1 - _call_special_function(
        "Beta", "regularizedBeta", try_divide(squared, squared + dof), lit(0.5), dof / 2
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [coalesce(arg.cast("double"), lit(float("nan"))) for arg in args]
    result = try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *double_args,
    )
    return nanvl(result.cast("double"), lit(None))
