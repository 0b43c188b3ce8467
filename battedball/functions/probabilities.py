"""Expressions over class probability arrays, indexed by class code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from battedball.functions.arrays import positions_in_order


def argmax_class(probabilities: Column) -> Column:
    """Return the code of the most probable class, breaking ties by lowest code."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def explode_ranked_classes(probabilities: Column) -> Column:
    """Explode into ``class_code, probability, outcome_rank`` rows, breaking ties by lowest code.

    Sorting the array within each row avoids the shuffle that a window function would need.
    """
    return F.inline(
        F.transform(
            positions_in_order(probabilities, lambda probability: -probability),
            lambda class_code, index: F.struct(
                class_code.alias("class_code"),
                probabilities[class_code].alias("probability"),
                (index + 1).alias("outcome_rank"),
            ),
        )
    )
