"""Array expressions for counting the votes within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    get,
    lit,
    sort_array,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it without recomputation, even in a lambda."""
    return transform(array(value), body)[0]


def most_frequent_duplicate(keys: Column) -> Column:
    """Return the most frequent element, breaking ties by first occurrence, or null if there are no duplicates.

    Sorting groups duplicates into runs, so a single pass finds the longest run even for values with many labels.
    """

    def find_mode(sorted_keys: Column) -> Column:
        def update_max_run_length(length: Column, index: Column) -> Column:
            return when(
                sorted_keys[index] == get(sorted_keys, index - length), length + 1
            ).otherwise(length)

        def first_key_with_run_length(length: Column) -> Column:
            tied_keys = F.filter(
                sorted_keys,
                lambda key, index: key == get(sorted_keys, index + length - 1),
            )
            return when(length > 1, array_intersect(keys, tied_keys)[0])

        indices = transform(sorted_keys, lambda _, index: index)
        return let(
            aggregate(indices, lit(1), update_max_run_length), first_key_with_run_length
        )

    return let(sort_array(keys), find_mode)


def array_max_by(items: Column, score_fn: Callable[[Column], Column]) -> Column:
    """Return the first element that maximises ``score_fn``, or null for an empty array."""
    return aggregate(
        items,
        get(items, 0),
        lambda best, item: when(score_fn(item) > score_fn(best), item).otherwise(best),
    )
