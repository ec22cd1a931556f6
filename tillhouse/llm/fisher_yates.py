"""The Fisher-Yates shuffle as a column expression.

Step ``i`` swaps place ``i`` with a place drawn from 0 to ``i``. An expression cannot change an array, and copying it
for each swap would take quadratic time. But the draws alone decide every item's route (Shun et al., 2015): its own step
takes it to the place drawn, and from then on it moves to each step that draws the place where it lies. Sorting the
draws finds these moves and pointer doubling follows them, which gives the very same order in O(n log n).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    length,
    lit,
    pmod,
    reverse,
    shiftleft,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.columns import bind
from tillhouse.llm.expressions import indices

STEP_BITS = 31


def swap_index(step: Column, seed: Column) -> Column:
    """The place from 0 to ``step`` with which that step swaps."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def shuffled_indices(size: Column, seed: Column) -> Column:
    """For each of ``size`` items in their first order, the place where the shuffle leaves it."""
    steps = indices(size)
    strides = reverse(
        transform(
            indices(length(F.bin(size))), lambda power: F.pow(2, power).cast("int")
        )
    )

    def places(swaps: Column) -> Column:
        def final_place(step: Column, route_ends: Column) -> Column:
            drawn = swap_index(step, seed)
            return coalesce(
                get(route_ends, _find_next_step(swaps, strides, drawn, step)), drawn
            )

        moves = transform(
            steps,
            lambda step: coalesce(_find_next_step(swaps, strides, step, step), step),
        )
        doubled = aggregate(
            strides,
            moves,
            lambda reached, _: transform(reached, lambda place: reached[place]),
        )
        return bind(
            doubled,
            lambda route_ends: transform(
                steps, lambda step: final_place(step, route_ends)
            ),
        )

    return bind(
        sort_array(
            transform(steps, lambda step: _encode_swap(swap_index(step, seed), step))
        ),
        places,
    )


def _encode_swap(place: Column, step: Column) -> Column:
    """A swap as one number, which sorts by the place drawn and then by the step."""
    return shiftleft(place.cast("long"), STEP_BITS) + step


def _find_next_step(
    swaps: Column, strides: Column, place: Column, after: Column
) -> Column:
    """The first step after another that draws a place, or null. It is a binary search of the sorted ``swaps``."""

    def advance(passed: Column, stride: Column) -> Column:
        return when(
            get(swaps, passed + stride - 1) <= _encode_swap(place, after),
            passed + stride,
        ).otherwise(passed)

    beyond_place = get(swaps, aggregate(strides, lit(0), advance)) - _encode_swap(
        place, lit(0)
    )
    return bind(
        beyond_place, lambda step: when(step < 1 << STEP_BITS, step).cast("int")
    )
