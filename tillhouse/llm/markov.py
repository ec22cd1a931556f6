"""Character-level Markov models of random strings and ordinary identifiers, trained and applied in Spark SQL."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    instr,
    lit,
    regexp_extract_all,
    split,
    transform,
)

from tillhouse.functions.columns import bind, or_default

# Character classes used in keys and identifiers. One extra state represents both the start and any other character.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/=",
)
ALPHABET = "".join(CHAR_CLASSES)
NUM_STATES = len(ALPHABET) + 1

CLASS_MODEL_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each state transition in random versus ordinary strings."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on ``text`` and ``is_random``, ignoring rows where either is null.

        Only transition counts are collected to the driver: at most ``2 * NUM_STATES ** 2`` rows for any input size.
        With no samples, every string scores 0.
        """
        transitions = samples.dropna(subset=["text", "is_random"]).select(
            "is_random", explode(_transition_indices(col("text")))
        )
        counts = np.zeros((2, NUM_STATES * NUM_STATES))
        for is_random, transition, count in (
            transitions.groupBy(*transitions.columns).count().collect()
        ):
            counts[int(is_random), transition] = count
        ordinary_probs, random_probs = (
            _smooth_transitions(table.reshape(NUM_STATES, NUM_STATES))
            for table in counts
        )
        return cls(np.log(random_probs / ordinary_probs).ravel())

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return the natural log of ``P(text | random) / P(text | ordinary)``."""
        table = split(
            lit(" ".join(f"{ratio:.6f}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")
        return bind(
            table,
            lambda ratios: aggregate(
                _transition_indices(text), lit(0.0), lambda acc, i: acc + ratios[i]
            ),
        )


def _transition_indices(text: Column) -> Column:
    """Return the flattened (previous state, current state) transition index for each character."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: or_default(get(states, i - 1), 0) * NUM_STATES + state,
        )

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return bind(
        transform(characters, lambda character: instr(lit(ALPHABET), character)),
        encode_transitions,
    )


def _smooth_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities, interpolated with a character-class model.

    An unseen letter pair, such as one from another language, backs off to the general letter-to-letter probability.
    """
    membership = np.eye(len(CHAR_CLASSES) + 1)[
        [
            0,
            *(
                class_id
                for class_id, chars in enumerate(CHAR_CLASSES, 1)
                for _ in chars
            ),
        ]
    ]
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    class_probs = (
        membership @ (class_transitions / membership.sum(axis=0)) @ membership.T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return CLASS_MODEL_WEIGHT * class_probs + (1 - CLASS_MODEL_WEIGHT) * char_probs
