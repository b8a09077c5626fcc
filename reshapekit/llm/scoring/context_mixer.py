"""Logistic mixing of bit predictions, with gated weights and an adaptive probability map (APM).

Each predictor is a pair of counts: the zeros and ones observed after its context. The mixer takes
a weighted sum of their log odds, with a *gate* selecting the weight set from the counts of the two
longest contexts. One APM per bit position then refines the sum. Weights and APMs are trained
online by gradient descent on the coding cost.
"""

import numpy as np

from reshapekit.llm.scoring.logistic import logistic

# A *state* packs two log-scaled counts into 16 bits: zeros in the high byte, ones in the low byte.
_STEPS_PER_DOUBLING = 5
_COUNTS = np.rint(2 ** (np.arange(256) / _STEPS_PER_DOUBLING) - 1)
_PSEUDO_COUNT = 0.2
# Minimum total count for each confidence level above 0. Level 0 is an unseen context.
_CONFIDENCE = (1, 2, 3, 6, 16, 64, 512)
_LEVELS = len(_CONFIDENCE) + 1
_N_GATES = 2 * _LEVELS * _LEVELS
# Each APM has an interpolation knot at every integer logit up to this magnitude.
_MAP_RANGE = 12
_N_KNOTS = 2 * _MAP_RANGE + 2

_WEIGHT_RATE, _MAP_RATE = 0.03, 0.05


def counts_to_states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Quantize pairs of counts and pack them into 16-bit states."""

    def quantize(counts):
        steps = np.rint(_STEPS_PER_DOUBLING * np.log2(counts + 1, dtype=np.float32))
        return np.minimum(steps, 255).astype(np.uint16)

    return quantize(zeros) << 8 | quantize(ones)


class ContextMixer:
    """Combines the states of several predictors, shortest context first, into one probability.

    ``states`` arguments have the shape (predictors, bytes, 8): the state of each predictor before
    each bit of a byte, most significant bit first.
    """

    def __init__(
        self, n_predictors: int, trained_params: dict[int, float] | None = None
    ):
        zeros = _COUNTS.repeat(256)
        ones = np.tile(_COUNTS, 256)
        self._log_odds = np.log(
            (ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT), dtype=np.float32
        )
        self._level = np.searchsorted(_CONFIDENCE, zeros + ones, "right").astype(
            np.uint8
        )
        self._is_mixed = (zeros > 0) & (ones > 0)
        self._share_of_ones = (ones / np.maximum(zeros + ones, 1)).astype(np.float32)
        fewer_zeros = np.maximum(zeros - 1, 0)
        fewer_ones = np.maximum(ones - 1, 0)
        self._without = np.append(
            counts_to_states(fewer_zeros, ones), counts_to_states(zeros, fewer_ones)
        )

        # Initially, weight the longest context by its confidence and back off to shorter ones.
        confidence = np.linspace(0.3, 1, _LEVELS)
        weights = np.zeros((n_predictors, 2, _LEVELS, _LEVELS), np.float32)
        weights[-1] = confidence[:, None] * (np.arange(_LEVELS)[:, None] > 0)
        weights[-2] = (1 - weights[-1]) * confidence * (np.arange(_LEVELS) > 0)
        weights[:-2] = (1 - weights[-1] - weights[-2]) / max(n_predictors - 2, 1)
        self.parameters = np.append(weights.ravel(), np.zeros(8 * _N_KNOTS, np.float32))
        self.parameters[list(trained_params or ())] = list(
            (trained_params or {}).values()
        )
        # Number of training bits that contributed to each parameter.
        self.experience = np.zeros(len(self.parameters))

    def cost(self, states: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each byte in ``values``."""
        bit_positions = np.tile(np.arange(8), len(values))
        logits = self._predict(states.reshape(len(states), -1), bit_positions)[-1]
        error_logits = np.where(np.unpackbits(values), -logits, logits)
        nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        return nats.reshape(-1, 8).sum(axis=1, dtype=np.float64) / np.log(2)

    def learn(self, states: np.ndarray, occurrences: np.ndarray) -> None:
        """Take one gradient step, weighting each byte by its ``occurrences`` in the training text.

        The longest context determines the others, so its counts give the frequency of 0 and 1 for
        each bit, and both outcomes are weighted accordingly. Each outcome is predicted from
        leave-one-out counts to simulate unseen text.
        """
        states = states.reshape(len(states), -1)
        p_one = self._share_of_ones[states[-1]]
        sample_weights = (np.stack([1 - p_one, p_one]) * occurrences.repeat(8)).ravel()
        sample_ids = np.flatnonzero(sample_weights)
        sample_weights, (bits, columns) = sample_weights[sample_ids], np.divmod(
            sample_ids, len(p_one)
        )
        states = self._without[states.take(columns, axis=1) + (bits << 16)]
        inputs, gates, mixed, knots, frac, refined = self._predict(states, columns & 7)

        weights, apm = self._split(self.parameters)
        weight_counts, apm_counts = self._split(self.experience)
        errors = sample_weights * (bits - logistic(mixed))
        counts = np.bincount(gates, sample_weights, _N_GATES)
        for weight, log_odds in zip(weights, inputs, strict=True):
            weight += (
                _WEIGHT_RATE
                * np.bincount(gates, errors * log_odds, _N_GATES)
                / (counts + 8)
            )
        weight_counts += counts

        def sum_per_knot(values):
            lower_sums = np.bincount(knots, values * (1 - frac), len(apm))
            return lower_sums + np.bincount(knots + 1, values * frac, len(apm))

        counts = sum_per_knot(sample_weights)
        apm += (
            _MAP_RATE
            * sum_per_knot(sample_weights * (bits - logistic(refined)))
            / (counts + 8)
        )
        apm_counts += counts

    def _predict(
        self, states: np.ndarray, bit_positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the forward pass's intermediate values, followed by the log odds of a 1 bit."""
        weights, apm = self._split(self.parameters)
        states = states.astype(np.intp)
        inputs = self._log_odds[states]
        longest = states[-1]
        gates = (self._is_mixed[longest] * _LEVELS + self._level[longest]) * _LEVELS
        gates += self._level[states[-2]]
        mixed = (weights.take(gates, axis=1) * inputs).sum(axis=0)

        frac, lower = np.modf(np.clip(mixed, -_MAP_RANGE, _MAP_RANGE) + _MAP_RANGE)
        knots = bit_positions * _N_KNOTS + lower.astype(np.intp)
        refined = mixed + apm[knots] * (1 - frac) + apm[knots + 1] * frac
        return inputs, gates, mixed, knots, frac, refined

    @staticmethod
    def _split(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a flat array into views for the weights (by predictor and gate) and the APMs."""
        return values[: -8 * _N_KNOTS].reshape(-1, _N_GATES), values[-8 * _N_KNOTS :]
