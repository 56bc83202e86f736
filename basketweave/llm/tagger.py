"""A character-level bidirectional LSTM with a linear-chain CRF on top (Lample et al., 2016).

Tags use the BIO scheme: tag 0 is O (outside any span), and tags 2k + 1 and 2k + 2 are B and I for
entity type k. Every text has an implicit O tag before its first character and after its last.

The batch is the last axis of every array. The direction axis, if present, follows the time axis,
so a single matrix multiplication advances both directions of all windows.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from basketweave.kernels.batches import row_slices
from basketweave.llm.texts import lengths_to_bounds, translate_characters

ALPHABET = "\n 0" + string.ascii_lowercase + string.punctuation
OTHER_LETTER = len(ALPHABET)
OTHER_SIGN = len(ALPHABET) + 1

# Adjacent windows overlap by 2 * MARGIN, so each character has MARGIN of context on either side.
CORE, MARGIN = 320, 32
WINDOWS_PER_BATCH = 384


def _encode_character(character: str) -> int:
    normalized = unicodedata.normalize("NFKC", character).lower()[:1]
    normalized = (
        "0" if normalized.isdigit() else " " if normalized in "\t\r" else normalized
    )
    if normalized in ALPHABET:
        return ALPHABET.index(normalized)
    return OTHER_LETTER if normalized.isalpha() else OTHER_SIGN


def encode_characters(text: str) -> np.ndarray:
    """Map each character to an input id, ignoring case, character width and digit value."""
    return translate_characters(text, _encode_character, np.uint8)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model. `gates` and `output` project [hidden state, embedding, 1] per direction."""

    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, kinds: int, hidden: int = 16, embedded: int = 7, seed: int = 0
    ) -> "Tagger":
        """Initialize random parameters, biased towards retaining cell state and predicting O."""
        rng = np.random.default_rng(seed)
        num_tags = 2 * kinds + 1
        input_dim = hidden + embedded + 1
        gates = rng.normal(0, input_dim**-0.5, (2, 4 * hidden, input_dim))
        gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 3, hidden)
        output = rng.normal(0, 0.05, (2, num_tags, input_dim))
        output[:, 0, -1] = 1.5
        embeddings = rng.normal(0, 1, (embedded, OTHER_SIGN + 1))
        params = (embeddings, gates, output, np.zeros((num_tags, num_tags)))
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable arrays, in the order used by `gradients`."""
        return [self.embeddings, self.gates, self.output, self.transitions]

    def emissions(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores (time, tag, window) for `char_ids` (time, window).

        If given, `cache` collects each step's activations for backpropagation.
        """
        (steps, batch_size), hidden, dtype = (
            char_ids.shape,
            self.gates.shape[1] // 4,
            self.gates.dtype,
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all four gates.
        weights = (
            self.gates * np.repeat([0.5, 0.5, 0.5, 1], hidden).astype(dtype)[:, None]
        )
        state = np.zeros((2, self.gates.shape[2], batch_size), dtype)
        state[:, -1] = 1
        gates = np.empty((2, 4 * hidden, batch_size), dtype)
        cell = np.zeros((2, hidden, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden]
        hidden_state = state[:, :hidden]
        scores = np.empty((steps, 2, self.output.shape[1], batch_size), dtype)
        for step in range(steps):
            self.embeddings.take(char_ids[step], 1, state[0, hidden:-1], "clip")
            self.embeddings.take(char_ids[-1 - step], 1, state[1, hidden:-1], "clip")
            np.tanh(np.matmul(weights, state, out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            if cache is not None:
                cache.append((state.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            np.tanh(cell, out=hidden_state)
            hidden_state *= output_gate
            np.matmul(self.output, state, out=scores[step])
        return scores[:, 0] + scores[::-1, 1]

    def gradients(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the summed negative log-likelihood of `tags` (time, window) and its gradients."""
        cache, hidden = [], self.gates.shape[1] // 4
        scores = self.emissions(char_ids, cache)
        loss, d_scores, d_transitions = _crf_loss(scores, self.transitions, tags)
        states, gates, cells = (np.stack(arrays) for arrays in zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell_tanh = np.tanh(forget_gate * cells + input_gate * candidate)
        d_preact = np.concatenate(
            [candidate, cells, cell_tanh, input_gate * (1 - candidate**2)], axis=2
        )
        d_preact[:, :, : 3 * hidden] *= gates[:, :, : 3 * hidden] * (
            1 - gates[:, :, : 3 * hidden]
        )
        dh_dc = output_gate * (1 - cell_tanh**2)

        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(gates.dtype)
        d_state = self.output.mT @ d_scores
        gate_weights_t = self.gates.mT.copy()
        d_hidden_next = d_cell = np.zeros_like(cells[0])
        for step in reversed(range(len(char_ids))):
            d_hidden = d_state[step, :, :hidden] + d_hidden_next
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_preact[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_input = gate_weights_t @ d_preact[step]
            d_state[step, :, hidden:] += d_input[:, hidden:]
            d_hidden_next = d_input[:, :hidden]
            d_cell = d_cell * forget_gate[step]

        d_gates = (d_preact @ states.mT).sum(axis=0)
        states[:, :, :hidden] = output_gate * cell_tanh
        d_char_vectors = (d_state[:, 0] + d_state[::-1, 1])[:, hidden:-1]
        one_hot = np.eye(self.embeddings.shape[1], dtype=gates.dtype)[char_ids]
        d_embeddings = (d_char_vectors @ one_hot).sum(axis=0)
        d_output = (d_scores @ states.mT).sum(axis=0)
        return loss, [d_embeddings, d_gates, d_output, d_transitions]

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.04,
    ) -> None:
        """Update the parameters in place with Adam, decaying the learning rate to zero."""
        moments = [np.zeros((2, *param.shape)) for param in self.parameters]
        for step in range(1, steps + 1):
            char_ids, tags = next_batch()
            gradients = self.gradients(char_ids, tags)[1]
            norm = np.sqrt(sum((grad**2).sum() for grad in gradients))
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / (steps + 1)))
                * np.sqrt(1 - 0.99**step)
            )
            for parameter, gradient, (mean, mean_sq) in zip(
                self.parameters, gradients, moments
            ):
                clipped = gradient / max(norm, char_ids.shape[1])
                mean += 0.1 * (clipped - mean)
                mean_sq += 0.01 * (clipped**2 - mean_sq)
                parameter -= (
                    step_size * mean / (1 - 0.9**step) / (np.sqrt(mean_sq) + 1e-8)
                )

    def spans(
        self, texts: Sequence[str], span_penalty: float = 0
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, entity type, start, end) for the spans on each text's Viterbi path.

        The network runs on overlapping windows, and each character takes its scores from the window
        where it is furthest from an edge. One path is then decoded across all windows, so a span
        may cross any number of them. `span_penalty` is an extra cost for opening a span from O.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        bounds = lengths_to_bounds(-(-(lengths + MARGIN) // CORE) * CORE)
        padded = (
            text.ljust(size, "\n")
            for text, size in zip(texts, np.diff(bounds).tolist())
        )
        char_ids = encode_characters(
            "".join(["\n" * MARGIN, *padded, "\n" * (CORE + MARGIN)])
        )
        windows = np.lib.stride_tricks.sliding_window_view(char_ids, CORE + 2 * MARGIN)[
            :-1:CORE
        ]

        def score_windows(selected: np.ndarray) -> Iterator[np.ndarray]:
            for batch in row_slices(len(selected), 1, WINDOWS_PER_BATCH):
                yield self.emissions(selected[batch].T.astype(np.intp, order="C"))[
                    MARGIN:-MARGIN
                ]

        score_gaps = [
            (scores[:, 1:].max(axis=1) - scores[:, 0]).T.ravel()
            for scores in score_windows(windows)
        ]
        score_gaps = np.concatenate([np.zeros(0, np.float32), *score_gaps])
        transitions = self.transitions - self.transitions[0, 0]
        transitions[0, 1:] -= span_penalty
        candidates = [
            (row, int(first) + start, int(first) + end)
            for row, (first, length) in enumerate(zip(bounds, lengths))
            for start, end in find_candidate_ranges(
                score_gaps[first : first + length], transitions
            )
        ]
        window_ids = sorted(
            {w for _, s, e in candidates for w in range(s // CORE, (e - 1) // CORE + 1)}
        )
        rescored = (
            window
            for scores in score_windows(windows[window_ids])
            for window in scores.transpose(2, 0, 1)
        )
        scores = dict(zip(window_ids, rescored))
        for row, start, end in candidates:
            range_scores = np.concatenate(
                [scores[w] for w in range(start // CORE, (end - 1) // CORE + 1)]
            )
            path = viterbi_decode(
                range_scores[start % CORE :][: end - start], transitions
            )
            for entity_type, first, last in _tagged_spans(path):
                yield row, entity_type, start + first - int(
                    bounds[row]
                ), start + last - int(bounds[row])


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients by scaled forward-backward."""
    boundary = np.zeros((1, *scores.shape[1:]))
    boundary[:, 0] = 1
    weights = np.concatenate([boundary, np.exp(scores, dtype=np.float64), boundary])
    transition_weights = np.exp(transitions, dtype=np.float64)
    forward = weights.copy()
    backward = np.ones_like(weights)
    scales = np.ones((len(weights), 1, weights.shape[2]))
    for step in range(1, len(weights)):
        forward[step] *= transition_weights.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    weights /= scales
    for step in range(len(weights) - 1, 0, -1):
        backward[step - 1] = transition_weights @ (backward[step] * weights[step])

    targets = np.concatenate(
        [boundary, np.eye(len(transition_weights))[tags].mT, boundary]
    )
    true_counts = (targets[:-1] @ targets[1:].mT).sum(axis=0)
    expected_counts = (forward[:-1] @ (backward * weights)[1:].mT).sum(
        axis=0
    ) * transition_weights
    loss = (
        np.log(scales).sum()
        - (targets[1:-1] * scores).sum()
        - (true_counts * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - targets)[1:-1],
        expected_counts - true_counts,
    )


def find_candidate_ranges(
    score_gaps: np.ndarray, transitions: np.ndarray
) -> list[list[int]]:
    """Return the [start, end) ranges outside of which a text's Viterbi path is provably all O.

    `score_gaps` is each character's best non-O score minus its O score. The O-to-O transition score
    must be zero. A run of non-O tags is on the path only if its gain has a positive upper bound.
    """
    max_transition = transitions[1:, 1:].max()
    span_cost = max_transition - transitions[0, 1:].max() - transitions[1:, 0].max()
    if score_gaps.max(initial=-np.inf) + max_transition < min(span_cost, 0):
        return []
    gains = np.concatenate(
        [[0], np.cumsum(score_gaps + max_transition, dtype=np.float64)]
    )
    max_gain = (
        np.maximum.accumulate(gains[::-1])[-2::-1] - np.minimum.accumulate(gains)[:-1]
    )
    edges = np.flatnonzero(np.diff(max_gain >= span_cost, prepend=False, append=False))
    return edges.reshape(-1, 2).tolist()


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag sequence for `scores` (time, tag)."""
    backpointers = np.zeros(scores.shape, np.uint8)
    path_scores = transitions[0] + scores[0].astype(float)
    for step in range(1, len(scores)):
        candidates = path_scores[:, None] + transitions
        backpointers[step], path_scores = (
            candidates.argmax(axis=0),
            candidates.max(axis=0) + scores[step],
        )
    path = [int((path_scores + transitions[:, 0]).argmax())]
    for step in range(len(scores) - 1, 0, -1):
        path.append(int(backpointers[step, path[-1]]))
    return path[::-1]


def _tagged_spans(path: list[int]) -> Iterator[tuple[int, int, int]]:
    entity_type = start = None
    for position, tag in enumerate([*path, 0]):
        if entity_type is not None and tag != 2 * entity_type + 2:
            yield entity_type, start, position
            entity_type = None
        if entity_type is None and tag:
            entity_type, start = (tag - 1) // 2, position
