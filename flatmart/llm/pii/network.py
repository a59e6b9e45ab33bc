"""A character-level BiLSTM-CRF (Huang, Xu and Yu, 2015), implemented in NumPy.

Arrays are time-major with the batch axis last, so one time step for both directions over a batch of
sequences is a single matrix multiplication on contiguous memory.
"""

from dataclasses import astuple, dataclass

import numpy as np

from flatmart.llm.pii import crf

EMBEDDING, HIDDEN = 8, 16
# Training requires the correct tag to win by this margin and clips transitions to this limit.
# Together they make tag 0 certain almost everywhere, so few positions need Viterbi decoding.
_MARGIN, _TRANSITION_LIMIT = 3.0, 1.5
_BATCH, _LEARNING_RATE = 32, 0.03


@dataclass(frozen=True)
class Network:
    """BiLSTM-CRF weights. Per direction, `gates` maps (hidden, 1, embedding) to the input, forget
    and output gates and the candidate cell state, and `output` maps (hidden, 1) to tag scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls, char_classes: np.ndarray, num_tags: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights. Symbols in one class, such as digits, get similar embeddings."""
        embedding = rng.normal(0, 1, (EMBEDDING, char_classes.max() + 1))[
            :, char_classes
        ]
        embedding += rng.normal(0, 0.1, embedding.shape)
        gates = rng.normal(0, 0.2, (2, 4 * HIDDEN, HIDDEN + 1 + EMBEDDING))
        gates[:, HIDDEN : 2 * HIDDEN, HIDDEN] = 1
        output = rng.normal(0, 0.2, (2, num_tags, HIDDEN + 1))
        output[:, 0, HIDDEN] = _MARGIN
        weights = embedding, gates, output, np.zeros((num_tags, num_tags))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def emissions(
        self, symbols: np.ndarray, context: int = 0, trace: list | None = None
    ) -> np.ndarray:
        """Compute the emission scores `[step, tag, sequence]` for `symbols[step, sequence]`.

        The first and last `context` steps are read but not scored. A gate is `(1 + tanh(x)) / 2`,
        so one `tanh` call computes all four activations; gates and hidden state are stored doubled,
        and the weights are halved to compensate. During training, `trace` collects each step's
        inputs, gates and previous cell state.
        """
        (num_steps, batch_size), dtype = symbols.shape, self.gates.dtype
        scale = np.where(np.arange(self.gates.shape[2]) < HIDDEN, 0.5, 1).astype(dtype)
        gate_weights = self.gates * scale
        output_weights = self.output * scale[: HIDDEN + 1]
        embedding = self.embedding.T.copy()

        # Direction is the middle axis so that each gate is contiguous across both directions.
        inputs = np.zeros((len(scale), 2, batch_size), dtype)
        gates = np.empty((4 * HIDDEN, 2, batch_size), dtype)
        inputs[HIDDEN] = 1
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        hidden = inputs[:HIDDEN]
        embedded = inputs[HIDDEN + 1 :].T
        sigmoid_gates = gates[: 3 * HIDDEN]
        cell = np.zeros_like(hidden)
        by_direction = [array.swapaxes(0, 1) for array in (inputs, gates, cell)]
        scores = np.empty(
            (num_steps - 2 * context, 2, output_weights.shape[1], batch_size), dtype
        )
        for step in range(num_steps - context):
            embedded[:, 0] = embedding.take(symbols[step], axis=0)
            embedded[:, 1] = embedding.take(symbols[~step], axis=0)
            np.matmul(gate_weights, by_direction[0], out=by_direction[1])
            np.tanh(gates, out=gates)
            sigmoid_gates += 1
            if trace is not None:
                trace.append([array.copy() for array in by_direction])
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            cell *= 0.5
            np.tanh(cell, out=hidden)
            hidden *= output_gate
            if step >= context:
                np.matmul(
                    output_weights,
                    by_direction[0][:, : HIDDEN + 1],
                    out=scores[step - context],
                )
        return scores[:, 0] + scores[::-1, 1]

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the softmax-margin CRF loss and its gradients by backpropagation through time."""
        trace = []
        is_wrong_tag = tags[:, None] != np.arange(len(self.transitions))[:, None]
        scores = (
            self.emissions(symbols, trace=trace) + np.float32(_MARGIN) * is_wrong_tag
        )
        loss, d_scores, d_transitions = crf.loss_and_gradients(
            scores, self.transitions, tags
        )

        inputs, gates, prev_cells = (np.stack(arrays) for arrays in zip(*trace))
        inputs[:, :, :HIDDEN] /= 2
        gates[:, :, : 3 * HIDDEN] /= 2
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cell = np.tanh(forget_gate * prev_cells + input_gate * candidate)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        hidden_states = np.concatenate(
            [output_gate * tanh_cell, inputs[:, :, HIDDEN : HIDDEN + 1]], axis=2
        )
        d_hidden_states = self.output[:, :, :HIDDEN].mT @ d_scores

        # Each gate's gradient is a local derivative times `d_cell` (`d_hidden` for the output gate).
        sigmoid_gates = gates[:, :, : 3 * HIDDEN]
        derivatives = np.concatenate(
            [2 * sigmoid_gates * (1 - sigmoid_gates), 1 - candidate * candidate], axis=2
        )
        d_gates = derivatives * np.concatenate(
            [candidate, prev_cells, tanh_cell, input_gate], axis=2
        )
        dh_dc = output_gate * (1 - tanh_cell * tanh_cell)
        recurrent_weights = self.gates[:, :, :HIDDEN].mT.copy()
        d_cell = d_hidden_next = np.zeros_like(tanh_cell[0])
        for step in reversed(range(len(trace))):
            d_hidden = d_hidden_states[step] + d_hidden_next
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_hidden_next = recurrent_weights @ d_gates[step]
            d_cell = d_cell * forget_gate[step]

        d_embedded = self.gates[:, :, HIDDEN + 1 :].mT @ d_gates
        d_features = (d_embedded[:, 0] + d_embedded[::-1, 1]).transpose(1, 0, 2)
        vocab_size = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), vocab_size) for row in d_features
        ]
        return loss, Network(
            np.array(d_embedding, gates.dtype),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_scores @ hidden_states.mT).sum(axis=0),
            d_transitions,
        )

    def trained(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Return a copy trained with Adam on `steps` mini-batches of `symbols` and `tags` rows."""
        weights = astuple(self)
        network = Network(*weights)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(symbols), size=_BATCH)
            gradients = astuple(
                network.loss_and_gradients(symbols[batch].T, tags[batch].T)[1]
            )
            norm = (
                np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
                + 1e-12
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / norm - m)
                v += 0.01 * (np.square(gradient / norm) - v)
                weight -= learning_rate * m / (np.sqrt(v) + 1e-6)
            network.transitions.clip(
                -_TRANSITION_LIMIT, _TRANSITION_LIMIT, out=network.transitions
            )
        return network
