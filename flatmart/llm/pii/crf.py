"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Tag 0 means "outside any span", and every sequence is implicitly padded with tag 0 at both ends.
`transitions[a, b]` is the score of tag `b` following tag `a`.
"""

import numpy as np


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of `tags[step, sequence]` and its gradients.

    Emissions are indexed by step, tag and sequence. Uses the scaled forward-backward algorithm.
    """
    num_steps, num_tags, _ = emissions.shape
    max_emission = emissions.max(axis=1, keepdims=True)
    exp_emit = np.exp(emissions - max_emission)
    exp_trans = np.exp(transitions)
    alpha = np.empty_like(exp_emit)
    beta = np.empty_like(exp_emit)
    scale = np.empty_like(max_emission)
    incoming = exp_trans[0][:, None]
    for step in range(num_steps):
        alpha[step] = incoming * exp_emit[step]
        scale[step] = alpha[step].sum(axis=0)
        alpha[step] /= scale[step]
        incoming = exp_trans.T @ alpha[step]
    exp_emit /= scale
    beta[-1] = exp_trans[:, :1] / incoming[0]
    for step in range(num_steps - 1, 0, -1):
        beta[step - 1] = exp_trans @ (exp_emit[step] * beta[step])

    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(exp_emit.dtype)
    padded = np.pad(tags, ((1, 1), (0, 0)))
    observed = np.bincount(
        (padded[:-1] * num_tags + padded[1:]).ravel(), minlength=num_tags * num_tags
    )
    observed = observed.reshape(num_tags, num_tags)
    marginals = alpha * beta
    expected = exp_trans * np.tensordot(
        alpha[:-1], (exp_emit * beta)[1:], ([0, 2], [0, 2])
    )
    expected[0] += marginals[0].sum(axis=1)
    expected[:, 0] += marginals[-1].sum(axis=1)
    log_partition = np.log(scale).sum() + max_emission.sum() + np.log(incoming[0]).sum()
    loss = log_partition - (emissions * one_hot).sum() - (transitions * observed).sum()
    return (
        float(loss),
        marginals - one_hot,
        (expected - observed).astype(exp_emit.dtype),
    )


def certainty_margins(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum score gain over tag 0 from incoming and outgoing transitions.

    Where tag 0's emission score exceeds every other tag's by more than that tag's margin, the best
    path has tag 0 regardless of the neighbouring tags.
    """
    incoming_gain = transitions - transitions[:, :1]
    outgoing_gain = transitions - transitions[:1]
    return incoming_gain.max(axis=0) + outgoing_gain.max(axis=1)


def viterbi_decode(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for a batch of non-empty sequences in `emissions[position, tag]`."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[:-1][order]
    ends = offsets[1:] - 1
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    scores = emissions.astype(float)
    backpointers = np.zeros(emissions.shape, np.int8)
    scores[starts] += transitions[0]
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        path_scores = scores[positions - 1, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        scores[positions] += path_scores.max(axis=1)

    tags = np.zeros(len(emissions), np.int64)
    tags[ends] = (scores[ends] + transitions[:, 0]).argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
