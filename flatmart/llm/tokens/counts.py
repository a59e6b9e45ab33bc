"""Token counting under a unigram model, using a trie to share Viterbi work on common prefixes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatmart.llm.arrays import list_sums, to_structs
from flatmart.llm.columns import CHUNK_BYTES, map_texts, with_struct_fields
from flatmart.llm.tokens.trie import PreTokenTrie
from flatmart.llm.tokens.vocabulary import PieceAutomaton, Vocabulary

# Fixed-point scale for log probabilities. Rounding them to integers keeps their sums exact.
SCORE_SCALE = 2**16
# Number of low bits in a packed cost that hold the token count. High bits hold the negated score.
_COUNT_BITS = 32


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the length of the text's most probable segmentation.

    Pieces are scored with the vocabulary's `log_probabilities`, and ties go to the shortest
    segmentation. Out-of-vocabulary characters count as one token per byte. Null and empty texts
    have zero tokens, and texts are never truncated. Duplicate rows are preserved, and existing
    columns with the output names are overwritten. Does not build token ids or shuffle.
    """
    costs = {
        piece: (round(-score * SCORE_SCALE) << _COUNT_BITS) + 1
        for piece, score in vocabulary.log_probabilities().items()
    }
    automaton = PieceAutomaton(costs)

    def count_chunk(texts: pa.Array) -> pa.Array:
        trie = PreTokenTrie.build(texts)
        counts = _count_terminal_tokens(trie, automaton)[trie.terminals]
        return to_structs(
            n_pre_tokens=np.diff(trie.offsets), n_tokens=list_sums(counts, trie.offsets)
        )

    result_type = "n_pre_tokens long, n_tokens long"
    return with_struct_fields(
        docs, map_texts(count_chunk, result_type, text, chunk_bytes=2 * CHUNK_BYTES)
    )


def _count_terminal_tokens(trie: PreTokenTrie, automaton: PieceAutomaton) -> np.ndarray:
    """Run the Viterbi forward pass once per trie node and return each terminal's token count."""
    step, matches = automaton.step, automaton.matches
    states, prefix_costs, counts = [0], [0], []
    for fork_depth, branch in trie.branches():
        del states[fork_depth + 1 :], prefix_costs[fork_depth + 1 :]
        for char in branch:
            state = step(states[-1], char)
            best_cost = math.inf if state else prefix_costs[-1] + len(char.encode())
            for length, cost in matches[state]:
                if (total_cost := prefix_costs[-length] + cost) < best_cost:
                    best_cost = total_cost
            states.append(state)
            prefix_costs.append(best_cost)
        counts.append(prefix_costs[-1] % (1 << _COUNT_BITS))
    return np.array(counts, np.int64)
