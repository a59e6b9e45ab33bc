"""SentencePiece vocabulary loading, and an automaton for matching its pieces in text."""

import math
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

import sentencepiece

# SentencePiece represents spaces with this marker. Loaded pieces use literal spaces instead.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The ids and scores of a model's normal pieces, and the surface form of every token id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model on the driver. Executors need neither the model file nor the library.

        Raises `ValueError` unless the model has byte fallback, applies no normalisation other than
        adding a leading space, and has no pieces that span words or contain unknown characters.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, byte_ids, surfaces = {}, {}, []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if model.is_byte(token_id):
                byte = int(piece.strip("<>"), 16)
                byte_ids[byte] = token_id
                surfaces.append(bytes([byte]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                ids[piece] = token_id
                surfaces.append(piece.encode())

        probe = " A  \N{LATIN SMALL LIGATURE FI}\t\N{NO-BREAK SPACE} "
        if model.normalize(probe).replace(SPACE_MARKER, " ") != f" {probe}":
            raise ValueError(f"{model_file} normalises text")
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        if any(
            " " in piece.lstrip(" ") or not ids.keys() >= set(piece) for piece in ids
        ):
            raise ValueError(
                f"{model_file} has pieces across words or with unknown characters"
            )
        return cls(
            ids,
            {piece: model.get_score(token_id) for piece, token_id in ids.items()},
            [byte_ids[byte] for byte in range(256)],
            surfaces,
            model.unk_id(),
            model.bos_id(),
            model.eos_id(),
        )

    @property
    def ranked(self) -> bool:
        """True if the scores are negated merge ranks, as in a BPE model."""
        return all(score.is_integer() for score in self.scores.values())

    def log_probabilities(self) -> dict[str, float]:
        """Return the log probability of each piece.

        Unigram models use their own scores. BPE models use a Zipf distribution ranked by token id.
        """
        if not self.ranked:
            return self.scores
        total = sum(1 / (token_id + 1) for token_id in self.ids.values())
        return {
            piece: -math.log((token_id + 1) * total)
            for piece, token_id in self.ids.items()
        }


class PieceAutomaton:
    """An Aho-Corasick automaton whose state can be saved to resume matching at trie branches.

    `matches[state]` holds (length, value) for each piece ending at that state, longest first.
    """

    def __init__(self, pieces: Mapping[str, object]):
        self._edges: list[dict[str, int]] = [{}]
        outputs = {}
        for piece, value in pieces.items():
            state = 0
            for char in piece:
                state = self._edges[state].setdefault(char, len(self._edges))
                if state == len(self._edges):
                    self._edges.append({})
            outputs[state] = ((len(piece), value),)

        self._fallback = [0] * len(self._edges)
        self.matches: list[tuple] = [()] * len(self._edges)
        queue = deque(self._edges[0].values())
        while queue:
            state = queue.popleft()
            self.matches[state] = (
                outputs.get(state, ()) + self.matches[self._fallback[state]]
            )
            for char, child in self._edges[state].items():
                self._fallback[child] = self.step(self._fallback[state], char)
                queue.append(child)

    def step(self, state: int, char: str) -> int:
        """Return the next state after consuming `char`. The initial state is 0."""
        while (next_state := self._edges[state].get(char)) is None:
            if not state:
                return 0
            state = self._fallback[state]
        return next_state
