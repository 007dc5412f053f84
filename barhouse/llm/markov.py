"""Character-level Markov models of words, stored as dense tables over a small alphabet.

Symbol 0 is the word separator. Contexts never cross a separator, so a word's probability does not
depend on its position. A table cell is indexed by the context followed by the next symbol, encoded
as a single number in base `symbols`.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class MarkovChainSpec:
    """The dimensions of a Markov model: alphabet size (`symbols`) and context length (`order`)."""

    symbols: int
    order: int

    @property
    def size(self) -> int:
        """The number of cells in the transition table."""
        return self.symbols ** (self.order + 1)

    def cells(self, stream: np.ndarray) -> np.ndarray:
        """Return the cell index for each position in a symbol stream. A repeated separator maps to cell 0."""
        indices, context_symbols = stream.copy(), stream
        for lag in range(1, self.order + 1):
            shifted = np.zeros_like(stream)
            shifted[lag:] = stream[:-lag]
            context_symbols = shifted * (context_symbols > 0) if lag > 1 else shifted
            indices += context_symbols * self.symbols**lag
        return indices

    def log_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Compute each cell's log probability with interpolated Witten-Bell smoothing (Witten and Bell 1991).

        Cell 0 has log probability 0, so a run of separators scores the same as a single one.
        """
        counts = np.concatenate(([0.0], counts[1:])).reshape(
            (self.symbols,) * (self.order + 1)
        )
        probabilities = np.full(self.symbols, 1 / self.symbols)
        for num_dropped in range(self.order, -1, -1):
            ngram_counts = counts.sum(axis=tuple(range(num_dropped)))
            num_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probabilities = (ngram_counts + num_distinct * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
            )
        return np.concatenate(([0.0], np.log(probabilities).ravel()[1:])).astype(
            np.float32
        )
