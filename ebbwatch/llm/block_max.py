"""A block-max inverted index (Ding and Suel, 2011) for exact nearest-neighbour search by cosine similarity."""

from collections.abc import Sequence

import numpy as np

from ebbwatch.llm.batches import ranges

BLOCK_SIZE = 64
# Round similarities to this many decimals so that floating-point summation order does not affect ties.
DECIMALS = 9


class BlockMaxIndex:
    """An inverted index of unit vectors, given as (terms, positive weights). Similar vectors should be adjacent.

    Each posting list is split into runs, one per block of consecutive vectors, and each run stores its maximum weight.
    """

    def __init__(
        self,
        vectors: Sequence[tuple[np.ndarray, np.ndarray]],
        term_count: int,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        terms = np.concatenate(
            [np.empty(0, np.int32), *(terms for terms, _ in vectors)]
        )
        vector_ids = np.repeat(
            np.arange(len(vectors), dtype=np.int32),
            [len(terms) for terms, _ in vectors],
        )
        order = np.argsort(terms, kind="stable")
        self._owners = vector_ids[order]
        self._weights = np.concatenate(
            [np.empty(0), *(weights for _, weights in vectors)]
        )[order]
        terms, blocks = terms[order], self._owners // block_size
        self._run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_lengths = np.diff(self._run_starts, append=len(terms))
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_runs = np.searchsorted(
            terms[self._run_starts], np.arange(term_count + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the ``k`` nearest vectors that share a term with the query.

        Block maxima give an upper bound on similarity per block. Blocks are scored in descending order of bound, in
        growing batches, and pruned once they cannot reach the k-th best score. Ties are broken by lowest index.
        """
        runs_per_term = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = ranges(self._first_runs[terms], runs_per_term)
        query_weights = np.repeat(weights, runs_per_term)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int32)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[blocks]
            lengths = self._run_lengths[runs[run_mask]]
            postings = ranges(self._run_starts[runs[run_mask]], lengths)
            vector_ids, inverse_indices = np.unique(
                self._owners[postings], return_inverse=True
            )
            scores = np.bincount(
                inverse_indices,
                self._weights[postings] * np.repeat(query_weights[run_mask], lengths),
            )
            top_ids = np.append(top_ids, vector_ids)
            top_scores = np.append(top_scores, scores.round(DECIMALS))
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1] - 10.0**-DECIMALS
                ]
        return top_ids, top_scores
