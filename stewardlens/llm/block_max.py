"""Exact nearest-neighbour search by dot product, using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All posting lists are split
into blocks at the same example IDs, and each block stores its maximum weight. These maxima give an upper bound on the
score of every example in a block, so a search scans blocks in descending order of that bound and stops once no
remaining block can change the top k.
"""

import numpy as np

from stewardlens.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_EXAMPLES = 64
# Round scores to this many decimals so that floating-point error does not break ties.
DECIMALS = 9


class BlockMaxIndex:
    """Inverted index of `n_examples` examples over `n_terms` terms.

    Postings are given as parallel arrays, and all weights must be positive.
    """

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_examples: int,
        n_terms: int,
    ):
        self._blocks = n_examples // BLOCK_EXAMPLES + 1
        term_block_ids = (
            terms.astype(np.int64) * self._blocks + example_ids // BLOCK_EXAMPLES
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._slots = (example_ids[order] % BLOCK_EXAMPLES).astype(np.uint8)
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._blocks)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the examples in `blocks` that share a term with the query."""
        term_block_ids = (terms * self._blocks + blocks[:, None]).ravel()
        lengths = self._offsets[term_block_ids + 1] - self._offsets[term_block_ids]
        postings = concat_ranges(self._offsets[term_block_ids], lengths)
        term_block_idx = np.repeat(np.arange(len(term_block_ids)), lengths)
        block_idx, term_idx = np.divmod(term_block_idx, len(terms))
        scores = np.bincount(
            block_idx * BLOCK_EXAMPLES + self._slots[postings],
            self._weights[postings] * weights[term_idx],
        )
        hits = np.flatnonzero(scores)
        return blocks[
            hits // BLOCK_EXAMPLES
        ] * BLOCK_EXAMPLES + hits % BLOCK_EXAMPLES, scores[hits].round(DECIMALS)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of up to `k` top examples with positive scores, breaking ties by lowest ID."""
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        example_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k
        while len(pending_blocks):
            candidate_ids, candidate_scores = self._scores(
                terms, weights, pending_blocks[:batch_size]
            )
            example_ids = np.append(example_ids, candidate_ids)
            scores = np.append(scores, candidate_scores)
            top_k = np.lexsort((example_ids, -scores))[:k]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(scores) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-DECIMALS
                ]
        return example_ids, scores
