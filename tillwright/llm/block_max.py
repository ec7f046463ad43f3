"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from tillwright.llm.batches import concat_ranges, is_run_start

_INITIAL_ROUND_BLOCKS = 8


class BlockMaxIndex:
    """An index of vectors with positive weights, given as (`row`, `term`, `weight`) entries over `num_terms` terms.

    Rows are stored in blocks. Each term's posting list is split into one segment per block, and each segment
    stores its maximum weight. These maxima give an upper bound on a block's scores without scanning it.
    """

    def __init__(
        self,
        row: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
        num_terms: int,
        block_rows: int = 32,
    ) -> None:
        # Cluster rows by their highest-weighted term to tighten the upper bounds.
        weight_order = np.lexsort((-weight, row))
        top_entries = weight_order[is_run_start(row[weight_order])]
        self.rows = row[top_entries][
            np.lexsort((-weight[top_entries], term[top_entries]))
        ]
        self.block_rows = block_rows
        row_positions = np.zeros(row.max(initial=0) + 1, np.int64)
        row_positions[self.rows] = np.arange(len(self.rows))

        postings = np.lexsort((row_positions[row], term))
        self.place = row_positions[row][postings].astype(np.int32)
        self.weight = weight[postings]
        self.segment_start = np.flatnonzero(
            is_run_start(term[postings], self.place // block_rows)
        )
        self.segment_size = np.diff(self.segment_start, append=len(postings))
        self.segment_block = self.place[self.segment_start] // block_rows
        self.segment_max = np.maximum.reduceat(self.weight, self.segment_start)
        self.term_segments = np.searchsorted(
            term[postings][self.segment_start], np.arange(num_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows with a positive inner product and their scores, breaking ties by lowest row ID.

        Blocks are scanned in descending order of upper bound until no remaining block can change the result.
        """
        segment_counts = self.term_segments[terms + 1] - self.term_segments[terms]
        segments = concat_ranges(self.term_segments[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        blocks = self.segment_block[segments]
        upper_bounds = np.bincount(blocks, query_weights * self.segment_max[segments])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        round_size = _INITIAL_ROUND_BLOCKS
        while len(pending_blocks):
            slots = np.full(len(upper_bounds), -1)
            slots[pending_blocks[:round_size]] = np.arange(
                len(pending_blocks[:round_size])
            )
            in_round = slots[blocks] >= 0
            round_scores = self._scores(
                segments[in_round], query_weights[in_round], slots[blocks[in_round]]
            )
            candidates = np.flatnonzero(
                round_scores >= scores[-1] if len(rows) == k else round_scores
            )
            slot, row_offset = np.divmod(candidates, self.block_rows)
            rows = np.append(
                rows, self.rows[pending_blocks[slot] * self.block_rows + row_offset]
            )
            scores = np.append(scores, round_scores[candidates])

            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[round_size:]
            round_size = 4 * round_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def _scores(
        self, segments: np.ndarray, query_weights: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Compute inner products for the rows of the selected blocks, concatenated by block in `slots` order."""
        sizes = self.segment_size[segments]
        postings = concat_ranges(self.segment_start[segments], sizes)
        score_indices = (
            np.repeat(slots * self.block_rows, sizes)
            + self.place[postings] % self.block_rows
        )
        return np.bincount(
            score_indices, np.repeat(query_weights, sizes) * self.weight[postings]
        )
