"""Count tokens under a unigram model, reusing prefix scores across words.

Each task deduplicates the pre-tokens in a slice of its texts and inserts them into a trie. The
forward scores of a prefix depend only on shorter prefixes, its ancestors, so they are computed once
per node. A pre-token's count is stored at its terminal node, and a text's count is the sum over its
pre-tokens. There is no shuffle: at corpus scale, scoring a common word once per slice is cheaper
than sending every occurrence through a join.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldlake.llm.batches import (
    Batches,
    bytes_and_offsets,
    split_and_dictionary_encode,
    broadcast_with_code,
    slices,
    segment_sums,
)
from fieldlake.llm.frames import utf8_bytes

SPACE_MARK = "▁"
# Byte fallback: an out-of-vocabulary byte is a token scored this far below the rarest piece.
BYTE_PENALTY = 10.0
_SLICE_BYTES = 8 << 20
# Up to _LONE_PATHS paths deeper than _SHARED_LEVELS are scored individually. Counts are unaffected.
_LONE_PATHS, _SHARED_LEVELS = 64, 128


class UnigramModel:
    """Vocabulary pieces and their log probabilities, stored as a trie of reversed piece bytes."""

    def __init__(self, log_probs: Mapping[str, float]):
        fallback_score = min(log_probs.values()) - BYTE_PENALTY
        self.pieces = {bytes([byte]): fallback_score for byte in range(256)}
        self.pieces |= {
            piece.replace(SPACE_MARK, " ").encode(): score
            for piece, score in log_probs.items()
        }
        transitions, scores = {}, {}
        for piece, log_prob in self.pieces.items():
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            scores[state] = log_prob
        self.longest_piece = max(map(len, self.pieces))
        self._state_after = transitions
        self._score_of = scores
        self._edges = pd.Index(list(transitions))
        self.scores = np.full(len(transitions) + 1, -np.inf)
        self.scores[list(scores)] = list(scores.values())

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramModel":
        """Load a model from a SentencePiece file.

        A BPE file stores ranks instead of scores. Its pieces are assigned Zipf probabilities, so
        token counts only approximate those produced by the BPE merges.
        """
        sp = SentencePieceProcessor(model_file=str(path))
        special_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        ids = [
            i
            for i in range(sp.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(sp.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(sp.id_to_piece(ids), scores.tolist())))

    def step_back(self, states: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by the preceding byte, returning 0 where no piece has that suffix."""
        return self._edges.get_indexer(states << 8 | prev_bytes) + 1

    def pieces_ending_at(
        self, text: bytes, end_pos: int
    ) -> Iterator[tuple[int, float]]:
        """Yield the length and log probability of each piece whose last byte is at ``end_pos``."""
        state = 0
        for pos in range(end_pos, -1, -1):
            if not (state := self._state_after.get(state << 8 | text[pos])):
                return
            if state in self._score_of:
                yield end_pos - pos + 1, self._score_of[state]


def _score_trie_levels(
    pretokens: pa.Array, model: UnigramModel
) -> tuple[np.ndarray, ...]:
    """Build and score the trie level by level. Sorting makes words that share a node adjacent."""
    order = pc.sort_indices(pretokens).to_numpy()
    data, offsets = bytes_and_offsets(pretokens.take(order))
    lengths = np.diff(offsets)
    n_tokens = np.zeros(len(data) + 1, np.int32)
    best, forward = np.full((2, len(data) + 1), -np.inf)
    best[0] = forward[0] = 0.0
    parent_nodes = np.zeros(len(data), np.int32)
    current_nodes = np.zeros(len(order), np.int64)
    active = np.arange(len(order))
    n_nodes = 1

    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        pos = offsets[active] + depth
        parent_nodes[pos] = current_nodes[active]
        is_new_node = np.diff(current_nodes[active] << 8 | data[pos], prepend=-1) != 0
        current_nodes[active] = n_nodes - 1 + is_new_node.cumsum()
        pos = pos[is_new_node]
        nodes = n_nodes + np.arange(len(pos))
        states = np.zeros(len(pos), np.int64)
        n_nodes += len(pos)

        # Score each piece that ends at a new node from the ancestor node where it starts.
        for _ in range(depth + 1):
            states = model.step_back(states, data[pos])
            matched = np.flatnonzero(states)
            if not len(matched):
                break
            nodes = nodes[matched]
            states = states[matched]
            pos = pos[matched]
            full_matches = np.flatnonzero(np.isfinite(model.scores[states]))
            node = nodes[full_matches]
            ancestor = parent_nodes[pos[full_matches]]
            score = model.scores[states[full_matches]]
            forward[node] = np.logaddexp(forward[node], forward[ancestor] + score)
            candidate = best[ancestor] + score
            count = n_tokens[ancestor] + 1
            current = best[node]
            is_better = (candidate > current) | (
                (candidate == current) & (count < n_tokens[node])
            )
            best[node[is_better]], n_tokens[node[is_better]] = (
                candidate[is_better],
                count[is_better],
            )
            pos = pos - 1

    terminals = np.empty_like(current_nodes)
    terminals[order] = current_nodes
    return n_tokens[terminals], best[terminals], forward[terminals]


def _score_trie_path(pretoken: bytes, model: UnigramModel) -> tuple[int, float, float]:
    """Score one trie path with the same recurrence, keeping only the nodes a piece can span."""
    nodes = deque([(0, 0.0, 0.0)], maxlen=model.longest_piece)
    for end_pos in range(len(pretoken)):
        best, log_probs = (-math.inf, 0), []
        for length, score in model.pieces_ending_at(pretoken, end_pos):
            n_tokens, prev_best, forward = nodes[-length]
            best = max(best, (prev_best + score, -n_tokens - 1))
            log_probs.append(forward + score)
        max_score = max(log_probs)
        nodes.append(
            (
                -best[1],
                best[0],
                max_score + math.log(sum(math.exp(x - max_score) for x in log_probs)),
            )
        )
    return nodes[-1]


def score_pretokens(pretokens: pa.Array, model: UnigramModel) -> tuple[np.ndarray, ...]:
    """Return each pre-token's Viterbi token count, Viterbi score and marginal log probability.

    Vectorizing a trie level is only worthwhile if many paths reach it, so the few longest
    pre-tokens are scored individually.
    """
    lengths = pc.binary_length(pretokens).to_numpy()
    is_outlier = lengths > np.sort(lengths)[:-_LONE_PATHS].max(initial=_SHARED_LEVELS)
    scores = _score_trie_levels(pc.if_else(is_outlier, b"", pretokens), model)
    for i in np.flatnonzero(is_outlier):
        for column, score in zip(scores, _score_trie_path(pretokens[i].as_py(), model)):
            column[i] = score
    return scores


def _count_batch_tokens(model: Broadcast, batches: Batches) -> Batches:
    for batch in slices(batches, "text", _SLICE_BYTES):
        data, offsets = bytes_and_offsets(batch["text"])
        vocab, indices, doc_offsets = split_and_dictionary_encode(
            data, offsets, data == ord(" ")
        )
        sums = [
            segment_sums(x[indices], doc_offsets)
            for x in score_pretokens(vocab, model.value)
        ]
        yield pa.record_batch(
            [batch["doc_id"], np.diff(doc_offsets), *sums],
            ["doc_id", "n_pretokens", "n_tokens", "best_log_prob", "log_prob"],
        )


def count_tokens(docs_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``(doc_id, n_pretokens, n_tokens, best_log_prob, log_prob)`` per ``(doc_id, text)``.

    As in SentencePiece, a space is prepended to each text and a pre-token starts at every space.
    Texts and pre-tokens are never truncated. ``n_tokens`` and ``best_log_prob`` describe the most
    likely segmentation, with ties broken by fewer tokens; ``log_prob`` marginalizes over all
    segmentations.

    Null or empty text has zero counts. Rows are counted independently, regardless of id. Other
    columns are ignored, and empty input gives empty output. The model is broadcast, and its size is
    proportional to the vocabulary.
    """
    normalized_text = F.concat(
        F.lit(" "),
        F.replace(F.nullif("text", F.lit("")), F.lit(SPACE_MARK), F.lit(" ")),
    )
    texts_df = docs_df.select("doc_id", utf8_bytes(normalized_text).alias("text"))
    return texts_df.mapInArrow(
        partial(_count_batch_tokens, broadcast_with_code(docs_df.sparkSession, model)),
        f"doc_id {texts_df.dtypes[0][1]}, n_pretokens long, n_tokens long, best_log_prob double, "
        "log_prob double",
    )
