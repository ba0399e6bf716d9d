"""Token counting for a unigram tokenizer without tokenizing each text.

The best segmentation of a word's first n characters does not depend on what follows. Each block
therefore inserts its distinct pre-tokens into a trie and computes forward scores once per node,
that is, once per shared prefix. A pre-token's terminal node stores its token count, and a
document's count is the sum over its pre-tokens. See Kudo, "Subword regularization", 2018, for the
model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import arrays, corpus, texts

# The SentencePiece marker for the space before a word.
SPACE = "▁"

# Longer prefixes are rarely shared, so beyond this depth each pre-token has its own branch.
SHARED_DEPTH = 512

# Number of nodes scored per batch on an unshared branch.
_BRANCH_STRIDE = 2**14

_CODE_POINTS = 0x110000

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)

_SCORES_SCHEMA = (
    "struct<n_tokens: bigint, best_log_prob: double, log_likelihood: double>"
)


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary pieces and their log-probabilities, stored as a trie of reversed pieces.

    `arcs` holds sorted keys that each encode a state and a code point. Arc i leads to state
    `targets[i]` and completes a piece with score `scores[i]`, or no piece if that score is -inf.
    """

    arcs: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    byte_score: float

    @classmethod
    def from_scores(cls, piece_scores: Mapping[str, float]) -> UnigramModel:
        """Build a model from a mapping of pieces to log-probabilities.

        Out-of-vocabulary characters fall back to UTF-8 bytes, each scored lower than any piece.
        """
        transitions, state_scores = {}, {}
        for piece, score in piece_scores.items():
            state = 0
            for char in reversed(piece):
                state = transitions.setdefault(
                    state * _CODE_POINTS + ord(char), len(transitions) + 1
                )
            state_scores[state] = score
        arcs, targets = np.array(sorted(transitions.items())).T.copy()
        arc_scores = np.array(
            [state_scores.get(state, -np.inf) for state in targets.tolist()]
        )
        return cls(arcs, targets, arc_scores, min(piece_scores.values()) - 10)

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        return cls.from_scores(read_piece_scores(path))


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece from a SentencePiece model.

    BPE models store ranks instead, which are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.all(scores == np.round(scores)):
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * np.sum(1 / ranks))
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


class ForwardScores(NamedTuple):
    """The best segmentation's token count and log-probability, and the marginal log-likelihood."""

    n_tokens: np.ndarray
    best_log_prob: np.ndarray
    log_likelihood: np.ndarray


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add the three `ForwardScores` fields as columns, replacing any with the same names.

    A pre-token runs from one space up to the next, with no length limit. Each text is treated as if
    it began with a space. Ties between segmentations go to the one with the shorter last piece.
    Null and empty texts get 0 in all three columns. Only `text` is read, so null IDs and duplicate
    rows pass through. Empty input produces an empty result.
    """

    def score_block(block: pa.Array) -> pa.Array:
        word_lists = pc.split_pattern(block, " ")
        words, word_ids = texts.distinct(word_lists.flatten())
        scores = score_pretokens(pc.binary_join_element_wise(SPACE, words, ""), model)
        has_text = pc.binary_length(block).to_numpy() > 0
        offsets = word_lists.offsets.to_numpy()
        sums = (
            np.where(has_text, arrays.totals(field[word_ids], offsets), 0)
            for field in scores
        )
        return texts.as_structs(**dict(zip(ForwardScores._fields, sums)))

    def get_scorer() -> Callable[[pa.Array], pa.Array]:
        return score_block

    return corpus.expand_struct(
        documents, corpus.apply_text_udf(get_scorer, _SCORES_SCHEMA, 8 * 2**20)
    )


def aggregate_token_counts(
    documents: DataFrame, model: UnigramModel, *group_columns: str
) -> DataFrame:
    """Aggregate `n_documents` and `n_tokens` by `group_columns`, such as language and source."""
    grouped = count_tokens(documents, model).groupBy(*group_columns)
    return grouped.agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def score_pretokens(pretokens: pa.Array, model: UnigramModel) -> ForwardScores:
    """Build a trie of non-empty pre-tokens and return the scores at their terminal nodes."""
    trie = _Trie(
        texts.to_code_points(texts.as_bytes(pretokens)[0]).astype(np.int64), model
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(pretokens).to_numpy())
    starts, ends, depth = offsets[:-1], offsets[1:], 0
    while len(starts) and depth < SHARED_DEPTH:
        depth += 1
        trie.add_level(starts, depth)
        has_more_chars = starts + depth < ends
        starts = starts[has_more_chars]
        ends = ends[has_more_chars]
    for start, end in zip(starts.tolist(), ends.tolist()):
        for chunk_start in range(start + depth, end, _BRANCH_STRIDE):
            trie.add_branch(start, chunk_start, min(chunk_start + _BRANCH_STRIDE, end))
    terminals = trie.paths[offsets[1:] - 1]
    return ForwardScores(*(field[terminals] for field in trie.nodes))


class _PieceMatches(NamedTuple):
    """Pieces matching the ends of prefixes, with prefix indices `which` and start nodes `origins`."""

    which: np.ndarray
    origins: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray


class _Trie:
    """A trie of scored prefixes, built from the concatenated code points of pre-tokens.

    Node 0 is the root. `paths` maps each character position of each pre-token to its node.
    """

    def __init__(self, characters: np.ndarray, model: UnigramModel):
        self._characters = characters
        self._model = model
        self._size = 1
        self.paths = np.zeros(len(characters), np.int64)
        dtypes = (np.int64, float, float)
        self.nodes = ForwardScores(
            *(np.zeros(len(characters) + 1, dtype) for dtype in dtypes)
        )

    def add_level(self, starts: np.ndarray, depth: int) -> None:
        """Add the distinct prefixes of `depth` characters and score them as a vectorized batch."""
        positions = starts + depth - 1
        parents = self.paths[positions - 1] if depth > 1 else 0
        edges, edge_ids = texts.distinct(
            pa.array(parents * _CODE_POINTS + self._characters[positions])
        )
        level_nodes = self._new_nodes(len(edges))
        self.paths[positions] = level_nodes[edge_ids]
        node_positions = np.empty(len(edges), np.int64)
        node_positions[edge_ids] = positions

        counts, best_log_prob, log_likelihood = self.nodes
        for prefix_ids, origins, scores, n_tokens in self._last_pieces(
            node_positions - depth + 1, node_positions
        ):
            nodes = level_nodes[prefix_ids]
            candidate_scores = best_log_prob[origins] + scores
            is_better = candidate_scores > best_log_prob[nodes]
            best_log_prob[nodes[is_better]] = candidate_scores[is_better]
            counts[nodes[is_better]] = (counts[origins] + n_tokens)[is_better]
            log_likelihood[nodes] = np.logaddexp(
                log_likelihood[nodes], log_likelihood[origins] + scores
            )

    def add_branch(self, pretoken_start: int, start: int, end: int) -> None:
        """Add and sequentially score characters `start:end` of the pre-token at `pretoken_start`."""
        positions = np.arange(start, end)
        branch_nodes = self.paths[positions] = self._new_nodes(len(positions))
        matches_by_length = self._last_pieces(
            np.full(len(positions), pretoken_start), positions
        )
        prefix_ids, *columns = map(np.concatenate, zip(*matches_by_length))
        order = np.argsort(prefix_ids, kind="stable")
        matches = zip(
            *(column[order].tolist() for column in (branch_nodes[prefix_ids], *columns))
        )

        counts, best_log_prob, log_likelihood = self.nodes
        for node, origin, score, n_tokens in matches:
            if (candidate_score := best_log_prob[origin] + score) > best_log_prob[node]:
                best_log_prob[node], counts[node] = (
                    candidate_score,
                    counts[origin] + n_tokens,
                )
            log_likelihood[node] = np.logaddexp(
                log_likelihood[node], log_likelihood[origin] + score
            )

    def _new_nodes(self, count: int) -> np.ndarray:
        node_ids = np.arange(self._size, self._size + count)
        self.nodes.best_log_prob[node_ids] = self.nodes.log_likelihood[node_ids] = (
            -np.inf
        )
        self._size += count
        return node_ids

    def _last_pieces(
        self, starts: np.ndarray, positions: np.ndarray
    ) -> Iterator[_PieceMatches]:
        """Yield the pieces that match the end of each prefix, shortest first.

        Prefix i runs from `starts[i]` to `positions[i]`, inclusive.
        """
        model = self._model

        def build_matches(
            prefix_ids: np.ndarray,
            length: int,
            scores: np.ndarray,
            n_tokens: np.ndarray,
        ):
            prev_positions = positions[prefix_ids] - length
            origins = np.where(
                prev_positions >= starts[prefix_ids], self.paths[prev_positions], 0
            )
            return _PieceMatches(prefix_ids, origins, scores, n_tokens)

        active, states, length = (
            np.arange(len(positions)),
            np.zeros(len(positions), np.int64),
            1,
        )
        while len(active):
            keys = (
                states * _CODE_POINTS + self._characters[positions[active] - length + 1]
            )
            arcs, found = arrays.search_sorted_keys(model.arcs, keys)
            active, arcs = active[found], arcs[found]
            is_piece = model.scores[arcs] > -np.inf
            matched = active[is_piece]
            yield build_matches(
                matched, length, model.scores[arcs[is_piece]], np.ones_like(matched)
            )
            if length == 1:
                unmatched = np.delete(np.arange(len(positions)), matched)
                n_bytes = 1 + np.searchsorted(
                    _UTF8_LENGTH_BOUNDARIES,
                    self._characters[positions[unmatched]],
                    "right",
                )
                yield build_matches(unmatched, 1, n_bytes * model.byte_score, n_bytes)
            can_extend = positions[active] - length >= starts[active]
            active, states, length = (
                active[can_extend],
                model.targets[arcs[can_extend]],
                length + 1,
            )
