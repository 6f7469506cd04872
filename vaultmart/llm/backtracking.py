"""Exact linear-time byte-pair encoding that uses backtracking instead of applying merges.

A token sequence is the BPE of its text if and only if every adjacent pair is *compatible*, meaning
that re-encoding the pair yields the same two tokens. The encoder picks the longest matching token
that is compatible with the previous one, falls back to shorter tokens, and backtracks from each
dead end at most once.
"""

from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

from vaultmart.llm.tokenizing import BoundedCache

PAIR_CACHE_SIZE = 85_000

_NO_TOKEN = -1
# End-of-word marker. A space is safe because the byte-level alphabet does not contain one.
_WORD_END = " "


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces using a vocabulary and its merges in rank order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        suffix: str,
    ):
        vocab_size = max(vocabulary.values()) + 1
        self._ending = _WORD_END if suffix else ""
        self._made_at = [-1] * vocab_size
        self._parts: list[tuple[int, int] | None] = [None] * vocab_size
        self._merge_ranks: dict[tuple[int, int], int] = {}
        id_to_token = self._learn_merges(vocabulary, merges, suffix)

        self._compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._length = [0] * vocab_size
        self._shorter = [_NO_TOKEN] * vocab_size
        self._matcher = ahocorasick.Automaton()
        token_to_id = {token: token_id for token_id, token in id_to_token.items()}
        for token, token_id in token_to_id.items():
            self._matcher.add_word(token, token_id)
            self._length[token_id] = len(token)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (token_to_id[p] for p in prefixes if p in token_to_id), _NO_TOKEN
            )
        self._matcher.make_automaton()

    def encode(self, piece: str) -> list[int]:
        """Return the same token ids as applying the BPE merges in rank order."""
        text = piece + self._ending
        lengths = self._length
        next_prefix = self._shorter
        compatible = self._compatible
        # Matches are ordered by end offset, so the last match for a start offset is the longest.
        longest_match = [_NO_TOKEN] * (len(text) + 1)
        for end, token_id in self._matcher.iter(text):
            longest_match[end + 1 - lengths[token_id]] = token_id

        ids: list[int] = []
        dead_ends: set[int] = set()
        pos, token_id = 0, longest_match[0]
        while pos < len(text):
            if token_id == _NO_TOKEN:
                if not ids:
                    raise ValueError(f"the vocabulary cannot spell {piece!r}")
                dead_ends.add(pos)
                pos -= lengths[ids[-1]]
                token_id = next_prefix[ids.pop()]
            elif pos + lengths[token_id] in dead_ends or (
                ids and not compatible[ids[-1], token_id]
            ):
                token_id = next_prefix[token_id]
            else:
                ids.append(token_id)
                pos += lengths[token_id]
                token_id = longest_match[pos]
        return ids

    def _learn_merges(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        suffix: str,
    ) -> dict[int, str]:
        """Index the reachable merges and return the tokens that BPE can produce, keyed by id."""
        id_to_token = {
            token_id: token if len(token) == 1 else token[0] + _WORD_END
            for token, token_id in vocabulary.items()
            if len(token.removesuffix(suffix)) == 1
        }
        seen_ids = set(id_to_token)
        for rank, (first, second) in enumerate(merges):
            left, right, token_id = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if not {left, right} <= seen_ids:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            seen_ids.add(token_id)
            if (
                left in id_to_token
                and right in id_to_token
                and self._stay_apart((left, right))
            ):
                id_to_token[token_id] = id_to_token[left] + id_to_token[right]
                self._made_at[token_id] = self._merge_ranks[left, right] = rank
                self._parts[token_id] = left, right
        return id_to_token

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two tokens are compatible, i.e. BPE never merges across their boundary.

        Merges are undone in reverse order. At each step, the pair at the boundary must not have a
        merge that precedes the one just undone. Ties in rank go to the leftmost merge.
        """
        left, right = pair
        rank_limit = float("inf")
        while self._merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._parts[right]:
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False
