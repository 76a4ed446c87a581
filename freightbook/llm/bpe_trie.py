"""Batch byte-pair encoding of words using a depth-first traversal of their trie.

Dropping the last token of an encoding yields the encoding of the remaining prefix, so a trie node
only needs to store the last token of its prefix. Of the tokens that end at a node, exactly one can
follow the last token of the node where it begins (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each node is computed once, regardless of how many words share it.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import inf
from typing import NamedTuple

NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 1 << 16


class TrieBranch(NamedTuple):
    """The nodes that a word adds to a trie: one for each prefix longer than ``fork`` bytes."""

    fork: int
    word: bytes


def build_trie(words: Iterable[bytes]) -> list[TrieBranch]:
    """Build a trie of the distinct words, represented as its branches in depth-first order.

    Words are inserted in byte order, so each branches off the previous word's path. A branch
    uses no more memory than its word, even if the word is megabytes long.
    """
    trie, previous_word = [], b""
    for word in sorted(set(words)):
        common_prefix_length = 0
        for previous_byte, current_byte in zip(previous_word, word):
            if previous_byte != current_byte:
                break
            common_prefix_length += 1
        trie.append(TrieBranch(common_prefix_length, word))
        previous_word = word
    return trie


class MergeTable:
    """BPE merge rules. Tokens are numbered by rank: the 256 bytes, then one for each merge."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.tokens = [bytes([byte]) for byte in range(NUM_BYTE_TOKENS)]
        self._parts: list[tuple[int, int]] = [
            (byte, byte) for byte in range(NUM_BYTE_TOKENS)
        ]
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        reachable = dict(ranks)
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones."
                )
            pair, token = (ranks[left], ranks[right]), left + right
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable[token] = len(self.tokens)
            ranks[token] = self._merged[pair] = len(self.tokens)
            self._parts.append(pair)
            self.tokens.append(token)
        self._lengths = [len(token) for token in self.tokens]
        self._endings = _build_suffix_token_index(reachable)
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, trie: Iterable[TrieBranch]) -> Iterator[list[int]]:
        """Yield the token ranks for each branch's word."""
        lengths = self._lengths
        get_suffix_tokens = self._endings.get
        can_follow = self._can_follow
        # For each node on the current path: its last token and the earliest possible token start.
        last_tokens, start_offsets = [-1], [0]
        for common_prefix_length, word in trie:
            del (
                last_tokens[common_prefix_length + 1 :],
                start_offsets[common_prefix_length + 1 :],
            )
            start = start_offsets[common_prefix_length]
            for depth in range(common_prefix_length + 1, len(word) + 1):
                while (candidates := get_suffix_tokens(word[start:depth])) is None:
                    start += 1
                for token in candidates:
                    ancestor = depth - lengths[token]
                    if (
                        not ancestor
                        or token < NUM_BYTE_TOKENS
                        or can_follow(last_tokens[ancestor], token)
                    ):
                        break
                last_tokens.append(token)
                start_offsets.append(start)

            tokens, depth = [], len(word)
            while depth:
                tokens.append(token := last_tokens[depth])
                depth -= lengths[token]
            yield tokens[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Their merges are undone in reverse order. At no step may the two tokens adjacent to the
        boundary have a merge that would have been applied earlier; ties go to the leftmost merge.
        """
        next_merge_rank = inf
        while self._merged.get((left, right), inf) >= next_merge_rank:
            if left < NUM_BYTE_TOKENS and right < NUM_BYTE_TOKENS:
                return True
            if left > right:
                next_merge_rank, left = left, self._parts[left][1]
            else:
                next_merge_rank = right + 1
                right = self._parts[right][0]
        return False


def _build_suffix_token_index(
    token_ranks: dict[bytes, int],
) -> dict[bytes, tuple[int, ...]]:
    """Map every token prefix to the ranks of the tokens that are suffixes of it, longest first."""
    prefixes = {
        token[:length] for token in token_ranks for length in range(1, len(token) + 1)
    }
    suffix_tokens: dict[bytes, tuple[int, ...]] = {b"": ()}
    for prefix in sorted(prefixes, key=len):
        suffix = prefix[1:]
        while suffix not in suffix_tokens:
            suffix = suffix[1:]
        suffix_tokens[prefix] = (
            (token_ranks[prefix],) if prefix in token_ranks else ()
        ) + suffix_tokens[suffix]
    return suffix_tokens
