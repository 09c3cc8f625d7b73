"""Batch BPE encoding using a depth-first traversal of a trie of words.

Dropping the last token of an encoding gives the encoding of the remaining prefix (Berglund and van
der Merwe, 2023), so each trie node only needs the last token of its prefix's encoding. That token
is derived from the node's ancestors, and a prefix shared by many words is encoded only once.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellatlas.llm.batches import build_list_array
from wellatlas.llm.vocabulary import (
    ADDED_TOKEN_MARKER,
    CODEPOINT_TO_BYTE,
    Vocabulary,
    load_vocabulary,
)

# Maximum number of merge results for adjacent token pairs that stay cached between batches.
MAX_CACHE_ENTRIES = 500_000
NO_TOKEN = -1


class WordTrie:
    """A path-compressed trie of distinct words, stored in depth-first order.

    Words are sorted in ascending order, so each adds one branch to the previous word's path.
    """

    def __init__(self, words: pa.BinaryArray) -> None:
        self.order = pc.sort_indices(words).to_numpy()
        self._words = words.take(self.order)

    def branches(self) -> Iterator[tuple[int, bytes]]:
        """Yield ``(depth, word)``, where depth is the common prefix length with the last word."""
        prev_word = b""
        for word in self._words.to_numpy(zero_copy_only=False):
            depth = 0
            for prev_byte, byte in zip(prev_word, word):
                if prev_byte != byte:
                    break
                depth += 1
            yield depth, word
            prev_word = word


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "TrieEncoder":
    """Build the encoder for a tokenizer's JSON definition, cached per worker."""
    return TrieEncoder(load_vocabulary(definition))


class TrieEncoder:
    """Encodes pre-tokens with the same result as applying the BPE merges in rank order."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        byte_to_char = {
            byte: chr(codepoint) for codepoint, byte in CODEPOINT_TO_BYTE.items()
        }
        alphabet = [byte_to_char.get(byte, chr(byte)) for byte in range(256)]
        if any(
            char not in ids or char + vocabulary.word_end not in ids
            for char in alphabet
        ):
            raise ValueError("The vocabulary must have a token for every byte.")
        self._inner = [ids[char] for char in alphabet]
        self._final = [ids[char + vocabulary.word_end] for char in alphabet]
        self._marks_ends = bool(vocabulary.word_end)
        self._added = {
            ADDED_TOKEN_MARKER + token.encode(): id_
            for token, id_ in vocabulary.added.items()
        }

        self._size = max(ids.values()) + 1
        self._lengths = [0] * self._size
        for token in (*self._inner, *self._final):
            self._lengths[token] = 1
        self._merged: dict[int, int] = {}
        self._rank, self._right_part = [0] * self._size, [NO_TOKEN] * self._size
        for rank, (first, second) in enumerate(vocabulary.merges):
            left, right, token = ids[first], ids[second], ids[first + second]
            if self._lengths[token] or not (
                self._lengths[left] and self._lengths[right]
            ):
                raise ValueError("Each merge must make a new token from earlier ones.")
            self._lengths[token] = self._lengths[left] + self._lengths[right]
            self._merged[left * self._size + right] = token
            self._rank[token], self._right_part[token] = rank, right
        self._remembered: dict[int, int] = {}

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. The words must be distinct."""
        if len(self._remembered) > MAX_CACHE_ENTRIES:
            self._remembered.clear()
        trie, lengths = WordTrie(words), self._lengths
        last_tokens: list[int] = []
        reversed_ids, offsets = [], [0]
        for depth, word in trie.branches():
            del last_tokens[depth:]
            if word in self._added:
                reversed_ids.append(self._added[word])
            else:
                self._descend(last_tokens, word)
                pos = len(word) - 1
                while pos >= 0:
                    reversed_ids.append(last_tokens[pos])
                    pos -= lengths[last_tokens[pos]]
                # The last byte carries the end-of-word suffix, so longer words cannot reuse it.
                if self._marks_ends:
                    last_tokens.pop()
            offsets.append(len(reversed_ids))
        encodings_desc = build_list_array(
            len(reversed_ids) - np.array(offsets[::-1]), np.int32(reversed_ids[::-1])
        )
        return encodings_desc.take(len(words) - 1 - np.argsort(trie.order))

    def _descend(self, last_tokens: list[int], word: bytes) -> None:
        """Extend ``last_tokens`` in place with the last token of each remaining word prefix."""
        merge_cache = self._remembered
        lengths = self._lengths
        vocab_size = self._size
        last_pos = len(word) - 1
        for pos in range(len(last_tokens), last_pos + 1):
            token = (self._inner if pos < last_pos else self._final)[word[pos]]
            prev_pos = pos - 1
            while prev_pos >= 0:
                pair_key = last_tokens[prev_pos] * vocab_size + token
                merged = merge_cache.get(pair_key)
                if merged is None:
                    merged = merge_cache[pair_key] = self._grow(
                        last_tokens[prev_pos], token
                    )
                if merged == NO_TOKEN:
                    break
                token, prev_pos = merged, pos - lengths[merged]
            last_tokens.append(token)

    def _grow(self, left_token: int, token: int) -> int:
        """Return the token that the rightmost ``token`` first merges into, or ``NO_TOKEN``.

        ``left_token`` is the last token of the preceding text. Each token on the right spine of
        its merge tree is a merge candidate, but only if that merge ranks before the one that would
        have consumed the candidate.
        """
        first_merge, parent_rank = NO_TOKEN, self._size
        while left_token != NO_TOKEN:
            merged = self._merged.get(left_token * self._size + token)
            if merged is not None and self._rank[merged] < parent_rank:
                first_merge = merged
            left_token, parent_rank = (
                self._right_part[left_token],
                self._rank[left_token],
            )
        return first_merge
