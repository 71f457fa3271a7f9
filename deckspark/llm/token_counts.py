"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). Each node of the
vocabulary trie has a failure link to the node where matching resumes after the longest matching
pieces are popped from the front. Only the number of popped pieces is stored with the link.
"""

import string
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from deckspark.llm.corpus import with_computed_columns
from deckspark.llm.pieces import PieceModel
from deckspark.llm.words import split_units, segment_sums

CONTINUATION_PREFIX = "##"
SLICE_BYTES = 2**23
MAX_CACHED_UNITS = 2**18
MAX_CACHED_UNIT_LENGTH = 64

_PUNCTUATION = r"\p{P}" + regex.escape(string.punctuation, special_only=False)
_WORD_PATTERN = rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]"
_WORD_START, _WORD_INSIDE, _NO_NODE = 0, 1, -1


class LongestMatchAutomaton:
    """A WordPiece vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children, terminal_nodes = [{}, {}], set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _WORD_INSIDE if is_continuation else _WORD_START
            for character in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ):
                if character not in self.children[node]:
                    self.children[node][character] = len(self.children)
                    self.children.append({})
                node = self.children[node][character]
            terminal_nodes.add(node)

        self.failure, self.pops = [_NO_NODE] * len(self.children), [0] * len(
            self.children
        )
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _WORD_INSIDE, 1
                    continue
                fallback = self.failure[parent]
                n_pops = self.pops[parent]
                while fallback != _NO_NODE and character not in self.children[fallback]:
                    fallback, n_pops = (
                        self.failure[fallback],
                        n_pops + self.pops[fallback],
                    )
                if fallback != _NO_NODE:
                    self.failure[node], self.pops[node] = (
                        self.children[fallback][character],
                        n_pops,
                    )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if the vocabulary cannot tokenize it."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, count = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, count = failure[node], count + pops[node]
                if node == _NO_NODE:
                    return 0
            node = children[node][character]
        while node > _WORD_INSIDE:
            node, count = failure[node], count + pops[node]
        return count if node == _WORD_INSIDE else 0


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file with one per line, or from a SentencePiece ``.model``.

    In a model, pieces with a leading space are word-initial and the rest are continuations.
    Single-character pieces can be both, because punctuation marks are separate words here.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as lines:
            return [line.rstrip("\n") for line in lines]
    pieces = [
        piece
        for piece in PieceModel.load(path).pieces
        if regex.fullmatch(r" ?\S+", piece)
    ]
    initial_pieces = {
        piece.lstrip(" ") for piece in pieces if piece[0] == " " or len(piece) == 1
    }
    return sorted(
        initial_pieces
        | {CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != " "}
    )


def count_tokens(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace the ``text`` column with ``n_words``, ``n_tokens`` and ``n_unknown`` counts.

    Words are split on whitespace, and each punctuation mark is a separate word. A word that cannot
    be tokenized counts as one unknown token. There is no limit on word or text length. Null and
    empty texts produce zeros. All rows are preserved, and existing columns with the output names
    are overwritten. An empty input returns no rows.
    """
    is_word_byte = np.ones(256, bool)
    is_word_byte[list((string.whitespace + string.punctuation).encode())] = False
    joinable_pairs = is_word_byte[:, None] & is_word_byte
    joinable_pairs[ord(" ")] = True

    def build_counter():
        automaton = LongestMatchAutomaton(vocabulary)
        split_words = regex.compile(_WORD_PATTERN).findall

        def count_unit(unit: str) -> tuple[int, int, int]:
            word = unit.lstrip(" ")
            counts = list(
                map(automaton.count, [word] if word.isalnum() else split_words(word))
            )
            return len(counts), sum(counts) + counts.count(0), counts.count(0)

        count_unit_cached = lru_cache(MAX_CACHED_UNITS)(count_unit)

        def count_batch(texts: pa.Array) -> list[pa.Array]:
            units, offsets = split_units(texts, joinable_pairs)
            distinct_units = units.dictionary.to_numpy(zero_copy_only=False)
            unit_counts = (
                (
                    count_unit(u)
                    if len(u) > MAX_CACHED_UNIT_LENGTH
                    else count_unit_cached(u)
                )
                for u in distinct_units
            )
            count_table = np.fromiter(
                unit_counts, np.dtype((np.int64, 3)), len(distinct_units)
            ).T
            indices = units.indices.to_numpy()
            return [
                pa.array(segment_sums(counts.take(indices), offsets))
                for counts in count_table
            ]

        return count_batch

    counts_schema = "n_words long, n_tokens long, n_unknown long"
    return with_computed_columns(
        documents, "text", build_counter, counts_schema, SLICE_BYTES
    )
