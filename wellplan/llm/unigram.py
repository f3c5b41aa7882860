"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character; dynamic
programming carries only the best score and its number of pieces.  Ties follow the public
tokenizers: the piece that starts earliest, so the longest one, wins, and an unknown
character only enters where no piece covers it alone.  Pieces never continue past a space,
so a text is counted word by word and repeated words are counted once per task.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
import sentencepiece

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }


class UnigramCounter:
    """Best score and piece count of texts; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL).findall
        self.cache: dict[str, tuple[float, int]] = {}

    def count_word(self, word: str) -> tuple[float, int]:
        """Score and number of pieces of the best way to cut ``word``."""
        size = len(word)
        score, count = [0.0] * (size + 1), [0] * (size + 1)
        ends = self.automaton.iter(word)
        match = next(ends, None)
        for end in range(1, size + 1):
            best, pieces, alone = None, 0, False
            while match and match[0] == end - 1:
                length, gain = match[1]
                total = score[end - length] + gain
                if best is None or total > best:
                    best, pieces = total, count[end - length] + 1
                alone = alone or length == 1
                match = next(ends, None)
            if not alone:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    size_in_bytes = len(word[end - 1].encode("utf-8", "replace"))
                    best, pieces = total, count[end - 1] + size_in_bytes
            score[end], count[end] = best, pieces
        return score[size], count[size]

    def count(self, text: str) -> tuple[float, int]:
        """Score and number of pieces of a text; an empty one has none."""
        if not text:
            return 0.0, 0
        words = self.words(SPACE + text.replace(" ", SPACE))
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = self.count_word(word)
        counted = list(map(dict.__getitem__, repeat(cache), words))
        return sum(s for s, _ in counted), sum(n for _, n in counted)
