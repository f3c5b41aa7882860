"""How much of a text repeats itself, and quality rules on that.

Words become numbers, and a rolling hash turns every run of n words into one value, for
several n in one sweep.  Values that occur twice mark their words, so the measure is the
number of characters inside repeated runs, however the runs overlap.  Repeated lines are
measured the same way.  The first occurrence is what a text says once, so limits apply to the
copies after it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import types as T

from wellplan.llm.frames import text_struct

SYMBOLS = b"#*$%&|<>"
BASE_RUN = 3
RUNS = (5, 6, 7, 8, 9, 10)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest share of a text's word characters that may repeat.

    ``runs`` maps a number of words to the share inside copies of earlier runs of that many; the
    values are those published for large web corpora.
    """

    runs: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    lines: float = 0.20


def _scattered(numbers: np.ndarray) -> np.ndarray:
    """Word numbers spread over 64 bits, so sums of them do not meet by chance."""
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * _FACTOR
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _covered(starts: np.ndarray, run: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run that begins at one of ``starts``."""
    edges = np.zeros(total + 1, np.int32)
    edges[starts] += 1
    edges[starts + run] -= 1
    return np.cumsum(edges[:-1]) > 0


def repeated_words(numbers: np.ndarray, runs: tuple[int, ...]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length in ``runs``, which words lie in a run of that many found twice or more:
    in a copy of an earlier run, and in any of its occurrences, the first included."""
    own, total = _scattered(numbers), len(numbers)
    found = {run: (np.zeros(total, bool),) * 2 for run in runs}
    rolling = own
    for run in range(1, min(max(runs), total - 1) + 1):
        if run > 1:
            rolling = rolling[:-1] * _FACTOR + own[run - 1 :]
        if run not in found:
            continue
        order = np.argsort(rolling, kind="stable")
        same = rolling[order[1:]] == rolling[order[:-1]]
        if not same.any():
            break
        later = order[1:][same]
        found[run] = _covered(later, run, total), _covered(np.union1d(later, order[:-1][same]), run, total)
    return found


def _characters(data: bytes) -> int:
    return len(data) if data.isascii() else len(data.decode("utf-8"))


def measure(text: str, runs: tuple[int, ...] = RUNS) -> tuple:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``dup_line_chars`` and ``dup_run_chars``, one count for each of ``runs``.

    Words are what ASCII white space separates.  A line repeats if it has a word and equals an
    earlier line; ``n_repeat_words`` counts the words in runs of three found twice or more, the
    first included, and ``dup_run_chars`` leaves the first out.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lengths = np.fromiter(map(_characters, numbers), np.int64, len(numbers))[ids]
    seen, lines, line_chars = set(), 0, 0
    for line in data.split(b"\n"):
        if line in seen:
            lines += 1
            line_chars += _characters(b"".join(line.split()))
        elif not line.isspace() and line:
            seen.add(line)
    repeated = repeated_words(ids, (BASE_RUN, *runs))
    return (
        len(words),
        int(lengths.sum()),
        symbols,
        lines,
        int(repeated[BASE_RUN][1].sum()),
        line_chars,
        [int(lengths[repeated[run][0]].sum()) for run in runs],
    )


_MEASURES = T.StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"):
    _MEASURES = _MEASURES.add(_name, "long")
_MEASURES = _MEASURES.add("dup_run_chars", T.ArrayType(T.LongType()))


def repetition(text: Column, runs: tuple[int, ...] = RUNS) -> Column:
    """Struct of the measures of each whole text; see :func:`measure`.  A null text is empty."""
    return text_struct(lambda: lambda value: measure(value, runs), _MEASURES)(text)


def repeats_too_much(measures: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a text exceeds a limit; ``measures`` must be of the runs in ``limits``.

    A text without words exceeds none.
    """
    over = measures["dup_line_chars"] > limits.lines * measures["word_chars"]
    for place, share in enumerate(limits.runs.values()):
        over = over | (measures["dup_run_chars"][place] > share * measures["word_chars"])
    return over
