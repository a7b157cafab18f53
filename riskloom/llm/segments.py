"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], default_score: float
) -> list[tuple[int, int, float]]:
    """Return the half-open range and score of each maximal-scoring segment.

    A segment is maximal if trimming it cannot improve its score and no larger segment with that property contains it.
    `positive_scores` lists `(position, score)` pairs in position order; all other positions have `default_score`,
    which is negative. Each candidate links to the nearest preceding one that starts at a lower cumulative score,
    so no candidate is scanned twice.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in positive_scores:
        start = position
        total_before = total + (position - end) * default_score
        total, end = total_before + score, position + 1
        previous_index = len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.total_before < total_before:
                if previous.total_after >= total:
                    break
                start = previous.start
                total_before = previous.total_before
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(_Candidate(start, end, total_before, total, previous_index))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
