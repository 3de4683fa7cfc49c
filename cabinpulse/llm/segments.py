"""Offsets at which two sequences within a small edit distance must share a substring.

For k edits, partition the shorter sequence into k + 1 segments, half indexed from the start and half from the end.
Counting from one of the two ends, some unedited segment i is then preceded by at most i edits, so it also occurs in
the other sequence, shifted by at most i.
"""

from math import isqrt


def segment_offsets(max_shift: int) -> list[int]:
    """Return a small set of offsets in [0, ``max_shift``] whose pairwise differences cover every shift in that range.

    If both sequences take a substring ``max_shift`` shorter than the segment at each offset, at least one pair matches.
    """
    step = isqrt(max_shift + 1)
    return sorted({*range(step), *range(max_shift, -1, -step)})
