"""Find maximal repeats among the fragments of one bucket with an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
Sorted suffixes that share a prefix form a longest common prefix (LCP) interval. These intervals
nest into a tree, which is traversed bottom-up in a single stack-based scan. An interval's prefix
cannot be extended to the right. If its suffixes are not all preceded by the same byte, it cannot be
extended to the left either: it is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple


class Fragment(NamedTuple):
    """A substring that occurs ``copies`` times. Long repeats are aligned on ``anchor``."""

    text: bytes
    anchor: int
    copies: int


class Repeat(NamedTuple):
    """A repeat of ``length`` bytes starting ``lead`` bytes before each member fragment's anchor."""

    lead: int
    length: int
    members: list[int]


def maximal_repeats(fragments: Sequence[Fragment], min_length: int) -> Iterator[Repeat]:
    """Yield all maximal repeats of at least ``min_length`` bytes.

    Repeats are ordered by descending anchor offset (``lead``), with nested intervals first.

    Only suffixes with the same anchor offset can share a prefix that long, so each offset has its
    own section of the suffix array. A section is built only if some texts diverge at that offset
    when read backwards from the anchor, since no other section can contain a left-maximal repeat.
    """
    # Add a fragment with multiple copies twice, so that it matches itself.
    entries = [
        (text, anchor, fragment_idx)
        for fragment_idx, (text, anchor, copies) in enumerate(fragments)
        for _ in range(min(copies, 2))
    ]
    reversed_prefixes = sorted(text[:anchor][::-1] for text, anchor, _ in entries)
    for anchor_offset in sorted(set(common_prefixes(reversed_prefixes)), reverse=True):
        section = sorted(
            # A fragment's first byte has no predecessor, so use a unique sentinel.
            (text[start:], text[start - 1] if start else ~entry_idx, fragment_idx)
            for entry_idx, (text, anchor, fragment_idx) in enumerate(entries)
            if 0 <= (start := anchor - anchor_offset) <= len(text) - min_length
        )
        if len(section) < 2:
            continue
        suffixes, preceding_bytes, members = map(list, zip(*section))
        change_counts = list(
            accumulate(
                (left != right for left, right in pairwise(preceding_bytes)), initial=0
            )
        )
        for length, first, last in intervals(common_prefixes(suffixes), min_length):
            if change_counts[first] != change_counts[last]:
                yield Repeat(anchor_offset, length, members[first : last + 1])


def intervals(
    lcp_array: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, first index, last index) for LCP intervals of ``min_length`` or more."""
    stack = [(min_length - 1, 0)]
    for last, lcp in enumerate([*lcp_array, 0]):
        first = last
        while len(stack) > 1 and stack[-1][0] > lcp:
            length, first = stack.pop()
            yield length, first, last
        if lcp > stack[-1][0]:
            stack.append((lcp, first))


def common_prefixes(texts: Sequence[bytes]) -> list[int]:
    """Return the length of the longest common prefix of each pair of adjacent texts."""
    text_ints = [int.from_bytes(text, "little") for text in texts]
    lcp_array = []
    for (left, right), (left_bits, right_bits) in zip(
        pairwise(texts), pairwise(text_ints)
    ):
        diff_bits = left_bits ^ right_bits | 1 << 8 * min(len(left), len(right))
        lcp_array.append(((diff_bits & -diff_bits).bit_length() - 1) // 8)
    return lcp_array
