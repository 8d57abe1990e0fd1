"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is matched.
    The gaps between them are then aligned the same way, since ambiguous words are often unique within a gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        # Only extend from an end of the gap that is adjacent to an existing match.
        while (
            text_span
            and template_span
            and template_span.start > 0
            and text[text_span[0]] == template[template_span[0]]
        ):
            pairs.append((text_span[0], template_span[0]))
            text_span = text_span[1:]
            template_span = template_span[1:]
        while (
            text_span
            and template_span
            and template_span.stop < len(template)
            and text[text_span[-1]] == template[template_span[-1]]
        ):
            pairs.append((text_span[-1], template_span[-1]))
            text_span = text_span[:-1]
            template_span = template_span[:-1]
        if anchors := longest_increasing_subsequence(
            _find_anchors(text, text_span, template, template_span)
        ):
            pairs += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[str], text_span: range, template: Sequence[str], template_span: range
) -> list[Pair]:
    text_counts = Counter(text[text_span.start : text_span.stop])
    template_counts = Counter(template[template_span.start : template_span.stop])
    anchor_positions = {
        template[i]: i
        for i in template_span
        if template_counts[template[i]] == text_counts[template[i]] == 1
    }
    return [
        (i, anchor_positions[text[i]]) for i in text_span if text[i] in anchor_positions
    ]
