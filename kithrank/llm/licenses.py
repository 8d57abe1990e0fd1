"""Detection of license texts and notices in documents by template alignment.

A match can omit only a limited number of a template's words, so it must contain at least one of the template's longest
words, called cues. A single regex prefilters each batch of texts for cues, and only the window around a cue is aligned.
The scan is a single pass with no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, get, lit

from kithrank.functions.rows import alias_columns
from kithrank.llm.corpus import select_keyed_docs
from kithrank.llm.license_templates import TEMPLATES, Template
from kithrank.llm.patience import align
from kithrank.llm.word_batches import compute_text_metrics

_WORD = re.compile(r"[^\W_]+")
_MATCH_FIELDS = {
    "license": "string",
    "coverage": "double",
    "words": "long",
    "start": "long",
    "end": "long",
}


class Match(NamedTuple):
    license: str
    coverage: float
    words: int
    start: int
    end: int


class CompiledTemplate(NamedTuple):
    """A template's ``words``, the minimum number ``needed`` for a match, and the positions of its ``cues``."""

    license: str
    words: list[str]
    required: frozenset[str]
    needed: int
    cues: list[int]

    def match_at(self, words: list[str], offset: int) -> Match | None:
        """Return the match expected to start at ``offset``, if any. Positions are word indices.

        A window of the template's length is tried first, then wider ones. Wider windows tolerate inserted words but
        may include a neighboring notice whose words disrupt the alignment anchors.
        """
        best: list = []
        for padding in (0, len(self.words) // 4 + 1, len(self.words)):
            start = max(offset - padding, 0)
            window = words[start : offset + len(self.words) + padding]
            if (
                not self.required.issubset(window)
                or (Counter(window) & Counter(self.words)).total() < self.needed
            ):
                continue
            positions = [start + pos for pos, _ in align(window, self.words)]
            if len(positions) > len(best) and self.required <= {
                words[pos] for pos in positions
            }:
                best = positions
            if len(best) == len(self.words):
                break
        if len(best) < self.needed:
            return None
        return Match(
            self.license, len(best) / len(self.words), len(best), best[0], best[-1] + 1
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's license ``matches``, and the ``license`` and ``coverage`` of the one with the most words.

    Coverage is the fraction of a template's words found in order, ignoring case and punctuation. Each match has a
    ``license``, ``coverage``, number of aligned ``words``, and ``start`` and exclusive ``end`` in code points.
    Overlapping matches are resolved by most words, then highest coverage, then shortest span, then license name.

    Texts without a match, including null and empty ones, get a null license and coverage 0. Texts are never
    truncated. Returns one row per input row, including duplicates, and no rows for empty input.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the coverage must lie in (0, 1]")
    compiled = [_compile_template(template, min_coverage) for template in templates]
    cues = defaultdict(list)
    for index, compiled_template in enumerate(compiled):
        for pos in compiled_template.cues:
            cues[compiled_template.words[pos]].append((index, pos))
    cue_pattern = rf"(?:^|[^A-Za-z0-9])(?:{'|'.join(cues)})(?:$|[^A-Za-z0-9])"

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"]
        # A chunk is a slice of a batch, and Arrow's if_else with a null reads past the end of sliced strings.
        cue_mask = pc.match_substring_regex(
            texts, cue_pattern, ignore_case=True
        ).to_pylist()
        matches = [
            list(_find_matches(texts[i].as_py(), compiled, cues)) if has_cue else []
            for i, has_cue in enumerate(cue_mask)
        ]
        fields = [
            (name, pa.type_for_alias(dtype.replace("long", "int64")))
            for name, dtype in _MATCH_FIELDS.items()
        ]
        return {"matches": pa.array(matches, pa.list_(pa.struct(fields)))}

    schema = f"matches array<struct<{', '.join(map(' '.join, _MATCH_FIELDS.items()))}>>"
    max_words = array_max("matches.words")
    best = get(F.filter("matches", lambda match: match["words"] == max_words), 0)
    summary = alias_columns(
        license=best["license"], coverage=coalesce(best["coverage"], lit(0.0))
    )
    return compute_text_metrics(select_keyed_docs(docs), scan_chunk, schema).select(
        "doc.*", *summary, "matches"
    )


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _WORD.findall(text)))


def _compile_template(template: Template, min_coverage: float) -> CompiledTemplate:
    words = _tokenize(template.text)
    required = frozenset(_tokenize(template.required))
    if not words or not required.issubset(words):
        raise ValueError(
            f"a template of {template.license} has no words, or lacks those that it requires"
        )
    min_words = max(math.ceil(min_coverage * len(words) - 1e-9), 1)
    longest_first = sorted(range(len(words)), key=lambda pos: -len(words[pos]))
    return CompiledTemplate(
        template.license,
        words,
        required,
        min_words,
        longest_first[: len(words) - min_words + 1],
    )


def _find_matches(
    text: str, templates: list[CompiledTemplate], cues: dict[str, list[tuple[int, int]]]
) -> Iterator[Match]:
    """Yield the best non-overlapping matches in text order."""
    words = _tokenize(text)
    cue_hits = ((pos, cues[word]) for pos, word in enumerate(words) if word in cues)
    candidates = {
        (index, pos - cue_pos)
        for pos, postings in cue_hits
        for index, cue_pos in postings
    }
    matches = filter(
        None, (templates[index].match_at(words, offset) for index, offset in candidates)
    )
    covered, selected = bytearray(len(words)), []
    for match in sorted(
        matches,
        key=lambda match: (
            -match.words,
            -match.coverage,
            match.end - match.start,
            match,
        ),
    ):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    spans = [word.span() for word in _WORD.finditer(text)] if selected else []
    for match in sorted(selected, key=lambda match: match.start):
        yield match._replace(start=spans[match.start][0], end=spans[match.end - 1][1])
