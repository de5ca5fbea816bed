"""Licence scanning with a generalised suffix automaton (Blumer et al., 1985).

A single automaton indexes every token substring of every licence template. One pass over a text
yields its matching statistics: for each token, the longest substring ending there that occurs in any
template. Maximal matches that are close together in both the text and a template are chained, and a
chain with sufficient template coverage is reported as a span. Names, years and small edits only
introduce gaps in a chain.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, expr, sort_array

from quotemill.llm.license_notices import NOTICES, PHRASES
from quotemill.llm.text import make_scalar_udf, text_or_empty

_FINDINGS_SCHEMA = """
    n_words bigint,
    mentions array<struct<label string, start bigint>>,
    spans array<struct<
        label string, start bigint, end bigint, template_start int, template_end int, coverage double
    >>"""

# Score for a text that mentions a licence by name but matches no notice template.
MENTION_SCORE = 0.5

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class SuffixAutomaton:
    """Generalised suffix automaton over token sequences. State 0 is the root (the empty string).

    ``ends[state]`` lists the end positions of the state's substrings as (sequence index, exclusive end).
    ``completes[state]`` lists the sequences that are a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for seq_id, sequence in enumerate(sequences):
            for end, _, state in self.matching_statistics(sequence):
                while state > 0:
                    self.ends[state].append((seq_id, end))
                    state = self.link[state]
        self.completes: list[list[int]] = [[] for _ in self.moves]
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            exact_matches = [
                seq_id
                for seq_id, end in self.ends[state]
                if end == len(sequences[seq_id]) == self.longest[state]
            ]
            self.completes[state] = exact_matches + self.completes[self.link[state]]

    def matching_statistics(
        self, tokens: Sequence[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each token, if at least ``min_length`` long."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        vocabulary = self.moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last_state: int, token: bytes) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(self.longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone


class _Chain(NamedTuple):
    """A chain of collinear matches between a text and one template; ``covered`` is the matched word count."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int

    def joined(self, match: "_Chain", max_gap: int) -> "_Chain":
        """Return this chain extended with ``match``, or ``match`` alone if it cannot be appended."""
        gaps = (match.start - self.end, match.template_start - self.template_end)
        added_words = match.covered + min(0, *gaps)
        if added_words <= 0 or max(gaps) > max_gap:
            return match
        return _Chain(
            self.covered + added_words,
            self.start,
            match.end,
            self.template_start,
            match.template_end,
        )


@dataclass(frozen=True)
class LicenseScanner:
    """Detects mentions of ``phrases`` and spans matching ``notices``, both given as (label, text) pairs.

    Matches of at least ``min_match`` words, or of a full template, are chained across gaps of up to
    ``max_gap`` words. A chain must cover at least ``min_coverage`` of its template and ``min_words`` words
    (or the full template, if shorter). Overlaps are resolved by the highest matched minus unmatched word count.
    """

    notices: Sequence[tuple[str, str]] = NOTICES
    phrases: Sequence[tuple[str, str]] = PHRASES
    min_match: int = 4
    max_gap: int = 12
    min_coverage: float = 0.5
    min_words: int = 12

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``mentions``, ``spans``, their sorted ``labels`` and ``score`` per row.

        Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Positions are
        zero-based word offsets with exclusive ends. The score is the highest span coverage, ``MENTION_SCORE``
        if there are only mentions, and 0 otherwise. Ties between chains are broken by template order.

        Null or empty text has no words and no findings, and long texts are never truncated. Results depend
        only on each row's text, so null ids, duplicate rows and extra columns have no effect.
        Empty input returns an empty DataFrame.
        """
        templates = [
            _tokenize(template_text.encode())
            for _, template_text in (*self.notices, *self.phrases)
        ]
        automaton = SuffixAutomaton(templates)
        template_lengths = [len(template) for template in templates]
        scan_udf = make_scalar_udf(
            lambda text: self._findings(automaton, template_lengths, _tokenize(text)),
            _FINDINGS_SCHEMA,
        )
        findings_df = docs.select(
            "doc_id", scan_udf(text_or_empty().cast("binary")).alias("found")
        ).select("doc_id", "found.*")
        return findings_df.withColumns(
            {
                "labels": sort_array(array_union("mentions.label", "spans.label")),
                "score": expr(
                    f"coalesce(array_max(spans.coverage), if(size(mentions) > 0, {MENTION_SCORE}, 0))"
                ),
            }
        )

    def _findings(
        self,
        automaton: SuffixAutomaton,
        template_lengths: list[int],
        tokens: list[bytes],
    ) -> tuple[int, list, list]:
        """Return (word count, mentions, spans) for a tokenized text.

        Full-template matches are collected alongside maximal matches because they may be nested in a longer match.
        """
        candidates, maximal_matches = set(), {}
        for end, length, state in automaton.matching_statistics(
            tokens, min([self.min_match, *template_lengths])
        ):
            if length >= self.min_match:
                maximal_matches[end - length] = (end, state)
            candidates.update(
                (end, template_lengths[i], i, template_lengths[i])
                for i in automaton.completes[state]
                if template_lengths[i] <= length
            )
        for start, (end, state) in maximal_matches.items():
            candidates.update(
                (end, end - start, *occurrence) for occurrence in automaton.ends[state]
            )

        matches, mentions = [], set()
        for end, length, template_id, template_end in sorted(candidates):
            if template_id < len(self.notices):
                matches.append(
                    (
                        template_id,
                        _Chain(
                            length,
                            end - length,
                            end,
                            template_end - length,
                            template_end,
                        ),
                    )
                )
            elif length == template_lengths[template_id]:
                mentions.add(
                    (end - length, self.phrases[template_id - len(self.notices)][0])
                )
        return (
            len(tokens),
            [mention[::-1] for mention in sorted(mentions)],
            self._spans(matches, template_lengths, len(tokens)),
        )

    def _spans(
        self,
        matches: list[tuple[int, _Chain]],
        template_lengths: list[int],
        n_words: int,
    ) -> list[tuple]:
        """Chain ``matches``, which must be in text order, and return the best non-overlapping chains as spans."""
        active_chains, candidates = defaultdict(list), []
        for template_id, match in matches:
            nearby_chains = [
                chain
                for chain in active_chains[template_id]
                if match.start - chain.end <= self.max_gap
            ]
            best_chain = max(
                [match, *(chain.joined(match, self.max_gap) for chain in nearby_chains)]
            )
            active_chains[template_id] = [*nearby_chains, best_chain]
            if best_chain.covered >= max(
                self.min_coverage * template_lengths[template_id],
                min(self.min_words, template_lengths[template_id]),
            ):
                candidates.append(
                    (
                        template_lengths[template_id] - 2 * best_chain.covered,
                        template_id,
                        best_chain,
                    )
                )
        spans = []
        span_mask = bytearray(n_words if candidates else 0)
        for _, template_id, (covered, start, end, *template_offsets) in sorted(
            candidates
        ):
            if 1 not in span_mask[start:end]:
                span_mask[start:end] = b"\1" * (end - start)
                spans.append(
                    (
                        self.notices[template_id][0],
                        start,
                        end,
                        *template_offsets,
                        covered / template_lengths[template_id],
                    )
                )
        return sorted(spans, key=lambda span: span[1])
