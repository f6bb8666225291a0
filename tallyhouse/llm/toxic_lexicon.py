"""Lexicon for the clause grammar, and a parser that applies it to text.

A term is either a lowercase word or a stem followed by ``*``, which matches any longer word with
that prefix.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import ahocorasick

from tallyhouse.llm.clause_grammar import ContextFlag, Role, find_attacks

# English cue words, grouped by grammar role.
CUES = {
    Role.INTENT: "will shall gonna going i'll we'll should must deserve deserves hope want go",
    Role.TARGET: "you yourself yourselves he him she her they them",
    Role.COPULA: "are is were was look looks sound sounds",
    Role.TARGET_AND_COPULA: "you're he's she's they're",
    Role.FILLER: "a an the such so just really all and like complete total utter absolute piece of",
    Role.NEGATION: (
        "no not never nobody none neither nor hardly isn't aren't ain't wasn't weren't don't"
        " doesn't didn't won't wouldn't shouldn't can't cannot"
    ),
    Role.REPORT: (
        "said says told tells wrote writes called calls calling claimed shouted yelled quoted"
        " reported alleged word term"
    ),
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", but yet however",
}
# Common English seed terms. Training on labelled documents adjusts their weights and adds terms.
INSULTS = (
    "idiot* idiot moron* moron imbecile cretin scum loser jerk bastard stupid worthless"
)
AMBIGUOUS_INSULTS = (
    "trash garbage clown fool dumb pathetic disgusting useless ugly vermin"
)
HARMS = "kill murder stab shoot strangle lynch hurt"
AMBIGUOUS_HARMS = "beat punch crush destroy"
INITIAL_WEIGHTS = {
    **dict.fromkeys(INSULTS.split(), 0.5),
    **dict.fromkeys(AMBIGUOUS_INSULTS.split(), 0.25),
    **dict.fromkeys(HARMS.split(), 0.4),
    **dict.fromkeys(AMBIGUOUS_HARMS.split(), 0.2),
}

STEM_LENGTHS = range(4, 8)
TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[,\"“”„«»]")
CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]+[\"”»]?|\Z")
ROLE_BY_WORD = {word: role for role, words in CUES.items() for word in words.split()}
ROLE_BY_WORD |= dict.fromkeys([*HARMS.split(), *AMBIGUOUS_HARMS.split()], Role.HARM)
ROLE_BY_WORD |= dict.fromkeys(AMBIGUOUS_INSULTS.split(), Role.EPITHET)


def normalise(text: str | None) -> str:
    """Lowercase the text and convert curly apostrophes to ASCII. Null becomes an empty string."""
    return (text or "").lower().replace("’", "'")


def stems_of(word: str) -> list[str]:
    """Return the wildcard stems that match ``word``."""
    return [f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)]


def extract_candidate_terms(text: str | None) -> set[str]:
    """Return candidate insult terms: tokens with no predefined role, plus their stems."""
    tokens = set(TOKEN_PATTERN.findall(normalise(text))) - ROLE_BY_WORD.keys()
    return tokens.union(*map(stems_of, tokens))


class ClauseParser:
    """Applies the grammar to clauses that contain at least one of the given terms."""

    def __init__(self, terms: Iterable[str]):
        self._terms = frozenset(terms)
        self._spotter = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self._terms:
            self._spotter.add_word(term.removesuffix("*"))
        self._spotter.make_automaton()

    def attacks(self, text: str | None) -> Iterator[tuple[int, str, ContextFlag]]:
        """Yield the approximate offset, term and context flags of each match, in order."""
        text = normalise(text)
        for start, stop in self._suspect_clauses(text):
            tokens = TOKEN_PATTERN.findall(text, start, stop)
            token_terms = [self._terms & {token, *stems_of(token)} for token in tokens]
            roles = [
                ROLE_BY_WORD.get(token, Role.INSULT if matched else Role.OTHER)
                for token, matched in zip(tokens, token_terms, strict=True)
            ]
            for index, flags in sorted(find_attacks(roles)):
                yield from (
                    (start + index, term, flags) for term in sorted(token_terms[index])
                )

    def _suspect_clauses(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of clauses containing a word that starts with a term.

        Other clauses are safe to skip because the grammar cannot match them.
        """
        hits = self._spotter.iter(text) if self._terms else ()
        hit_offsets = [
            end for end, size in hits if end < size or not text[end - size].isalnum()
        ]
        if not hit_offsets:
            return []
        boundaries = [0, *(match.end() for match in CLAUSE_END_PATTERN.finditer(text))]
        clause_indices = sorted(
            {bisect_left(boundaries, offset + 1) for offset in hit_offsets}
        )
        return [(boundaries[index - 1], boundaries[index]) for index in clause_indices]
