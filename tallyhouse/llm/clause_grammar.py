"""A weighted finite-state grammar for detecting hostile clauses.

A clause is represented as a sequence of word roles. Three transducers each tag one word as an
attack: an insult, an ordinary word used as an epithet, or a harm word used in a threat. Three more
weight the attack by whether it is targeted, negated or in reported speech. The transducers are
composed lazily, and each accepting path is one parse of the clause.

Each arc weight is a context factor, and weights multiply along a path. Arcs store their factors as
symbolic flags, so the numeric values can be fitted without reparsing the training examples.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Flag, IntEnum, auto
from functools import cache, reduce
from itertools import product


class Role(IntEnum):
    """Word roles that form the alphabet of the transducers."""

    OTHER = auto()
    INSULT = auto()
    EPITHET = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    COPULA = auto()
    TARGET_AND_COPULA = auto()
    FILLER = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()
    ATTACK = auto()


class ContextFlag(Flag):
    """Context that affects an attack's weight. ``AMBIGUOUS`` means it also has a benign sense."""

    BARE = 0
    TARGETED = auto()
    NEGATED = auto()
    REPORTED = auto()
    AMBIGUOUS = auto()


BARE = ContextFlag.BARE
TARGETED, NEGATED, REPORTED, AMBIGUOUS = ContextFlag
INITIAL_FACTORS = {TARGETED: 3.0, NEGATED: 0.1, REPORTED: 0.2, AMBIGUOUS: 0.5}
TARGET_ROLES = (Role.TARGET, Role.TARGET_AND_COPULA)
# Roles allowed between "you are" and an epithet.
QUALIFIERS = (Role.FILLER, Role.NEGATION, Role.INSULT, Role.EPITHET)
# Scope of each cue, in words.
INTENT_REACH = 6
TARGET_REACH = 5
NEGATION_REACH = 3
REPORT_REACH = 6
MAX_OBJECT_DISTANCE = 2

MARKED = "marked"
type Arc = tuple[Hashable, Role, ContextFlag]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arcs(state, input)`` yields ``(next_state, output, weight)`` tuples."""

    starts: Sequence[Hashable]
    arcs: Callable[[Hashable, Role], Iterable[Arc]]
    is_final: Callable[[Hashable], bool]


def union(*fsts: Transducer) -> Transducer:
    """Return a transducer that accepts the paths of any of the given transducers."""

    def arcs(state: tuple[int, Hashable], role: Role) -> list[Arc]:
        index, inner_state = state
        return [
            ((index, dest), *rest)
            for dest, *rest in fsts[index].arcs(inner_state, role)
        ]

    starts = [(index, start) for index, fst in enumerate(fsts) for start in fst.starts]
    return Transducer(starts, arcs, lambda state: fsts[state[0]].is_final(state[1]))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    @cache
    def arcs(state: tuple[Hashable, Hashable], role: Role) -> list[Arc]:
        return [
            ((first_dest, second_dest), output, first_weight | second_weight)
            for first_dest, first_output, first_weight in first.arcs(state[0], role)
            for second_dest, output, second_weight in second.arcs(
                state[1], first_output
            )
        ]

    @cache
    def is_final(state: tuple[Hashable, Hashable]) -> bool:
        return first.is_final(state[0]) and second.is_final(state[1])

    return Transducer(list(product(first.starts, second.starts)), arcs, is_final)


def _update_cue_scope(left: int, role: Role, cue: Role, scope_size: int) -> int:
    """Return the number of words remaining in the cue's scope after the current word."""
    return scope_size if role is cue else max(left - 1, 0)


def _insult_arcs(state: Hashable, role: Role) -> Iterator[Arc]:
    yield state, role, BARE
    if role is Role.INSULT and state != MARKED:
        yield MARKED, Role.ATTACK, BARE


def _name_calling_arcs(last: Hashable, role: Role) -> Iterator[Arc]:
    """Tag an epithet as an attack, ambiguous unless it follows a target and a copula."""
    if last == MARKED:
        yield MARKED, role, BARE
        return
    is_cue = role is Role.TARGET_AND_COPULA or (last, role) == (
        Role.TARGET,
        Role.COPULA,
    )
    in_scope = last is Role.TARGET_AND_COPULA
    yield (
        Role.TARGET_AND_COPULA if is_cue or (in_scope and role in QUALIFIERS) else role
    ), role, BARE
    if role is Role.EPITHET:
        yield MARKED, Role.ATTACK, BARE if in_scope else AMBIGUOUS


def _threat_arcs(state: Hashable, role: Role) -> Iterator[Arc]:
    """Tag a harm word as an attack, ambiguous unless intent precedes it and a target is next."""
    if state in (MARKED, Role.HARM):
        yield MARKED, role, (
            BARE if state == MARKED or role is Role.TARGET else AMBIGUOUS
        )
        return
    (intent_scope,) = state
    yield (
        _update_cue_scope(intent_scope, role, Role.INTENT, INTENT_REACH),
    ), role, BARE
    if role is Role.HARM:
        yield (
            (Role.HARM, Role.ATTACK, BARE)
            if intent_scope
            else (MARKED, Role.ATTACK, AMBIGUOUS)
        )


def _target_arcs(state: tuple[bool, int], role: Role) -> Iterator[Arc]:
    """Flag an attack as targeted if a target appears shortly before or just after it."""
    seen_attack, left = state
    if role is Role.ATTACK:
        yield (True, 0 if left else MAX_OBJECT_DISTANCE), role, (
            TARGETED if left else BARE
        )
    elif not seen_attack:
        yield (
            False,
            TARGET_REACH if role in TARGET_ROLES else max(left - 1, 0),
        ), role, BARE
    elif left and role in TARGET_ROLES:
        yield (True, 0), role, TARGETED
    else:
        yield (True, 0 if role is Role.END else max(left - 1, 0)), role, BARE


def _negation_arcs(left: int, role: Role) -> Iterator[Arc]:
    weight = NEGATED if left and role is Role.ATTACK else BARE
    left = (
        0
        if role is Role.PAUSE
        else _update_cue_scope(left, role, Role.NEGATION, NEGATION_REACH)
    )
    yield left, role, weight


def _reported_speech_arcs(state: tuple[bool, int], role: Role) -> Iterator[Arc]:
    in_quotes, left = state
    weight = REPORTED if (in_quotes or left) and role is Role.ATTACK else BARE
    left = _update_cue_scope(left, role, Role.REPORT, REPORT_REACH)
    yield (in_quotes != (role is Role.QUOTE), left), role, weight


INSULTS = Transducer([None], _insult_arcs, lambda state: state == MARKED)
NAME_CALLING = Transducer([None], _name_calling_arcs, lambda state: state == MARKED)
THREATS = Transducer([(0,)], _threat_arcs, lambda state: state == MARKED)
TARGETS = Transducer([(False, 0)], _target_arcs, lambda state: state == (True, 0))
NEGATIONS = Transducer([0], _negation_arcs, lambda _: True)
REPORTED_SPEECH = Transducer([(False, 0)], _reported_speech_arcs, lambda _: True)

ATTACKS = union(INSULTS, NAME_CALLING, THREATS)
GRAMMAR = reduce(compose, [ATTACKS, TARGETS, NEGATIONS, REPORTED_SPEECH])


def find_attacks(roles: Sequence[Role]) -> Iterator[tuple[int, ContextFlag]]:
    """Yield the position of each attack in a clause and the weight of the path that tags it.

    A path is accepted within a few words of its attack, so runtime is linear in the clause length.
    """
    paths = [(start, None, BARE) for start in GRAMMAR.starts]
    for pos, role in enumerate([*roles, Role.END]):
        next_paths = []
        for state, attack_pos, weight in paths:
            for dest, output, arc_weight in GRAMMAR.arcs(state, role):
                next_attack_pos = pos if output is Role.ATTACK else attack_pos
                if GRAMMAR.is_final(dest):
                    yield next_attack_pos, weight | arc_weight
                else:
                    next_paths.append((dest, next_attack_pos, weight | arc_weight))
        paths = next_paths
