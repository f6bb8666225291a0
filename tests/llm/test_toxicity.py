"""Test the clause grammar and toxicity model fitting. The toxic sentences are synthetic."""

import random
from itertools import dropwhile, takewhile

import pytest

from tallyhouse.llm import clause_grammar as grammar
from tallyhouse.llm.clause_grammar import Role
from tallyhouse.llm.toxic_lexicon import ClauseParser
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int, text string"
TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE A COMPLETE CLOWN",
    "I will kill you!",
    "I am not angry, but you are trash.",
    "She said hello. You morons ruined it.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    'The post read "you are an idiot" and was removed.',
    "A witness said I will kill you was painted on the wall.",
    "Take out the trash.",
    "Kill the process if it hangs.",
    "Thank you. The clown was great.",
    "You have real skill with an oxymoron.",
    "You are no idiot.",
    "Trash is collected on Monday. Put trash in the bin. Bulky trash needs a permit.",
    "Garbage collection frees memory. You can tune garbage collection. Old garbage moves.",
    "You should kill the process, empty your trash and destroy useless, ugly garbage. "
    * 300,
]


def test_toxicity_depends_on_clause_context(documents):
    non_toxic_df = drop_toxic(documents(TOXIC_TEXTS + NON_TOXIC_TEXTS), ToxicityModel())
    assert sorted(row.text for row in non_toxic_df.collect()) == sorted(NON_TOXIC_TEXTS)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("idiot", 1),
        ("idiot, you", 3),
        ("you a b c d idiot", 3),
        ("you a b c d e idiot", 1),
        ("he said you are not an idiot", 3 * 0.1 * 0.2),
        ("idiot " * 10_000, 10_000),
    ],
    ids=range(6),
)
def test_composed_transducer_weights_multiply(text, weight):
    model = ToxicityModel({"idiot": 1.0})
    attacks = ClauseParser(model.weights).attacks(text)
    assert sum(model.weight(*feature) for _, *feature in attacks) == pytest.approx(
        weight
    )


def test_only_unambiguous_attacks_accumulate_over_long_text():
    def extract_evidence(sentence: str):
        return model.evidence(
            ClauseParser(model.weights), f"{sentence}{' Far apart.' * 200}" * 50
        )

    model = ToxicityModel({"idiot": 1.0})
    assert extract_evidence("You idiot.") == {("idiot", grammar.TARGETED): 50}
    assert extract_evidence("Idiot, idiot.") == {("idiot", grammar.BARE): 2}
    assert extract_evidence("Idiot.") == {("idiot", grammar.AMBIGUOUS): 1}


def enumerate_attack_contexts(roles: list[Role]):
    """Yield each attack's position and context flags by scanning the surrounding word roles."""
    for pos, role in enumerate(roles):
        before = roles[:pos][::-1]
        after = roles[pos + 1 :]
        head = [*dropwhile(grammar.QUALIFIERS.__contains__, before), None][:2]
        describes_target = head[0] == Role.TARGET_AND_COPULA or head == [
            Role.COPULA,
            Role.TARGET,
        ]
        is_threat = Role.INTENT in before[:6] and after[:1] == [Role.TARGET]
        unambiguous_by_role = {
            Role.INSULT: True,
            Role.EPITHET: describes_target,
            Role.HARM: is_threat,
        }
        context_flags = {
            grammar.TARGETED: {*grammar.TARGET_ROLES} & {*before[:5], *after[:2]},
            grammar.NEGATED: Role.NEGATION in takewhile(Role.PAUSE.__ne__, before[:3]),
            grammar.REPORTED: Role.REPORT in before[:6] or before.count(Role.QUOTE) % 2,
            grammar.AMBIGUOUS: not unambiguous_by_role.get(role),
        }
        if role in unambiguous_by_role:
            yield pos, {flag for flag in context_flags if context_flags[flag]}


def test_composed_transducers_match_brute_force_enumeration():
    rng = random.Random(0)
    word_roles = [role for role in Role if role < Role.END]
    for _ in range(3000):
        roles = rng.choices(rng.sample(word_roles, 6), k=rng.randrange(14))
        actual = sorted((pos, set(flags)) for pos, flags in grammar.find_attacks(roles))
        assert actual == list(enumerate_attack_contexts(roles))


def test_learns_unknown_toxic_stem_but_not_cooccurring_words(documents, frame):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        slurs = (
            f"grokking zorp{rng.randrange(1000)} zorp{doc_id} "
            if doc_id % 5 == 0
            else ""
        )
        return (
            slurs
            + "bystander " * (doc_id % 25 == 0)
            + generate_text(doc_id, 40, vocabulary=300)
        )

    docs_df = documents(
        [*map(make_text, range(200)), "a bystander groks", "zorpish zorps"]
    )
    labels_df = frame(LABELS_SCHEMA, [(n, int(n % 5 == 0), None) for n in range(150)])
    scores = collect_sorted_rows(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, max_examples=120))
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        *range(0, 200, 5),
        201,
    ]


def test_edge_case_rows_and_labels(odd_docs, frame):
    labels = [(1, 0), (2, None), (4, 0), (5, 1), (5, 0), (7, 0), (None, 1), (99, 1)]
    model = fit_toxicity(
        odd_docs, frame(LABELS_SCHEMA, [(*label, "you idiot") for label in labels])
    )
    scores = collect_sorted_rows(score_toxicity(odd_docs, model))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    (base_score,) = {score for _, score in scores}
    assert 0 < base_score < 0.5
    assert_rows(drop_toxic(odd_docs, model), EDGE_CASE_ROWS)


def test_empty_input_returns_untrained_model(no_docs, odd_docs, frame):
    assert fit_toxicity(odd_docs, frame(LABELS_SCHEMA, [])) == ToxicityModel()
    assert (
        fit_toxicity(no_docs, frame(LABELS_SCHEMA, [(1, 1, None)])) == ToxicityModel()
    )
    assert score_toxicity(no_docs, ToxicityModel()).isEmpty()
