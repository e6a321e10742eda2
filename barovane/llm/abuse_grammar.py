"""A weighted grammar for scoring abusive clauses, composed of five transducers over word classes.

The insult and threat transducers tag attacks and add their severity. The negation and reported
speech transducers subtract most of that weight and clear the tag. The target transducer adds weight
if a tagged attack remains in a clause that also refers to a person. So "you are an idiot" scores
higher than "what an idiot", and both score higher than "you are not an idiot" and "they called me
an idiot".
"""

from enum import IntEnum
from functools import reduce

from barovane.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    """Word and punctuation classes. ``THREAT`` is only ever emitted by a transducer."""

    OTHER = 0
    BOUNDARY = 1
    PAUSE = 2
    QUOTE = 3
    INSULT = 4
    SLIGHT = 5
    INTENT = 6
    HARM = 7
    THREAT = 8
    ADDRESSEE = 9
    PERSON = 10
    NEGATION = 11
    REPORT = 12


# Seed lexicon for each class, available without training: English, plus German, French and Spanish
# pronouns, negations and reporting verbs. Insults in any language are learned from labels.
SEED_WORDS = {
    Symbol.BOUNDARY: ". ! ? ; 。",
    Symbol.PAUSE: ", but however aber mais pero",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron scumbag",
    Symbol.SLIGHT: "coward creep dumb fool freak jerk liar stupid ugly useless",
    Symbol.INTENT: "will i'll we'll gonna going should deserve deserves hope",
    Symbol.HARM: "behead die hurt kill killed murder punch shoot stab strangle",
    Symbol.ADDRESSEE: "you you're your yourself yourselves dich dir euch tu toi vous tú usted",
    Symbol.PERSON: "he he's him she she's her they they're them people",
    Symbol.NEGATION: (
        "not no never nobody isn't aren't wasn't don't won't wouldn't "
        "nicht kein keine nie pas jamais nunca"
    ),
    Symbol.REPORT: "said says wrote claimed called told shouted sagte nannte dit dijo",
}

SEVERITY = {Symbol.SLIGHT: 0.4, Symbol.INSULT: 1.0, Symbol.THREAT: 0.4}
# A clause scores zero unless it contains at least one of these symbols.
TRIGGERS = (Symbol.INSULT, Symbol.SLIGHT, Symbol.HARM)

_SCOPE_LENGTH = 3
_NEGATED_DISCOUNT = 0.9
_REPORTED_DISCOUNT = 0.7
_TARGET_WEIGHT = {Symbol.PERSON: 0.5, Symbol.ADDRESSEE: 1.0}
# "This will kill the process" is harmless, so most of a threat's weight depends on having a target.
_TARGETED_THREAT_FACTOR = 3


def insult_transducer() -> Transducer:
    """Build a transducer that adds the severity of each abusive word."""

    def transition(state: None, symbol: int) -> Arc:
        return Arc(
            state,
            symbol,
            SEVERITY[symbol] if symbol in (Symbol.INSULT, Symbol.SLIGHT) else 0.0,
        )

    return Transducer.of(len(Symbol), None, transition)


def threat_transducer() -> Transducer:
    """Build a transducer that rewrites a harm verb in the scope of an intent word as a threat."""

    def transition(scope: int, symbol: int) -> Arc:
        if symbol == Symbol.HARM and scope:
            return Arc(0, Symbol.THREAT, SEVERITY[Symbol.THREAT])
        return Arc(_next_scope(scope, symbol, Symbol.INTENT), symbol)

    return Transducer.of(len(Symbol), 0, transition)


def negation_transducer() -> Transducer:
    """Build a transducer that discounts and untags attacks in the scope of a negation."""

    def transition(scope: int, symbol: int) -> Arc:
        next_scope = _next_scope(scope, symbol, Symbol.NEGATION)
        if scope and symbol in SEVERITY:
            return Arc(next_scope, Symbol.OTHER, -_NEGATED_DISCOUNT * SEVERITY[symbol])
        return Arc(next_scope, symbol)

    return Transducer.of(len(Symbol), 0, transition)


def reported_speech_transducer() -> Transducer:
    """Build a transducer that discounts and untags attacks in quotes or after a reporting verb."""

    def transition(state: tuple[bool, bool], symbol: int) -> Arc:
        is_quoted, is_reported = state
        if any(state) and symbol in SEVERITY:
            return Arc(state, Symbol.OTHER, -_REPORTED_DISCOUNT * SEVERITY[symbol])
        return Arc(
            (
                is_quoted != (symbol == Symbol.QUOTE),
                is_reported or symbol == Symbol.REPORT,
            ),
            symbol,
        )

    return Transducer.of(len(Symbol), (False, False), transition)


def target_transducer() -> Transducer:
    """Build a transducer that adds a final weight if a clause has both an attack and a target."""

    def transition(state: tuple[int, float], symbol: int) -> Arc:
        factor = (
            _TARGETED_THREAT_FACTOR
            if symbol == Symbol.THREAT
            else int(symbol in SEVERITY)
        )
        return Arc(
            (max(state[0], factor), max(state[1], _TARGET_WEIGHT.get(symbol, 0.0))),
            symbol,
        )

    return Transducer.of(
        len(Symbol), (0, 0.0), transition, lambda state: state[0] * state[1]
    )


def build_cascade() -> list[Transducer]:
    """Return the five transducers in the order they are applied to a clause."""
    return [
        insult_transducer(),
        threat_transducer(),
        negation_transducer(),
        reported_speech_transducer(),
        target_transducer(),
    ]


def clause_grammar() -> Transducer:
    """Compose the cascade into a single transducer whose path weight is the clause score."""
    return reduce(Transducer.compose, build_cascade())


def _next_scope(scope: int, symbol: int, cue: Symbol) -> int:
    """Return the number of words left in scope after ``symbol``. A pause ends the scope."""
    if symbol == cue:
        return _SCOPE_LENGTH
    return 0 if symbol == Symbol.PAUSE else max(scope - 1, 0)
