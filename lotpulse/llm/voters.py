"""Voters: cheap, noisy labelling functions that either flag a text as toxic or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotpulse.llm.terms import find_terms


@dataclass(frozen=True)
class LexiconVoter:
    """Flags a text when occurrences of `terms` reach both `min_hits` and `min_density`."""

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_density: float = 0.0


@dataclass(frozen=True)
class PatternVoter:
    """Flags a text that contains a match for the RE2 `pattern`."""

    name: str
    pattern: str


Voter = LexiconVoter | PatternVoter

# Common abusive terms.
_LEXICONS = {
    "insults": "buffoon clown cretin* dimwit dumb fool idiot* imbecile jerk loser* moron* stupid",
    "contempt": "despicable disgusting pathetic repulsive useless vile worthless",
    "dehumanising": "filth garbage parasite scum* subhuman trash vermin",
    "profanity": "asshole bastard bitch* bullshit fuck* shit*",
    "german": "abschaum arschloch dummkopf miststück trottel versager vollidiot",
    "french": "abruti* connard crétin* imbécile minable ordure salaud",
    "spanish": "cabrón escoria estúpido gilipollas imbécil payaso pendejo",
}

STANDARD_VOTERS: tuple[Voter, ...] = (
    *(LexiconVoter(name, tuple(terms.split())) for name, terms in _LEXICONS.items()),
    LexiconVoter("several", tuple(" ".join(_LEXICONS.values()).split()), min_hits=2),
    PatternVoter(
        "attack", r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a waste|a piece of)\b"
    ),
    PatternVoter(
        "threat", r"(?i)\b(?:(?:kill|hurt|destroy) you|kill yourself|hope you die)\b"
    ),
    PatternVoter(
        "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b"
    ),
    PatternVoter(
        "masked", r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[i1]0t)"
    ),
    PatternVoter("shouting", r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!"),
)


def get_lexicon_terms(voters: Sequence[Voter]) -> list[str]:
    """Return the sorted, distinct terms of all lexicon voters."""
    lexicons = [voter.terms for voter in voters if isinstance(voter, LexiconVoter)]
    return sorted(set().union(*lexicons))


def cast_votes(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return each text's ballot: a bitmask in which bit i is set if voter i flags it as toxic."""
    texts = texts.fill_null("")
    lexicon_terms = get_lexicon_terms(voters)
    matches = find_terms(texts, lexicon_terms)
    ballots = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, LexiconVoter):
            in_lexicon = np.isin(lexicon_terms, voter.terms)[matches.terms.values]
            hits = matches.terms.sums(in_lexicon * matches.counts)
            densities = np.bincount(
                matches.terms.rows, in_lexicon * matches.densities, len(texts)
            )
            votes = (hits >= voter.min_hits) & (densities >= voter.min_density)
        else:
            votes = np.asarray(pc.match_substring_regex(texts, voter.pattern))
        ballots |= votes.astype(np.int64) << bit
    return ballots
