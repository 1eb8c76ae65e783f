"""Cheap, noisy labelling functions for toxicity: lexicons, regexes, and lexicons mined from labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatscope.llm.features import Hashes, Vocabulary, normalized_words

# Common English words by category, with the label that each category votes for.
LEXICONS = {
    "insult": (
        1,
        "clown cretin dimwit fool halfwit idiot idiots imbecile jerk loser losers moron morons",
    ),
    "contempt": (
        1,
        "brainless disgusting dumb pathetic repulsive stupid ugly useless vile worthless",
    ),
    "degradation": (1, "filth garbage parasite parasites scum subhuman trash vermin"),
    "profanity": (1, "asshole bastard bitch bullshit crap fuck fucking shit"),
    "courtesy": (
        0,
        "appreciate grateful kindly please regards sorry thank thanks welcome",
    ),
}

# Phrase patterns that indicate toxicity, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? |so )?(?:dumb|fool|idiot|loser|moron|pathetic|stupid)",
    "threat": r"(?i)\b(?:(?:beat|destroy|hurt|kill|shoot) you|kill yourself|hope you die)\b",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|nobody (?:likes|wants) you|shut up)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"\b(?:[A-Z]{2,} ){2,}[A-Z]{2,}!",
}

STEM_LETTERS = (4, 6)

# A mined lexicon votes once for multiple hits, and again if there is also at least one hit per this many words.
_DENSE_WORDS = 150
_TERM_KINDS = ["words", *(f"stems_of_{letters}" for letters in STEM_LETTERS)]

# The label that each voter votes for, in the bit order of ``Voters.votes``.
VOTER_LABELS = (
    {name: label for name, (label, _) in LEXICONS.items()}
    | dict.fromkeys(PATTERNS, 1)
    | {
        f"{rule}_mined_{kind}": 1
        for kind in _TERM_KINDS
        for rule in ("repeated", "dense")
    }
)


def extract_terms(texts: pa.Array) -> list[Hashes]:
    """Return the word hashes of the texts, followed by the stem hashes for each stem length."""
    words = normalized_words(texts)
    return [words.hashes(), *(words.stems(letters) for letters in STEM_LETTERS)]


class Voters:
    """The built-in labelling functions, plus those that match ``mined_terms``, which may be in any language."""

    def __init__(self, mined_terms: Vocabulary):
        lexicon_hashes = normalized_words(
            pa.array([words.encode() for _, words in LEXICONS.values()])
        ).hashes()
        self._listed = Vocabulary(lexicon_hashes.values)
        self._lexicon_of = lexicon_hashes.owners()[np.argsort(lexicon_hashes.values)]
        self._mined = mined_terms

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask for each text, with one bit set for every voter that fires."""
        terms_by_kind = extract_terms(texts)
        words = terms_by_kind[0]
        positions, term_indices = self._listed.find(words.values)
        in_lexicon = np.zeros((len(LEXICONS), len(texts)), bool)
        in_lexicon[
            self._lexicon_of[term_indices],
            np.searchsorted(words.bounds, positions, "right") - 1,
        ] = True
        fired = [
            *in_lexicon,
            *(
                np.asarray(pc.match_substring_regex(texts, pattern))
                for pattern in PATTERNS.values()
            ),
        ]
        for terms in terms_by_kind:
            hits = np.diff(
                np.searchsorted(self._mined.find(terms.values)[0], terms.bounds)
            )
            fired += [hits > 1, (hits > 1) & (hits * _DENSE_WORDS >= words.counts())]
        return pa.array((1 << np.arange(len(fired))) @ np.array(fired))


def unpack_votes(votes: np.ndarray) -> np.ndarray:
    """Unpack vote bitmasks into a 0/1 matrix of shape (documents, voters)."""
    return (votes[:, None] >> np.arange(len(VOTER_LABELS))) & 1
