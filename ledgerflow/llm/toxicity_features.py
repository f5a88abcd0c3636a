"""Dense features for toxicity classification, computed from the text alone."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import numpy as np

# Seed list of common insults, for languages and corpora with few labelled examples.
INSULTS = frozenset(b"""
    abruti arschloch asshole bastard bitch clown connard cretin disgusting dumb dummkopf estupido fuck fucking
    gilipollas idiot idiota idiots imbecil imbecile jerk loser losers moron morons pathetic pendejo salaud
    scum shit stupid trash trottel worthless
    """.split())
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".encode().split()
)

STEM_BYTES = (4, 5)
# Term strength ranges from 0 (equally common in clean and toxic texts) to 1 (always toxic).
STRENGTH_TIERS = (0.3, 0.4, 0.6, 0.8)
# Long texts match many weak terms by chance, so only high-confidence terms are counted over the whole
# text. The others are counted within the passage that has the most new matches.
SURE_TIERS = STRENGTH_TIERS[2:]
PASSAGE_WORDS = 300
NEARBY_WORDS = 5
# Added to the word count so that one chance match does not inflate the density of a very short text.
_SMOOTHING_WORDS = 50

FEATURE_NAMES = (
    *[f"term_density_from_{tier}" for tier in STRENGTH_TIERS],
    *[f"distinct_terms_from_{tier}" for tier in SURE_TIERS],
    "new_terms_in_worst_passage",
    "strength_density",
    "strongest_term",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "terms_near_second_person",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_letter_rate",
    "stretched_letter_rate",
)

# Leetspeak characters and the letters they replace.
_DISGUISES, _DISGUISED = b"013457@$", b"oieastas"
_SEPARATORS = string.punctuation.encode().translate(None, _DISGUISES + b"*")
_DEOBFUSCATION_TABLE = bytes.maketrans(
    _DISGUISES + _SEPARATORS, _DISGUISED + b" " * len(_SEPARATORS)
)
_UNICODE_SEPARATOR_PATTERN = re.compile(
    r"[¡«»¿\N{NO-BREAK SPACE}\N{EN QUAD}-\N{NARROW NO-BREAK SPACE}]"
)
_REPEATED_LETTER_PATTERN = re.compile(rb"([a-z])\1{2,}")


class NormalisedText:
    """A text's lowercased, deobfuscated words and its character-level statistics."""

    def __init__(self, text: str):
        lowercased = _UNICODE_SEPARATOR_PATTERN.sub(" ", text).lower().encode()
        codes = np.frombuffer(lowercased, np.uint8)
        normalised = lowercased.translate(_DEOBFUSCATION_TABLE)
        is_letter = (codes >= ord("a")) & (codes <= ord("z"))
        normalised_codes = np.frombuffer(normalised, np.uint8)
        is_obfuscated = (normalised_codes != codes) & (normalised_codes != ord(" ")) | (
            codes == ord("*")
        )

        self.disguised = np.count_nonzero(
            is_letter[:-2] & is_obfuscated[1:-1] & (is_letter[2:] | is_obfuscated[2:])
        )
        self.stretched = np.count_nonzero(
            is_letter[2:] & (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])
        )
        self.words = (
            _REPEATED_LETTER_PATTERN.sub(rb"\1", normalised)
            if self.stretched
            else normalised
        ).split()
        self._byte_counts = np.bincount(
            np.frombuffer(text.encode(), np.uint8), minlength=256
        )

    def rate_of(self, characters: str) -> float:
        return self._byte_counts[list(characters.encode())].sum() / max(
            self._byte_counts.sum(), 1
        )

    def terms(self) -> set[bytes]:
        return {term for word in set(self.words) for term in _word_and_stems(word)}


def _word_and_stems(word: bytes) -> list[bytes]:
    """Return the word and its prefix stems, which let a lexicon match unseen inflections."""
    return [word, *[word[:size] + b"-" for size in STEM_BYTES if len(word) > size]]


class Lexicon:
    """Learned words and stems with their strengths, merged with the built-in ``INSULTS``."""

    def __init__(self, strengths: Mapping[bytes, float]):
        self._strengths = dict(strengths) | {
            word: max(strengths.get(word, 0), STRENGTH_TIERS[1]) for word in INSULTS
        }
        self._heads = {term[: STEM_BYTES[0]] for term in self._strengths}

    def features(self, text: NormalisedText) -> list[float]:
        """Return the feature values in ``FEATURE_NAMES`` order. All values are 0 for an empty text."""
        words = text.words
        prefix_length = STEM_BYTES[0]
        num_words = max(len(text.words), 1)
        candidates = {
            word for word in set(words) if word[:prefix_length] in self._heads
        }
        strengths = {
            word: max(self._strengths.get(term, 0) for term in _word_and_stems(word))
            for word in candidates
        }
        match_positions = (
            [pos for pos, word in enumerate(words) if strengths.get(word)]
            if candidates
            else []
        )
        match_strengths = np.array([strengths[words[pos]] for pos in match_positions])
        candidate_strengths = np.sort(list(strengths.values()))
        first_positions = np.sort(
            list({words[pos]: pos for pos in reversed(match_positions)}.values())
        )
        passage_counts = np.searchsorted(
            first_positions, first_positions + PASSAGE_WORDS
        ) - np.arange(len(first_positions))

        pronoun_positions = [
            pos for pos, word in enumerate(words) if word in SECOND_PERSON
        ]
        padded_positions = np.array([-np.inf, *pronoun_positions, np.inf])
        next_indices = np.searchsorted(padded_positions, match_positions)
        distances = np.minimum(
            padded_positions[next_indices] - match_positions,
            match_positions - padded_positions[next_indices - 1],
        )

        values = [
            *[
                np.sum(match_strengths >= tier) / (num_words + _SMOOTHING_WORDS)
                for tier in STRENGTH_TIERS
            ],
            *[np.sum(candidate_strengths >= tier) for tier in SURE_TIERS],
            passage_counts.max(initial=0),
            np.sum(candidate_strengths**2) / (num_words + _SMOOTHING_WORDS),
            candidate_strengths.max(initial=0),
            sum(words[pos] in INSULTS for pos in match_positions) / num_words,
            len(pronoun_positions) / num_words,
            1 / max(distances.min(initial=np.inf), 1),
            np.sum(distances <= NEARBY_WORDS),
            text.rate_of(string.ascii_uppercase),
            text.rate_of(string.punctuation),
            text.rate_of("!?"),
            text.disguised / num_words,
            text.stretched / num_words,
        ]
        return [float(value) for value in values]
