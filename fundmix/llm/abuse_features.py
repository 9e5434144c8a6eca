"""Dense features for toxicity classification.

A lexicon is a list of *terms*, each matched as a prefix of a normalized word. A term with a trailing space
matches only the whole word.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundmix.llm.ragged import to_list_array, count_distinct_pairs, segment_sums
from fundmix.llm.words import WHITE_SPACE, Words

FEATURES = (
    "insults",
    "distinct_insults",
    "insult_density",
    "common_insult_density",
    "learnt_insult_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "repeated_mark_rate",
    "obfuscation_rate",
)

# Common insults in English, German, French and Spanish. All other terms are learnt from labelled documents.
COMMON_INSULTS = [
    f"{word} "
    for words in (
        "asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile jerk loser",
        "losers moron morons pathetic scum scumbag shit stupid trash worthless",
        "abschaum arschloch depp dummkopf trottel versager vollidiot",
        "abruti connard connasse crétin imbécile ordure salaud",
        "cabrón escoria estúpido gilipollas idiota imbécil pendejo",
    )
    for word in words.split()
]

# Second-person pronouns in the same languages.
SECOND_PERSON = "you your youre yours yourself u ur du dich dir dein deine tu toi vous tú usted eres".split()

# Digits and symbols substituted for letters to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_SEPARATORS = WHITE_SPACE + b',;:()[]{}<>"/|'
_PROXIMITY_WORDS = 5


def _matches(tokens: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(tokens, pattern).to_numpy(zero_copy_only=False)


def _starts_with(tokens: pa.Array, terms: Sequence[str]) -> np.ndarray:
    return (
        _matches(tokens, f"^(?:{'|'.join(terms).replace(' ', '$')})")
        if terms
        else np.zeros(len(tokens), bool)
    )


def fold(tokens: pa.Array) -> pa.Array:
    """Normalize tokens by lowercasing, decoding leetspeak and removing punctuation: "1d.i.0t!" becomes "idiot"."""
    lowered = pc.utf8_lower(tokens)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(is_non_alpha), r"^[^\pL\pN$@]+|[^\pL\pM\pN]+$|^\PL+$", ""
    )
    for symbol, letter in _LEETSPEAK_MAP.items():
        cleaned = pc.replace_substring(cleaned, symbol, letter)
    return pc.replace_with_mask(
        lowered, is_non_alpha, pc.replace_substring_regex(cleaned, r"[^\pL\pM]+", "")
    )


def distinct_words(texts: pa.Array) -> list:
    """Return a single column containing the distinct normalized words of each text."""
    words = Words(texts, _SEPARATORS)
    normalized = fold(words.vocabulary).dictionary_encode()
    text_ids, word_ids, _ = count_distinct_pairs(
        words.text_numbers, normalized.indices.to_numpy()[words.ids]
    )
    return [to_list_array(text_ids, normalized.dictionary.take(word_ids), len(texts))]


def measure(learnt_terms: Sequence[str], texts: pa.Array) -> list:
    """Return a single column containing each text's ``FEATURES`` vector, all zeros if the text has no words."""
    words = Words(texts, _SEPARATORS)
    raw_tokens = words.vocabulary
    normalized = fold(words.vocabulary)
    is_common = _starts_with(normalized, COMMON_INSULTS)
    is_learnt = _starts_with(normalized, learnt_terms)
    is_pronoun = pc.is_in(normalized, pa.array(SECOND_PERSON)).to_numpy(
        zero_copy_only=False
    )
    insults = np.flatnonzero((is_common | is_learnt)[words.ids])
    pronouns = np.flatnonzero(is_pronoun[words.ids])
    text_ids = words.text_numbers[insults]

    # Offset each text by the proximity window so that a pronoun never counts towards an insult in another text.
    insult_pos, pronoun_pos = (
        pos + words.text_numbers[pos] * _PROXIMITY_WORDS for pos in (insults, pronouns)
    )
    pronoun_pos = np.concatenate([[-np.inf], pronoun_pos, [np.inf]])
    next_idx = np.searchsorted(pronoun_pos, insult_pos)
    distances = np.maximum(
        np.minimum(
            pronoun_pos[next_idx] - insult_pos, insult_pos - pronoun_pos[next_idx - 1]
        ),
        1,
    )
    insult_ids = (
        normalized.take(words.ids[insults]).dictionary_encode().indices.to_numpy()
    )

    def match_rate(vocab_mask: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_mask[words.ids], words.bounds) / np.maximum(
            words.counts, 1
        )

    columns = {
        "insults": np.bincount(text_ids, minlength=len(texts)),
        "distinct_insults": np.bincount(
            count_distinct_pairs(text_ids, insult_ids)[0], minlength=len(texts)
        ),
        "insult_density": match_rate(is_common | is_learnt),
        "common_insult_density": match_rate(is_common),
        "learnt_insult_density": match_rate(is_learnt),
        "second_person_proximity": np.bincount(
            text_ids, (distances <= _PROXIMITY_WORDS) / distances, len(texts)
        ),
        "capitals_rate": match_rate(
            pc.utf8_is_upper(raw_tokens).to_numpy(zero_copy_only=False)
        ),
        "exclamation_rate": match_rate(_matches(raw_tokens, "[!?]$")),
        "repeated_mark_rate": match_rate(_matches(raw_tokens, "[[:punct:]]{3}$")),
        "obfuscation_rate": match_rate(
            _matches(raw_tokens, r"[A-Za-z][013457@$!*]+[A-Za-z]|^(?:[A-Za-z][._-]){3}")
        ),
    }
    matrix = np.column_stack([columns[name] for name in FEATURES])
    return [
        to_list_array(
            np.repeat(np.arange(len(texts)), len(FEATURES)), matrix.ravel(), len(texts)
        )
    ]
