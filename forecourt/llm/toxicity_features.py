"""The dense features of a text that toxicity is judged by, computed for whole batches inside tasks."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.texts import (
    WordBatch,
    to_numpy_mask,
    lengths_to_offsets,
    count_characters,
    split_words,
)

# Common insults in English, German, French and Spanish.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "dumb",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "scum",
        "stupid",
    ),
    *("arschloch", "depp", "dummkopf", "trottel", "vollidiot"),
    *("abruti", "connard", "crétin", "imbécile", "salaud"),
    *("cabrón", "estúpido", "gilipollas", "idiota", "imbécil"),
)

# Words that address the reader, in the same languages.
SECOND_PERSON = (
    *("u", "ur", "you", "you're", "your", "yours", "yourself"),
    *("dein", "deine", "dich", "dir", "du", "euch"),
    *("ta", "tes", "toi", "ton", "tu", "votre", "vous"),
    *("te", "ti", "tú", "tus", "usted", "vosotros"),
)

# Characters that stand in for letters, and the letters that they look like.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡«»¿‘’“”„…"
REPEATED_VOWEL_PATTERN = "(a)aa+|(e)ee+|(i)ii+|(o)oo+|(u)uu+"
OBFUSCATION_PATTERN = (
    r"\pL[013457!$@*#]+\pL|^[$@]\pL|^(?:\pL[-._]){2}|aaa|eee|iii|ooo|uuu"
)

STEM_LETTERS = 4

# An offensive word is aimed at the reader within this many words of an address, and bursts are counted in this many.
SECOND_PERSON_RADIUS = 4
BURST_RADIUS = 50


@dataclass(frozen=True)
class Lexicon:
    """Offensive words `listed` by hand, `words` and `stems` learnt from labels, and less certain `suspects`."""

    listed: Sequence[str] = INSULTS
    words: Sequence[str] = ()
    stems: Sequence[str] = ()
    suspects: Sequence[str] = ()


def normalize_spellings(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words in lower case without marks around them or disguises such as `1d10t`, and which of them were disguised."""
    bare = pc.utf8_lower(pc.utf8_trim(words, EDGE_PUNCTUATION))
    disguised = pc.match_substring_regex(bare, OBFUSCATION_PATTERN)
    revealed = bare.filter(disguised)
    for character, letter in LEETSPEAK_MAP.items():
        revealed = pc.replace_substring(revealed, character, letter)
    revealed = pc.replace_substring_regex(
        revealed, REPEATED_VOWEL_PATTERN + r"|\PL", r"\1\2\3\4\5"
    )
    return pc.replace_with_mask(bare, disguised, revealed), to_numpy_mask(disguised)


def extract_stems(spellings: pa.Array) -> pa.Array:
    """The beginning of each word, which its inflections share."""
    return pc.utf8_slice_codeunits(spellings, 0, STEM_LETTERS)


def _term_membership_mask(terms: pa.Array, known: Sequence[str]) -> np.ndarray:
    return to_numpy_mask(pc.is_in(terms, pa.array(known, pa.string())))


def _count_flags_within_radius(
    words: WordBatch,
    flags: np.ndarray,
    places: np.ndarray,
    owners: np.ndarray,
    reach: int,
) -> np.ndarray:
    """For some words and the texts that own them, the flagged words of the same text within `reach`."""
    totals = lengths_to_offsets(flags)
    first = np.maximum(places - reach, words.bounds[owners])
    return (
        totals[np.minimum(places + reach + 1, words.bounds[owners + 1])] - totals[first]
    )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Each feature by name, with one value per text. All are zero for a text without words."""
    words = split_words(texts)
    distinct, ids = words.vocabulary()
    spellings, disguised = normalize_spellings(distinct)
    listed = _term_membership_mask(spellings, lexicon.listed)
    learnt = _term_membership_mask(spellings, lexicon.words)
    stemmed = _term_membership_mask(extract_stems(spellings), lexicon.stems)
    suspect = _term_membership_mask(spellings, lexicon.suspects)
    offensive = (listed | learnt)[ids]
    addresses = _term_membership_mask(spellings, SECOND_PERSON)[ids]
    shouted = to_numpy_mask(pc.utf8_is_upper(distinct)) & (
        pc.utf8_length(spellings).to_numpy() > 1
    )

    hits = np.flatnonzero(offensive)
    owners = np.searchsorted(words.bounds, hits, "right") - 1
    burst = np.zeros(len(texts))
    np.maximum.at(
        burst,
        owners,
        _count_flags_within_radius(words, offensive, hits, owners, BURST_RADIUS),
    )
    aimed = (
        _count_flags_within_radius(words, addresses, hits, owners, SECOND_PERSON_RADIUS)
        > 0
    )
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(words.starts[words.bounds]), 1)

    def share_of_words(flags: np.ndarray) -> np.ndarray:
        return words.count_per_text(flags) / n_words

    return {
        "offensive_density": share_of_words(offensive),
        "listed_density": share_of_words(listed[ids]),
        "density_with_stems": share_of_words(offensive | stemmed[ids]),
        "density_with_suspects": share_of_words(offensive | suspect[ids]),
        "offensive_burst": burst,
        "second_person_rate": share_of_words(addresses),
        "aimed_density": np.bincount(owners[aimed], minlength=len(texts)) / n_words,
        "capitals_rate": count_characters(words, string.ascii_uppercase.encode())
        / n_bytes,
        "shouted_rate": share_of_words(shouted[ids]),
        "exclamation_rate": count_characters(words, b"!?") / n_words,
        "punctuation_rate": count_characters(words, string.punctuation.encode())
        / n_bytes,
        "obfuscation_rate": share_of_words(disguised[ids]),
        "obfuscated_offensive_density": share_of_words(disguised[ids] & offensive),
    }
