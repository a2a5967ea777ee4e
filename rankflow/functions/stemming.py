"""English Snowball (Porter2) stemmer, using the classic rules from before version 3."""

from __future__ import annotations

import re

# Word lists and suffix tables from the published algorithm. An uppercase Y marks a y used as a consonant.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
DOUBLE_CONSONANTS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
MAX_SUFFIX_LENGTH = 7

VOWEL = re.compile("[aeiouy]")
CONSONANT_Y = re.compile("(^|[aeiouy])y")
SYLLABLE = re.compile("[aeiouy][^aeiouy]")
FIRST_SYLLABLE = re.compile("^(?:gener|commun|arsen)|[aeiouy][^aeiouy]")
SHORT_ENDING = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])\Z")
POSSESSIVE = re.compile(r"'(?:s'?)?\Z")
VERB_ENDING = re.compile(r"(eed|ed|ing)(?:ly)?\Z")
FINAL_Y = re.compile(r"(?<=.[^aeiouy])[yY]\Z")


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Characters outside a-z are treated as consonants."""
    if len(word) < 3 or word in INVARIANT_WORDS:
        return word
    if word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[word]
    word = CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1 = _find_match_end(FIRST_SYLLABLE, word, 0)
    r2 = _find_match_end(SYLLABLE, word, r1)
    word = _strip_plural_suffix(POSSESSIVE.sub("", word))
    if word not in INVARIANT_SINGULARS:
        word = FINAL_Y.sub("i", _strip_verb_suffix(word, r1))
        word = _replace_suffix(word, STEP_2_SUFFIXES, r1)
        word = _replace_suffix(
            word, STEP_3_SUFFIXES, r2 if word.endswith("ative") else r1
        )
        word = _replace_suffix(word, STEP_4_SUFFIXES, r2)
        word = _strip_final_e_or_l(word, r1, r2)
    return word.replace("Y", "y")


def _find_match_end(pattern: re.Pattern, word: str, start: int) -> int:
    match = pattern.search(word, start)
    return match.end() if match else len(word)


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    suffix_match = VERB_ENDING.search(word)
    if not suffix_match:
        return word
    root = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return root + "ee" if len(root) >= r1 else word
    if not VOWEL.search(root):
        return word
    if root.endswith(DOUBLE_CONSONANTS):
        return root[:-1]
    is_short = len(root) == r1 and SHORT_ENDING.search(root)
    return root + "e" if is_short or root.endswith(("at", "bl", "iz")) else root


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace only the longest matching suffix, provided it starts at or after ``region_start``."""
    for start in range(max(len(word) - MAX_SUFFIX_LENGTH, 0), len(word)):
        suffix = word[start:]
        if suffix in replacements:
            can_replace = start >= region_start and (
                suffix not in REQUIRED_PRECEDING_LETTERS
                or word[start - 1] in REQUIRED_PRECEDING_LETTERS[suffix]
            )
            return word[:start] + replacements[suffix] if can_replace else word
    return word


def _strip_final_e_or_l(word: str, r1: int, r2: int) -> str:
    root = word[:-1]
    if word.endswith(("e", "ll")) and len(root) >= r2:
        return root
    if word.endswith("e") and len(root) >= r1 and not SHORT_ENDING.search(root):
        return root
    return word
