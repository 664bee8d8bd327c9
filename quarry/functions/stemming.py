"""English stems by the Snowball English algorithm (Porter2).

Endings are looked up longest first. An ending counts only if it lies in a region of the
word: the first region starts after the first consonant that follows a vowel, the second
is the same again within the first. A ``y`` that acts as a consonant is written ``Y`` while
the rules run.
"""

from __future__ import annotations

import re
from functools import lru_cache

# Words with a stem of their own, and words that stay as they are.
SPECIAL_STEMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words that stay as they are once a plural s is gone.
WHOLE_WORDS = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}

# Endings and what replaces them in the first region.
DERIVED_ENDINGS = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
    "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}
FURTHER_ENDINGS = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
    "ical": "ic", "ful": "", "ness": "", "ative": "",
}
# Endings dropped in the second region.
DROPPED_ENDINGS = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
                   "ent", "ism", "ate", "iti", "ous", "ive", "ize", "ion"]

_FIRST_REGION = re.compile(r"gener|commun|arsen|.*?[aeiouy][^aeiouy]")
_NEXT_REGION = re.compile(r".*?[aeiouy][^aeiouy]")
_SHORT_SYLLABLE = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")
_VOWEL = re.compile("[aeiouy]")


def _longest(endings) -> re.Pattern:
    return re.compile("(?:" + "|".join(sorted(endings, key=len, reverse=True)) + r")\Z")


_DERIVED, _FURTHER, _DROPPED = map(_longest, (DERIVED_ENDINGS, FURTHER_ENDINGS, DROPPED_ENDINGS))
_PAST = _longest(["eed", "eedly", "ed", "edly", "ing", "ingly"])


def _regions(word: str) -> tuple[int, int]:
    """Where the first and the second region of the word start."""
    first = _FIRST_REGION.match(word)
    if not first:
        return len(word), len(word)
    second = _NEXT_REGION.match(word, first.end())
    return first.end(), second.end() if second else len(word)


def _without_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("s") and not word.endswith(("us", "ss")) and _VOWEL.search(word[:-2]):
        return word[:-1]
    return word


def _without_past(word: str, first: int) -> str:
    """The word without -ed or -ing, with the e or single consonant it had before them."""
    ending = _PAST.search(word)
    if not ending:
        return word
    rest = word[:ending.start()]
    if ending[0].startswith("eed"):
        return rest + "ee" if ending.start() >= first else word
    if not _VOWEL.search(rest):
        return word
    if rest.endswith(("at", "bl", "iz")):
        return rest + "e"
    if rest.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return rest[:-1]
    return rest + "e" if first >= len(rest) and _SHORT_SYLLABLE.search(rest) else rest


@lru_cache(maxsize=200_000)
def english_stem(word: str) -> str:
    """Stem of a lower-case word; words of one or two letters stay as they are."""
    if len(word) < 3:
        return word
    if word in SPECIAL_STEMS:
        return SPECIAL_STEMS[word]
    word = re.sub(r"(^|[aeiouy])y", r"\1Y", re.sub(r"^'|'(?:s'?)?\Z", "", word))
    first, second = _regions(word)
    word = _without_plural(word)
    if word in WHOLE_WORDS:
        return word
    word = _without_past(word, first)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"

    ending = _DERIVED.search(word)
    if ending and ending.start() >= first:
        before = word[:ending.start()]
        if not (ending[0] == "li" and before[-1:] not in set("cdeghkmnrt")
                or ending[0] == "ogi" and before[-1:] != "l"):
            word = before + DERIVED_ENDINGS[ending[0]]
    ending = _FURTHER.search(word)
    if ending and ending.start() >= (second if ending[0] == "ative" else first):
        word = word[:ending.start()] + FURTHER_ENDINGS[ending[0]]
    ending = _DROPPED.search(word)
    if ending and ending.start() >= second and (
            ending[0] != "ion" or word[:ending.start()].endswith(("s", "t"))):
        word = word[:ending.start()]

    last = len(word) - 1
    if word.endswith("e") and (last >= second or last >= first and not _SHORT_SYLLABLE.search(word[:-1])):
        word = word[:-1]
    elif word.endswith("ll") and last >= second:
        word = word[:-1]
    return word.lower()


def stem_words(text: str | None) -> str | None:
    """The text with each word between single spaces replaced by its stem."""
    return None if text is None else " ".join(map(english_stem, text.split(" ")))
