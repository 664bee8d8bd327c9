"""Text expressions: word extraction, cleaning and stop-word removal, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's standard English stop-word list (StopWordsRemover, "english"), in its own order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
    "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
]

# Mentions, links and every run of characters other than ASCII letters and digits,
# tried in this order at each position; each match becomes one space.
# A mention or link ends at any Unicode white space.
_VISIBLE = r"[^\s\x1c-\x1f" + "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
CLEANING_PATTERN = f"@{_VISIBLE}+|https?:{_VISIBLE}+|http?:{_VISIBLE}|[^A-Za-z0-9]+"


def stop_words_with_fragments(words: list[str] = ENGLISH_STOP_WORDS) -> list[str]:
    """The list plus the pieces of each entry split at its apostrophe ("didn't" adds
    "didn" and "t"), since cleaning turns apostrophes into separators."""
    out = list(words)
    seen = set(out)
    for w in words:
        for piece in w.split("'"):
            if piece and piece not in seen:
                seen.add(piece)
                out.append(piece)
    return out


def clean_text(c: str | Column, stop_words: list[str] | None = None) -> Column:
    """Lower-case, blank out mentions, links and punctuation, trim, drop stop words.

    Null text is treated as empty. Words are the non-empty pieces between spaces;
    the kept words are joined by single spaces, in order, repeats kept.
    """
    stop = stop_words_with_fragments() if stop_words is None else stop_words
    text = F.col(c) if isinstance(c, str) else c
    blanked = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                                      CLEANING_PATTERN, " "))
    words = F.filter(F.split(blanked, " "),
                     lambda w: (w != "") & ~w.isin(stop))
    return F.array_join(words, " ")
