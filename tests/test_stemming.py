"""English stems of words whose stems are known."""

from __future__ import annotations

import pytest

from quarry.functions.stemming import english_stem

KNOWN = {
    "happy": "happi", "employment": "employ", "generously": "generous", "cried": "cri", "tied": "tie",
    "dying": "die", "by": "by", "say": "say", "cry": "cri", "gaps": "gap", "gas": "gas", "kiwis": "kiwi",
    "this": "this", "agreed": "agre", "hoping": "hope", "hopping": "hop", "luxuriated": "luxuri",
    "consigned": "consign", "consistency": "consist", "consolatory": "consolatori", "knightly": "knight",
    "relational": "relat", "conditional": "condit", "geology": "geolog", "proceeding": "proceed",
    "general": "general", "generate": "generat", "communication": "communic", "adoption": "adopt",
    "hopefulness": "hope", "rate": "rate", "cease": "ceas", "falling": "fall", "eyes": "eye", "2nd": "2nd",
    "a": "a", "": "",
}


@pytest.mark.parametrize("word", KNOWN)
def test_stem(word):
    assert english_stem(word) == KNOWN[word]
