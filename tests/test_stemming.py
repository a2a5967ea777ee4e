"""Tests for the stemmer, using word/stem pairs from the algorithm's published description and rules."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankflow.functions.stemming import stem

WORD_STEM_PAIRS = """
    consigned:consign consignment:consign consistency:consist consistently:consist consolation:consol
    consolatory:consolatori consoles:consol consolidating:consolid consolingly:consol consonant:conson
    conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constables:constabl constancy:constanc
    knackeries:knackeri knaves:knave knavish:knavish kneaded:knead kneeling:kneel knees:knee knell:knell
    knightly:knight knitting:knit knives:knive knockers:knocker
    caresses:caress ties:tie cries:cri gas:gas this:this gaps:gap kiwis:kiwi bus:bus dog's:dog dogs':dog 'tis:tis
    agreed:agre feed:feed bled:bled sing:sing luxuriated:luxuri hopping:hop hoping:hope sized:size added:ad
    cry:cri by:by say:say saying:say yelling:yell boys:boy enjoying:enjoy
    relational:relat conditional:condit rational:ration digitizer:digit hopefulness:hope sensibility:sensibl
    analogy:analog pedagogy:pedagogi formative:format demonstrative:demonstr electrical:electr goodness:good
    adoption:adopt opinion:opinion replacement:replac cement:cement controlling:control rolling:roll
    generously:generous generate:generat communism:communism arsenal:arsenal universal:univers
    skies:sky dying:die news:news only:onli innings:inning proceeds:proceed proceeding:proceed
"""


@pytest.mark.parametrize("pair", WORD_STEM_PAIRS.split())
def test_known_stems(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


@given(st.text("aeiybdglnst'é,1", max_size=12))
def test_stem_is_never_longer_than_input(word):
    assert len(stem(word)) <= len(word)
    assert "Y" not in stem(word)
