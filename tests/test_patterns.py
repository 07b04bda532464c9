import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.patterns import required_literals


def test_reads_structure():
    cases = {"Al": ["Al"], "St. X": ["St"], "Jo(hn|an) Smith": [" Smith"], "(Ann|Bob)a?": ["Ann", "Bob"], "[Jj]ohn": ["ohn"],
             "colou?r": ["colo"], "ab+c": ["ab"], "a{0,2}bc": ["bc"], "(ab){2}": ["ab"], r"J\. R\.": ["J. R."], "x|y.*": ["x", "y"],
             ".*": [], "a*": [], "a|.*": [], "[A-Z]": [], "(?i)abc": [], r"\Qa.b\E": [], "(?:xyz)+": ["xyz"], "^Al$": ["Al"],
             r"\d+ films": [" films"], "((a|b)c|d)e": ["e"], "": [], "a||b": []}
    assert {p: required_literals(p) for p in cases} == cases


_atoms = st.sampled_from(["a", "b", "c", "ab", ".", "[ab]", "[^a]", "(a|bc)", "(?:b|c*)", "(ab)?", r"\.", "^", "$"])
_pattern = st.lists(st.tuples(_atoms, st.sampled_from(["", "", "", "?", "*", "+", "{2}", "{0,1}", "+?"])), max_size=5).map(
    lambda parts: "".join(a + q for a, q in parts if not (a in "^$" and q)))


@settings(max_examples=400, deadline=None)
@given(st.lists(_pattern, min_size=1, max_size=3).map("|".join), st.text("abc.", max_size=8))
def test_every_match_holds_a_literal(pattern, text):
    try:
        found = re.search(pattern, text)
    except re.error:
        return
    literals = required_literals(pattern)
    if found and literals:
        assert any(x in found[0] for x in literals)
