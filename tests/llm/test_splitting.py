import regex
from hypothesis import given
from hypothesis import strategies as st

from apronlake.llm.splitting import SPLIT_PATTERN, make_word_splitter

split = make_word_splitter()


def test_split_matches_regex_for_basic_multilingual_plane():
    text = "".join(
        f"a{char}1{char}!{char}  {char}" for char in map(chr, range(0x10000))
    )
    assert split(text) == regex.findall(SPLIT_PATTERN, text)


@given(st.text() | st.text("'stl é1²!-]\n\x1c\x85 😀𝒜"))
def test_split_matches_regex_for_arbitrary_text(text):
    assert split(text) == regex.findall(SPLIT_PATTERN, text)


def test_supports_custom_split_pattern():
    assert make_word_splitter(r"\p{N}{1,3}|\P{N}+")("é12345") == ["é", "123", "45"]
