"""Which words language detection finds."""

from vaultline.llm.language import find_words


def test_numerals_part_words_and_do_not_belong_to_them():
    assert find_words("Été½x Ⅷa²b c_d 4e ⅷ 𐅀f") == ["été", "x", "a", "b", "c", "d", "e", "f"]
    assert find_words("Plain Words, no numerals") == ["plain", "words", "no", "numerals"]
