"""The helpers for the work inside tasks."""

import pyarrow as pa
import pytest

from rowmend.llm.arrays import split_words


@pytest.mark.parametrize("ascii_only", [False, True])
def test_the_words_of_a_text_do_not_depend_on_the_memory_after_it(ascii_only):
    # The byte after the text is made up to be no UTF-8.
    words = split_words(
        pa.array([b"a b ", b"\x80"]).view(pa.string())[:1], ascii_only=ascii_only
    )
    assert words.distinct.take(words.codes).to_pylist() == ["a", "b"]
