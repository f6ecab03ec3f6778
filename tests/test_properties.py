"""Properties over generated corpora: merges of any split equal the whole."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexstats.operators import moments as M
from tests.helpers import as_dict, texts

# Short made-up lines over a small alphabet, so that words repeat within and
# across lines; punctuation, brackets and line breaks exercise the text rules.
LINE = st.text(alphabet=st.sampled_from(list("abAB .,-[]\t\n\r'")), max_size=24)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, max_size=12), st.integers(min_value=0, max_value=12))
def test_merge_of_any_split_equals_whole(spark, lines, cut):
    cut = min(cut, len(lines))
    whole = as_dict(M.corpus_word_statistics(texts(spark, lines)))
    parts = [M.corpus_word_statistics(texts(spark, part)) for part in (lines[:cut], lines[cut:])]
    merged = as_dict(M.merge_word_statistics(*parts))
    assert merged == whole
    for para_count, total, squares, mean, _ in whole.values():
        assert 1 <= para_count <= total <= squares and mean >= 1
