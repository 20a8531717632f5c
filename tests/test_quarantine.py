"""The quarantine counts against a plain Python pass over the odd tables."""

import collections
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flock.functions.text import clean_text
from tests.conftest import one_col

DATE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", re.ASCII)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab #@1!â \n.,_-RTh:/")),
                                               max_size=30)), min_size=1, max_size=8))
def test_clean_text_shape(spark, texts):
    got = [r[0] for r in one_col(spark, texts).select(clean_text(F.col("v"))).collect()]
    for t, g in zip(texts, got):
        if t is None:
            assert g is None
        else:
            assert g == g.strip(" ") and "  " not in g and not any(c.isdigit() for c in g)
            assert g == g.lower()
