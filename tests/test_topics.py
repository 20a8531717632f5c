"""Laws of the topic jobs: shares, equal texts, and posts of one topic that are more alike than others."""

from collections import defaultdict

import numpy as np
import pytest
from flock.plans import jobs


@pytest.fixture(scope="module")
def model(spark, sf001):
    return jobs._topic_model(spark, sf001)


def test_weekly_counts_add_up(spark, odd):
    rows = jobs.weekly_topic_sentiment(spark, odd).collect()
    weeks = defaultdict(list)
    for r in rows:
        weeks[r.week].append(r)
        assert r.n_positive + r.n_negative + r.n_neutral == r.n_posts and (r.mean_score is None) == (r.n_posts == 0)
    assert all(sorted(r.topic for r in w) == [0, 1, 2] and w[0].week.weekday() == 0 for w in weeks.values())
    dated = jobs.merge_post_snapshots(spark, odd).filter("tweet is not null and date is not null").count()
    assert 0.9 * dated < sum(r.n_posts for r in rows) <= dated


def plain_coherence(words, docs):
    pairs = [(a, b) for i, a in enumerate(words) for b in words[i + 1:]]
    return np.mean([np.log((sum(a in d and b in d for d in docs) + 1) / sum(a in d for d in docs)) for a, b in pairs]) if pairs else None


def test_models_of_several_sizes(spark, odd):
    rows = jobs.compare_topic_counts(spark, odd, (2, 4)).collect()
    assert sorted((r.k, r.topic) for r in rows) == [(2, 0), (2, 1), (4, 0), (4, 1), (4, 2), (4, 3)]
    docs = [set(r.final) for r in jobs.concat_features(spark, odd).collect()]
    for r in rows:
        assert len(set(r.words)) == 15 and r.coherence == pytest.approx(plain_coherence(r.words, docs))
