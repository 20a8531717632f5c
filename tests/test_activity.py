"""Author activity against a plain Python pass over the routed and scored posts."""

from collections import defaultdict

from flock.plans import jobs


def test_author_activity_equals_python(spark, odd):
    current = jobs.merge_post_snapshots(spark, odd).select("id", "user_id", "date", "tweet").collect()
    scores = {r.id: r.sentiment_score for r in jobs.lexicon_sentiment(spark, odd).collect()}
    terms = defaultdict(set)
    for r in jobs.route_posts_to_terms(spark, odd).select("id", "term").collect():
        terms[r.id].add(r.term)
    days = defaultdict(list)
    for r in current:
        if r.user_id is not None and r.date is not None:
            days[r.user_id, r.date.date()].append(r)
    got = {(r.user_id, r.day): r for r in jobs.author_activity(spark, odd).collect()}
    assert got.keys() == days.keys()
    for key, posts in days.items():
        row, known = got[key], [scores[p.id] for p in posts if p.tweet is not None]
        assert row.n_posts == len(posts) and row.n_terms == len(set().union(*(terms[p.id] for p in posts)))
        assert (row.mean_score is None) == (not known)
        assert not known or abs(row.mean_score - sum(known) / len(known)) < 1e-9
