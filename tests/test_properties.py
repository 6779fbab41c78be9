"""Properties of the index and the recommender on generated histories:
they equal the plain-Python definition, disjoint histories' counts add up,
results do not depend on partitioning or row order, and every request gets
at most three distinct tags in name order."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from tagsmith.operators import index as ix
from tagsmith.operators import recommend as rec

# Generated words mix stop words, case variants, punctuation, empty strings
# and non-ASCII letters; all of it is made up for the test.
WORDS = st.sampled_from(["java", "Java", "JAVA", "list", "sort", "the", "a", "to", "?", ".", "",
                         "stream?", "Straße", "ΟΔΟΣ", "İx", "map,", "of"])
TAGS = st.sampled_from(["java", "python", "list", "", "Java", " c#", "c++", "sorting"])
TITLES = st.one_of(st.none(), st.lists(WORDS, max_size=6).map(" ".join),
                   st.sampled_from(["", "   ", " lead", "trail  "]))
TAG_STRINGS = st.one_of(st.none(), st.lists(TAGS, max_size=4).map("|".join))
HISTORY = st.lists(st.tuples(TITLES, TAG_STRINGS), max_size=25)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, parts=3):
    data = [(i, t, g) for i, (t, g) in enumerate(rows)]
    return spark.createDataFrame(data, "id bigint, title string, tags string").repartition(parts)


@SETTINGS
@given(history=HISTORY, other=HISTORY)
def test_counts_match_definition_and_add_up(spark, history, other):
    counts = {(r.keyword, r.tag): r.cnt for r in ix.keyword_tag_counts(frame(spark, history)).collect()}
    assert counts == brute.counts(history)
    merged = ix.merge_counts(ix.keyword_tag_counts(frame(spark, history)),
                             ix.keyword_tag_counts(frame(spark, other, 2)))
    assert {(r.keyword, r.tag): r.cnt for r in merged.collect()} == brute.counts(history + other)


@SETTINGS
@given(history=HISTORY, titles=st.lists(TITLES.filter(lambda t: t is not None), max_size=8),
       parts=st.integers(min_value=1, max_value=4))
def test_recommendations_match_definition(spark, history, titles, parts):
    counts = ix.keyword_tag_counts(frame(spark, history, parts))
    idx = brute.by_keyword(brute.counts(history))
    reqs = spark.createDataFrame(list(enumerate(titles)), "request_id bigint, title string")
    got = {r.request_id: r.tags for r in rec.recommend(reqs.repartition(parts), counts).collect()}
    assert got == {i: brute.recommend(t, idx) for i, t in enumerate(titles)}
    for tags in got.values():
        assert len(tags) <= 3 and len(set(tags)) == len(tags)
        assert tags == sorted(tags, key=lambda s: s.encode("utf-8"))


@SETTINGS
@given(history=HISTORY, titles=st.lists(TITLES.filter(lambda t: t is not None), max_size=8),
       named=st.lists(TAGS, max_size=3, unique=True))
def test_an_index_in_many_blocks_scores_alike(spark, history, titles, named):
    counts = ix.keyword_tag_counts(frame(spark, history))
    idx = brute.by_keyword(brute.counts(history))
    reqs = spark.createDataFrame([(i, t, named) for i, t in enumerate(titles)],
                                 "request_id bigint, title string, named array<string>")
    exp = {(i, tag): s for i, t in enumerate(titles) for tag, s in brute.scores(t, idx).items()}
    scores = rec.request_scores(reqs.drop("named"), counts, block_pairs=3)
    assert {(r.request_id, r.tag): r.score for r in scores.collect() if r.tag is not None} == exp
    assert {r.request_id for r in scores.collect()} == set(range(len(titles)))
    some = [r for r in rec.request_scores(reqs, counts, 1, block_pairs=3).collect() if r.tag is not None]
    got = {(r.request_id, r.tag): r.score for r in some}
    assert len(got) == len(some) and got.items() <= exp.items()
    assert {p for p in exp if p[1] in named} <= got.keys()
    for i in range(len(titles)):
        others = [(-s, tag.encode("utf-8"), tag) for (n, tag), s in exp.items() if n == i and tag not in named]
        assert not others or (i, min(others)[2]) in got
