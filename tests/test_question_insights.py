"""Duplicates, tag reviews, bursts, communities, corrections, visits and accuracy over
time, against plain-Python restatements."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import brute
from table_folders import data_dirs
from tagsmith.operators import authors, bursts, communities, duplicates, review
from tagsmith.operators.sessions import session_visits
from tagsmith.plans import history_jobs, recommend_jobs

DIRS = data_dirs()
needs_tables = pytest.mark.skipif(not DIRS, reason="TEST_DATA_DIR is not set")


def tag_set(tags):
    return {t for t in (tags or "").split("|") if t}


def ranked(scores):
    return sorted(scores, key=lambda t: (-scores[t], t.encode()))[:3]


def scores_of(title, index):
    out = Counter()
    for word in brute.request_keywords(title):
        out.update(index.get(word, {}))
    return out


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_session_visits(spark, tables, d):
    edited, asked = {e["request_id"] for e in tables(d, "tag_edits")}, defaultdict(list)
    for r in tables(d, "requests"):
        m = brute.decode(r["value"])
        if m["error"] is None and m["sid"] is not None:
            asked[m["sid"]].append((r["broker_ts"], r["request_id"], m["title"]))
    expected = {}
    for sid, rows in asked.items():
        rows.sort()
        visit = []
        for row, after in zip(rows, [*rows[1:], None], strict=True):
            visit.append(row)
            if after is None or after[0] - row[0] > timedelta(minutes=30):
                expected[sid, visit[0][0]] = (row[0], len(visit), len({v[2] for v in visit}), sum(v[1] in edited for v in visit))
                visit = []
    found = recommend_jobs.session_visits(spark, d).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1].replace(tzinfo=None)): (r[2].replace(tzinfo=None), *r[3:]) for r in found} == {
        (s, t.replace(tzinfo=None)): (v[0].replace(tzinfo=None), *v[1:]) for (s, t), v in expected.items()}


def test_visit_borders(spark):
    """Made-up requests: a pause of just 30 minutes, one longer by a microsecond, and a
    visit across hours without any request that starts one."""
    at = datetime(2020, 1, 1, 23, 10)
    times = [at]
    for pause in [30 * 60e6, 30 * 60e6 + 1, *[29 * 60e6] * 6]:
        times.append(times[-1] + timedelta(microseconds=pause))
    rows = [(k, "s", None if k % 2 else "t", t) for k, t in enumerate(times)]
    requests = spark.createDataFrame(rows, "request_id long, sid string, title string, broker_ts timestamp")
    found = sorted(session_visits(requests, requests.where("request_id < 2").union(requests.where("request_id = 0"))).collect())
    assert [tuple(r)[1:] for r in found] == [(times[0], times[1], 2, 1, 2), (times[2], times[-1], 7, 1, 0)]


def edits(word):
    """Everything one edit away, over the letters given."""
    return lambda other: (len(word) == len(other) and sum(a != b for a, b in zip(word, other, strict=True)) == 1) or any(
        abs(len(x) - len(y)) == 1 and any(x == y[:k] + y[k + 1:] for k in range(len(y))) for x, y in ((word, other), (other, word)))


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_correct_unknown_keywords(spark, tables, d):
    total = Counter()
    for (word, _), n in brute.counts((q["title"], q["tags"]) for q in tables(d, "questions")).items():
        total[word] += n
    asked = Counter(w for r in tables(d, "requests") for m in [brute.decode(r["value"])] if m["error"] is None
                    for w in brute.request_keywords(m["title"]))
    lengths = defaultdict(list)
    for word in total:
        lengths[len(word)].append(word)
    expected = {}
    for word, n in asked.items():
        if word and word not in total:
            near = [k for size in range(len(word) - 1, len(word) + 2) for k in lengths[size] if k and edits(word)(k)]
            if near:
                expected[word] = min(near, key=lambda k: (-total[k], k.encode())), len(near), n
    found = recommend_jobs.correct_unknown_keywords(spark, d).collect()
    assert len(found) == len(expected)
    assert {r.keyword: tuple(r)[1:] for r in found} == expected


def expected_duplicates(questions):
    """questions: (id, created, keyword set) -> id: (earlier id, similarity)."""
    out, before = {}, []
    for q in sorted(questions, key=lambda q: (q[1], q[0])):
        best = max(((len(q[2] & e[2]) / len(q[2] | e[2]), -k) for k, e in enumerate(before)
                    if 5 * len(q[2] & e[2]) >= 4 * len(q[2] | e[2])), default=None)
        if best:
            out[q[0]] = before[-best[1]][0], best[0]
        before.append(q)
    return out


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_mark_duplicate_questions(spark, tables, d):
    current = brute.current_rows(tables(d, "questions")).values()
    sets = [(q["id"], q["creation_date"], set(brute.title_keywords(q["title"])) - {""}) for q in current if q["title"] is not None]
    found = history_jobs.mark_duplicate_questions(spark, d).collect()
    assert {r.id: tuple(r)[1:] for r in found} == expected_duplicates([s for s in sets if s[2]])
    assert len({r.id for r in found}) == len(found)


def test_duplicates_at_the_limit(spark):
    """Made-up titles of few words, so that many share just four of five."""
    import random
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices("b c d e f g h".split(), k=rng.randint(1, 12))), datetime(2020, 1, 1 + k % 9)) for k in range(300)]
    found = duplicates.mark_duplicates(spark.createDataFrame(rows, "id long, title string, creation_date timestamp")).collect()
    assert {r.id: tuple(r)[1:] for r in found} == expected_duplicates([(i, t, set(w.split())) for i, w, t in rows])


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_review_question_tags(spark, tables, d):
    rows = tables(d, "questions")
    index, own = brute.by_keyword(brute.counts((q["title"], q["tags"]) for q in rows)), defaultdict(list)
    for q in rows:
        own[q["id"]].append((q["title"], q["tags"]))
    expected = {}
    for q in brute.current_rows(rows).values():
        tags = tag_set(q["tags"])
        if q["title"] is not None and tags:
            scores = scores_of(q["title"], index)
            scores.subtract(scores_of(q["title"], brute.by_keyword(brute.counts(own[q["id"]]))))
            scores = {t: n for t, n in scores.items() if n > 0}
            best = ranked(scores)
            if best and not tags & set(best):
                expected[q["id"]] = (q["title"], sorted(tags, key=str.encode), sorted(best, key=str.encode),
                                     max((scores.get(t, 0) for t in tags)), scores[best[0]])
    found = history_jobs.review_question_tags(spark, d).collect()
    assert len(found) == len(expected)
    assert {r.id: tuple(r)[1:] for r in found} == expected


def test_past_scores_keep_matches_inside_tasks(spark):
    # Invented questions: each minute one, some at the same time.
    words, tags = ["sort", "list", "map", "", "Ärger"], ["c", "java", "C", "c++", ""]
    rows = [(i, f"{words[i % 5]} {words[i * i % 5]} {words[i % 3]}", f"{tags[i % 4]}|{tags[i % 5]}",
             datetime(2010, 1, 1) + timedelta(minutes=i // 3)) for i in range(120)]
    asked = spark.createDataFrame(rows, "request_id long, title string, tags string, created timestamp").drop("tags")
    history = spark.createDataFrame(rows, "id long, title string, tags string, created timestamp")
    scores = review.past_scores(asked, history, 3, period_rows=5, cells=10)
    assert "Join" not in scores._sc._jvm.PythonSQLUtils.explainString(scores._jdf.queryExecution(), "simple")
    found = defaultdict(dict)
    for r in scores.collect():
        found[r.request_id][r.tag] = r.score
    for i, title, _, created in rows:
        index = defaultdict(Counter)
        for (word, tag), n in brute.counts([r[1:3] for r in rows if r[3] < created]).items():
            index[word][tag] += n
        expected = scores_of(title, index)
        assert ranked(found[i]) == ranked(expected)
        assert found[i].items() <= dict(expected).items()


def expected_bursts(months, tags):
    """months: [(month, n)]; tags: tag -> {month: r} -> {(tag, first): (last, questions)}."""
    out = {}
    for tag, r in tags.items():
        p = sum(r.values()) / sum(n for _, n in months)
        if p >= 0.5:
            continue
        cost = [[-(r.get(m, 0) * math.log(q) + (n - r.get(m, 0)) * math.log(1 - q)) for q in (p, 2 * p)] for m, n in months]
        best = {0: (0.0, 0, "")}  # state to cost, bursts and states so far
        for normal, burst in cost:
            enter = min((c + (math.log(len(months)) if s == 0 else 0), b, path) for s, (c, b, path) in best.items())
            back = min(best.values())
            best = {0: (back[0] + normal, back[1], back[2] + "0"), 1: (enter[0] + burst, enter[1] + 1, enter[2] + "1")}
        path, k = min(best.values())[2] + "0", 0
        while (k := path.find("1", k)) >= 0:
            end = path.find("0", k)
            out[tag, months[k][0]] = months[end - 1][0], sum(r.get(m, 0) for m, _ in months[k:end])
            k = end
    return out


def months_between(first, last):
    while first <= last:
        yield first
        first = (first + timedelta(days=31)).replace(day=1)


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_tag_bursts(spark, tables, d):
    n, tags = Counter(), defaultdict(Counter)
    for q in brute.current_rows(tables(d, "questions")).values():
        month = q["creation_date"].date().replace(day=1)
        n[month] += bool(tag_set(q["tags"]))
        for tag in tag_set(q["tags"]):
            tags[tag][month] += 1
    used = [m for m in n if n[m]]
    months = [(m, n[m]) for m in months_between(min(used), max(used))]
    found = history_jobs.tag_bursts(spark, d).collect()
    assert {(r.tag, r.first_month): tuple(r)[2:] for r in found} == expected_bursts(months, tags)


def test_a_planted_burst(spark):
    """Made-up history: one tag on a tenth of all questions, but on most in two months."""
    rows = [(100 * m + k, "b" if k < (60 if m in (4, 5, 11) else 10) else "c|c2|c3" if k < 99 else None, datetime(2020 + m // 12, 1 + m % 12, 3))
            for m in range(16) if m != 9 for k in range(100)]
    found = bursts.tag_bursts(spark.createDataFrame(rows, "id long, tags string, creation_date timestamp")).collect()
    assert sorted(r for r in map(tuple, found) if r[0] == "b") == [
        ("b", date(2020, 5, 1), date(2020, 6, 1), 120), ("b", date(2020, 12, 1), date(2020, 12, 1), 60)]


def greedy_modularity(edges):
    """Join the two groups whose union raises modularity most, until none does."""
    total, degree, links = sum(edges.values()), Counter(), defaultdict(Counter)
    for (a, b), w in edges.items():
        degree[a] += w
        degree[b] += w
        links[a][b] += w
        links[b][a] += w
    value = -sum(k * k for k in degree.values()) / (4 * total * total)
    while True:
        gain, a, b = max(((w / total - degree[a] * degree[b] / (2 * total**2), a, b) for a in links for b, w in links[a].items()
                          if a < b), default=(0, None, None))
        if gain <= 1e-12:
            return value
        value += gain
        degree[a] += degree.pop(b)
        for c, w in links.pop(b).items():
            del links[c][b]
            if c != a:
                links[a][c] += w
                links[c][a] += w


def check_communities(found, edges):
    group = {r.tag: r.community for r in found}
    members, total = defaultdict(set), sum(edges.values())
    for tag, name in group.items():
        members[name].add(tag)
    assert group.keys() == {t for pair in edges for t in pair} and len(found) == len(group)
    assert all(name == min(tags, key=str.encode) for name, tags in members.items())
    assert all(r.size == len(members[r.community]) for r in found)
    inside, degree, near = Counter(), Counter(), defaultdict(set)
    for (a, b), w in edges.items():
        degree[group[a]] += w
        degree[group[b]] += w
        if group[a] == group[b]:
            inside[group[a]] += w
            near[a].add(b)
            near[b].add(a)
    for name, tags in members.items():
        seen, todo = {name}, [name]
        while todo:
            fresh = near[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        assert seen == tags
    value = sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in members)
    assert value >= 0.95 * greedy_modularity(edges)


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_tag_communities(spark, d):
    edges = {(r.tag_a, r.tag_b): r.questions for r in history_jobs.tag_cooccurrence(spark, d).collect()}
    check_communities(history_jobs.tag_communities(spark, d).collect(), edges)


def test_communities_need_few_rounds(spark, monkeypatch):
    # A chain whose links grow: each node is drawn to the next one, not back.
    edges = {(f"{i:03}", f"{i + 1:03}"): round(1000 * 1.06 ** i) for i in range(150)}
    rounds, cut = [], communities.cut_lineage

    def counted(df):
        rounds.append(1)
        assert len(rounds) <= 95
        return cut(df)

    monkeypatch.setattr(communities, "cut_lineage", counted)
    links = spark.createDataFrame([(*pair, n) for pair, n in edges.items()], "src string, dst string, weight long")
    found = communities.communities(links).collect()
    check_communities([Row(tag=r.node, community=r.community, size=r.size) for r in found], edges)


def test_no_communities(spark):
    assert communities.communities(spark.createDataFrame([], "src string, dst string, weight long")).count() == 0


@needs_tables
@pytest.mark.parametrize("d", DIRS)
def test_recommend_for_author(spark, tables, d):
    asked = defaultdict(list)
    for q in brute.current_rows(tables(d, "questions")).values():
        if q["owner_user_id"] is not None and tag_set(q["tags"]):
            asked[q["owner_user_id"]].append((q["creation_date"], q["id"], tag_set(q["tags"])))
    last = {a: max(qs) for a, qs in asked.items() if len(qs) > 1}
    own = {a: Counter(t for q in qs if q != last.get(a) for t in q[2]) for a, qs in asked.items()}
    popular = sum(own.values(), Counter())
    found = {r.owner_user_id: r for r in history_jobs.recommend_for_author(spark, d).collect()}
    assert {a: r.id for a, r in found.items()} == {a: q[1] for a, q in last.items()}
    mine = theirs = 0
    for author, (_, _, actual) in last.items():
        tags = found[author].tags
        assert 1 <= len(tags) == len(set(tags)) <= 3 and all(t in popular for t in tags)
        assert tags[:len(own[author])] == ranked(own[author])[:len(tags)]
        baseline = [*ranked(own[author]), *(t for t in ranked(popular) if t not in own[author])][:3]
        mine, theirs = mine + len(actual & set(tags)) / len(tags), theirs + len(actual & set(baseline)) / len(baseline)
    assert mine / len(last) >= theirs / len(last) - max(0.02, len(last) ** -0.5)


def test_tags_that_go_together(spark):
    """Made-up authors: one has used a single tag, which others use with another."""
    rows = [(1, 1, "b")] + [(k, 2, "b|e") for k in range(2, 5)] + [(k, 3, "d") for k in range(5, 15)]
    questions = spark.createDataFrame(rows, "id long, owner_user_id long, tags string")
    found = authors.recommend_for_authors(questions, questions.where(F.col("owner_user_id") == 1)).collect()
    assert [tuple(r) for r in found] == [(1, ["b", "e", "d"])]
