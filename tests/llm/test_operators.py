"""Every corpus operator against a plain-Python version, on small rows made up
for the tests: nulls, empty texts, repeated rows, ties, empty tables and extra
columns whose names an operator uses itself."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tagsmith.llm import (byte_pairs, exact_dedup, language_model, mixing, neighbours, passages, quality, simhash,
                          token_files, toxicity)

DOCS = ("doc_id long, text string, source string, ids array<int>, digest string, fingerprint long, bucket int, "
        "size int, n int")


def made_up_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé  \n'1!") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    shared = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(6)]
    texts: list[str | None] = [None, "", " ", "x" * 300, "ab" * 120, "ab" * 121, " \t\n ", "A", "a", "\0" * 60]
    while len(texts) < n:
        part = rng.choice(shared)
        at = rng.randrange(len(part))
        texts.append(rng.choice([rng.choice(shared), " ".join(rng.choices(words, k=rng.randint(1, 40))),
                                 part[at:at + 150] + rng.choice(words) + rng.choice(shared)]))
    return texts


def table(spark, texts, sources=("s",)):
    rows = [(i * 7919 % 10007, t, sources[i % len(sources)], [1], "d", 1, 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, made_up_texts(150, 1), (None, "b", "a", "é", "Z")).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: (r.text or "").encode() for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def without_repeats(texts: dict[int, bytes]) -> dict[int, bytes]:
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        starts = [p for p in range(len(text) - 49) if first.get(text[p:p + 50], i) < i]
        gone = {p + k for p in starts for k in range(50)}
        out[i] = bytes(b for p, b in enumerate(text) if p not in gone)
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    return out


def test_repeated_passages(spark, docs, texts, empty):
    found = by_id(passages.remove_repeated_passages(docs))
    assert {i: bytes(r.kept) for i, r in found.items()} == without_repeats(texts)
    for i, row in found.items():
        rest, at = b"", 0
        for span in row.spans:
            assert at < span.start or at == span.start == 0
            rest, at = rest + texts[i][at:span.start], span.end
        assert rest + texts[i][at:] == bytes(row.kept)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_merge_of_sorted_runs():
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 2, (700, passages.SUFFIX)).astype(np.uint8)
    rows[:, 3:] *= rng.integers(0, 2, (700, 1)).astype(np.uint8)
    runs = [next(passages.sorted_runs(part, np.arange(len(part)), np.zeros(len(part), np.uint64), 6))[1]
            for part in np.array_split(rows, 5)]
    merged = list(passages.merge_runs(runs))
    suffixes = [m[1] for m in merged]
    assert suffixes == sorted(suffixes)
    assert set(suffixes) == {r.tobytes() for r in rows}
    for before, (share, after, _, _) in zip(suffixes, merged[1:], strict=False):
        assert share == next((k for k in range(passages.SUFFIX) if before[k] != after[k]), passages.SUFFIX)


def test_byte_pairs(docs, texts, empty):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = by_id(byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path))
    for i, text in texts.items():
        assert decoded[i].ids == known.encode_ordinary(text.decode())
        assert bytes(decoded[i].decoded) == text
    assert byte_pairs.encode_texts(empty, path).count() == 0


def test_long_piece_merges_like_short_ones():
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    short = byte_pairs.ShortPieces(ranks)
    pieces = ["".join(random.Random(k).choices("aeinorst é", k=1 + k % 20)) for k in range(400)]
    for piece, ids in short.all(pieces).items():
        assert np.frombuffer(ids, np.uint32).tolist() == byte_pairs.merge(piece.encode(), ranks)


def test_token_files(docs, texts, empty):
    path = vocabulary("byte_bpe_50k.json")
    known, start = Tokenizer.from_file(path), 0
    read = by_id(token_files.read_token_files(token_files.write_token_files(docs, path, 0)))
    for i, text in sorted(texts.items()):
        ids = [*known.encode(text.decode(), add_special_tokens=False).ids, 0]
        assert (read[i].start, read[i].ids) == (start, ids)
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, path, 0)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == math.ceil(1000 * bits / 8)
    assert (token_files.unpack_ids(np.frombuffer(packed, np.uint8), bits, 1000) == ids).all()


def test_token_file_ranges(tmp_path):
    ids = np.random.default_rng(0).integers(0, 50_000, 200_000).astype(np.uint32)
    out = token_files.TokenFileWriter(str(tmp_path), 16)
    for k in range(0, 200_000, 50_000):
        out.add(k, ids[k:k + 50_000].tobytes())
    file = token_files.TokenFile(out.close()[0])
    for a, b in ((0, 1), (65_535, 65_537), (0, 200_000), (70_000, 70_000), (131_072, 200_000)):
        assert (file.read(a, b) == ids[a:b]).all()


def test_exact_duplicates(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    for old, new in ((docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")), (docs, empty), (empty, docs)):
        found = by_id(exact_dedup.exact_duplicates(old, new))
        assert found.keys() == texts.keys()
        for i, text in texts.items():
            keep = max(groups[text])
            assert found[i][1:] == (keep, len(groups[text]), keep == i, hashlib.sha256(text).hexdigest())


def test_exact_duplicates_of_rows_without_an_id(spark):
    snapshot = spark.createDataFrame([(None, "a"), (None, "b"), (None, "c"), (3, "d")], "doc_id long, text string")
    batch = spark.createDataFrame([(7, "a"), (None, "b"), (8, "e"), (None, "d")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(snapshot, batch).collect()
    names = {hashlib.sha256(t.encode()).hexdigest(): t for t in "abcde"}
    assert Counter((names[r.text_sha256], *r[:4]) for r in found) == Counter([
        ("a", None, 7, 2, False), ("a", 7, 7, 2, True), ("b", None, None, 2, True), ("b", None, None, 2, True),
        ("c", None, None, 1, True), ("d", 3, 3, 2, True), ("d", None, 3, 2, False), ("e", 8, 8, 1, True)])


@pytest.mark.parametrize("n", [1, 2, 3, 50, 5000, 60_000])
def test_fuse_filter(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, 2 * n).astype(np.uint64))
    filled = exact_dedup.build_filter(keys[:n])
    assert exact_dedup.in_filter(filled, keys[:n]).all()
    assert exact_dedup.in_filter(filled, keys[n:]).mean() < 0.02 or n < 5000


@lru_cache(None)
def fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def near_groups(texts: dict[int, bytes]) -> dict[int, tuple[str, int]]:
    """Fingerprint and group of each text, by comparing all with all."""
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            return {i: (f"{prints[i]:016x}", group[i]) for i in prints}
        group = new


def test_near_duplicates(spark, docs, texts, empty):
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == near_groups(texts)
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_are_joined_without_the_drivers_memory(spark, docs):
    found = simhash.near_duplicates(docs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()  # as it ran
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_links_between_fingerprints(spark):
    rng, values = random.Random(4), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert {(r.src, r.dst) for r in found} == {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}


def shared_words(sizes: dict) -> dict:
    """Targets by resharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, total = {s: k % 3 + 1 for k, s in enumerate(order)}, sum(sizes.values())
    full: set = set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        share = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else share[s] for s in order}
        full |= above


def test_source_mixing(spark, empty):
    rng = random.Random(2)
    names = ["a"] * 40 + ["b"] * 3 + ["c"] * 2 + ["Z"] * 30 + [None] * 20 + ["é"]
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.9) * 8)), rng.choice(names)) for i in range(2500)]
    rows += [(9000, None, "a"), (9001, "", "void"), (9002, " \t", "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets, taken = shared_words(sizes), Counter()
    found = mixing.mix_sources(docs)
    source = {i: s for i, _, s in rows}
    for row in found.collect():
        name = source[row.doc_id]
        assert row.source_size == sizes[name] and row.target == pytest.approx(targets[name])
        assert 0 <= row.copies <= 3
        taken[name] += row.copies * row.size
    for name, target in targets.items():
        assert taken[name] == pytest.approx(target, rel=0.02, abs=8), name
    assert sorted(found.collect()) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_balanced_rates(spark):
    """Against bisection of each source's total."""
    rng = random.Random(5)
    sizes = {name: Counter(int(rng.paretovariate(0.8) * 3) for _ in range(800)) for name in ("up", "down", "same", None)}
    sizes |= {"full": Counter([4, 9, 9, 700]), "one size": Counter([5] * 10), "nearly full": Counter([1, 1, 2, 50_000])}
    share = {"up": 1.9, "down": 0.05, "same": 1.0, None: 2.8, "full": 3.0, "one size": 0.7, "nearly full": 2.99999}
    total = {name: sum(s * n for s, n in own.items()) for name, own in sizes.items()}
    sources = [(name, total[name], min(sizes[name]), share[name] * total[name]) for name in sizes]
    rows = [(name, s, n) for name, own in sizes.items() for s, n in own.items()] + [("void", 0, 3), ("up", 0, 2)]
    found = mixing.balance(spark.createDataFrame(rows, "source string, size long, n long"),
                           spark.createDataFrame([*sources, ("void", 0, None, 0.0)],
                                                 "source string, source_size long, shortest long, target double"))
    tilts = {r.source: r.tilt for r in found.collect()}
    assert tilts.pop("void") == 0 and tilts.keys() == sizes.keys()

    def rate(size, tilt):
        return 3.0 if tilt * size >= math.log(3) else math.exp(tilt * size)

    for name, tilt in tilts.items():
        low, high = -5.0, 5.0
        for _ in range(200):
            middle = (low + high) / 2
            taken = sum(n * s * rate(s, middle) for s, n in sizes[name].items())
            low, high = (middle, high) if taken < share[name] * total[name] else (low, middle)
        for size in sizes[name]:
            assert rate(size, tilt) == pytest.approx(rate(size, high), abs=1e-4), (name, size)
    assert tilts["down"] < 0 < tilts["up"]  # long documents go first, or are repeated first


def test_language_model(spark, docs, texts, empty):
    held_out = docs.where("doc_id % 5 = 0")
    model = language_model.NGramModel(docs.where("doc_id % 5 != 0"), order=2)
    found = by_id(language_model.score_texts(docs, model))
    tokens = {i: [*t.lower().split(), b""] for i, t in texts.items()}
    pairs = Counter(p for i, t in tokens.items() if i % 5 for p in zip([b"", *t], t, strict=False))
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    arrivals, total, followers = Counter(w for _, w in pairs), Counter(), defaultdict(Counter)
    for (v, _), n in pairs.items():
        total[v] += n
        followers[v][min(n, 3)] += 1

    def loss(values):
        times = Counter(values)
        return language_model.discounts([times[k] for k in range(1, 5)])

    one, two = loss(arrivals.values()), loss(pairs.values())
    spare = sum(one[min(n, 3)] for n in arrivals.values()) / len(pairs)

    def alone(w):
        n = arrivals[w]
        return (n - one[min(n, 3)]) / len(pairs) + spare / (len(counts) + 1)

    def chance(v, w):
        if not total[v]:
            return alone(w)
        n = pairs[v, w]
        left = sum(two[k] * c for k, c in followers[v].items())
        return (n - two[min(n, 3)] + left * alone(w)) / total[v]

    for v in (b"", b"a", next(iter(counts)), b"never seen"):
        assert sum(chance(v, w) for w in [*counts, b"never seen"]) == pytest.approx(1)
    n = sum(counts.values())
    for i, t in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in t))
        assert row.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([b"", *t], t, strict=False)))
    assert sum(found[r.doc_id].score for r in held_out.collect()) > sum(
        found[r.doc_id].base_score for r in held_out.collect())
    untrained = language_model.score_texts(docs, language_model.NGramModel(empty)).collect()
    assert {(r.n_known, r.base_score, r.score) for r in untrained} == {(0, 0.0, 0.0)}


@pytest.mark.parametrize("order", [3, 4])
def test_language_model_uses_longer_contexts(spark, docs, texts, order):
    model = language_model.NGramModel(docs.where("doc_id % 5 != 0"), order)
    found = by_id(language_model.score_texts(docs, model))
    tokens = {i: [b"", *t.lower().split(), b""] for i, t in texts.items()}
    # Occurrences of all n-grams; the token in front of a text starts the first ones.
    seen = {n: Counter(tuple(t[k:k + n]) for i, t in tokens.items() if i % 5 for k in range(len(t) - n + 1))
            for n in range(1, order + 1)}
    counts = {order: seen[order]}
    for n in range(1, order):
        counts[n] = Counter(g[1:] for g in seen[n + 1])
        if n > 1:  # nothing comes before the start of a text
            firsts = Counter(tuple(t[:n]) for i, t in tokens.items() if i % 5 and len(t) >= n)
            counts[n].update(firsts)
    loss, after = {}, defaultdict(list)
    for n, grams in counts.items():
        times = Counter(grams.values())
        loss[n] = language_model.discounts([times[k] for k in range(1, 5)])
        for g, c in grams.items():
            after[g[:-1]].append(c)

    @lru_cache(maxsize=None)
    def chance(context, word):
        own = after.get(context)
        if own is None:
            return chance(context[1:], word)
        n, d = counts[len(context) + 1][*context, word], loss[len(context) + 1]
        lower = chance(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        return (n - d[min(n, 3)] + sum(d[min(c, 3)] for c in own) * lower) / sum(own)

    for context in [(b"",), *list(after)[::97]]:
        assert sum(chance(context, w) for w, in [*counts[1], (b"never seen",)]) == pytest.approx(1)
    for i, t in tokens.items():
        expected = sum(math.log10(chance(tuple(t[max(0, k - order + 1):k]), t[k])) for k in range(1, len(t)))
        assert found[i].score == pytest.approx(expected), t


def test_toxicity_training_receives_only_telling_words(spark, monkeypatch):
    # Made-up texts: each has words of its own, which can't tell anything.
    texts = [f"own{k} other{k} {'nasty' if k % 2 else 'kind'}" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    received = []
    monkeypatch.setattr(toxicity, "ClassifierChain", lambda texts, labels: received.extend(texts))
    toxicity.train_toxicity(docs, labels, ["toxic"])
    assert received == [{b"nasty"} if k % 2 else {b"kind"} for k in range(40)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 16)) * 0.3
    points[7] = points[8] = points[9]
    rows = [(k, p.tolist(), 1, 1) for k, p in enumerate(points)]
    odd = [(2000, None, 1, 1), (2020, [0.0] * 16, 1, 1), (2040, [float("nan")] * 16, 1, 1), (2060, [1.0, 2.0], 1, 1),
           (2080, [None] * 16, 1, 1), (2100, [float("inf")] * 16, 1, 1), (2120, [], 1, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cell int, block int")
    found = defaultdict(list)
    for row in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
        assert row.score == pytest.approx(float(points[row.query_id] @ points[row.vec_id]))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = {k: float((points[query] * p).sum()) for k, p in enumerate(points) if k != query}
        hits += len({k for k, _ in near} & set(sorted(scores, key=lambda k: (-scores[k], k))[:20]))
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 20
    assert hits >= 0.9 * 20 * len(found)
    few = spark.createDataFrame(rows[:5], vectors.schema)
    assert neighbours.nearest_vectors(few, few).count() == 20
    assert neighbours.nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def labelled(spark):
    """Plain, shouted and abusive sentences."""
    rng, rows = random.Random(6), []
    for i in range(600):
        words = rng.choices("the cat sat on a mat and looked at my old blue door today".split(), k=rng.randint(20, 90))
        bad, rude = i % 3 == 0, i % 5 == 0
        if rude:
            words[rng.randrange(len(words))] = rng.choice(["fool,", "Dolt"])
        text = " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."
        rows.append((i, text, int(not bad), int(bad), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, shouted int, toxic int")


def test_quality(spark, docs, empty):
    rows = labelled(spark)
    labels = rows.where("doc_id % 4 != 1").select("doc_id", "quality").union(
        spark.createDataFrame([(None, 1), (1, None), (99_999, 0)], "doc_id long, quality int"))
    model = quality.train_quality(rows, labels)
    found = by_id(quality.score_quality(rows, model))
    assert all((found[r.doc_id].score >= 0.7) == r.quality for r in rows.where("doc_id % 4 = 1").collect())
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(docs, quality.train_quality(docs, labels.limit(0))).where("score = 0.5").count() == 150
    assert quality.score_quality(empty, model).count() == 0


def test_toxicity(spark, docs, empty):
    rows = labelled(spark)
    labels = rows.where("doc_id % 4 != 1").select("doc_id", "shouted", "toxic")
    model = toxicity.train_toxicity(rows, labels, ["shouted", "toxic"])
    found = by_id(toxicity.score_toxicity(rows, model))
    assert all((found[r.doc_id].scores[1] >= 0.5) == r.toxic for r in rows.where("doc_id % 4 = 1").collect())
    assert toxicity.score_toxicity(docs, model).where("size(scores) = 2").count() == docs.count()
    untrained = toxicity.train_toxicity(docs, labels.limit(0), ["shouted", "toxic"])
    assert toxicity.score_toxicity(docs, untrained).where("scores = array(0.5D, 0.5D)").count() == docs.count()
    assert toxicity.score_toxicity(empty, model).count() == 0
