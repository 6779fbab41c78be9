"""The jobs as they are called: whole tables of a folder in, and every column
compared with plain Python.  Texts are those of the smallest test tables and odd
ones made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from table_folders import data_root
from test_alignment import expected as aligned
from test_operators import made_up_texts, near_groups, shared_words, vocabulary, without_repeats
from tokenizers import Tokenizer

from tagsmith.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Documents of the test tables and odd ones, with labels and vectors."""
    path = tmp_path_factory.mktemp("corpus")
    given = pq.read_table(data_root() / "sf0.001/documents.parquet", columns=["doc_id", "text", "source"])
    odd = made_up_texts(60, 8)
    first = max(given["doc_id"].to_pylist()) + 1
    more = pa.table({"doc_id": range(first, first + len(odd)), "text": odd,
                     "source": [(None, "made up", "é")[k % 3] for k in range(len(odd))]}, given.schema)
    pq.write_table(pa.concat_tables([given, more]), path / "documents.parquet", row_group_size=50)
    for name in ("labels", "embeddings"):
        pq.write_table(pq.read_table(data_root() / f"sf0.001/{name}.parquet"), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {r["doc_id"]: (r["text"] or "").encode() for r in table}


def rows(frame):
    """The other columns of each row by its first, which must be unique."""
    found = frame.collect()
    out = {r[0]: tuple(r)[1:] for r in found}
    assert len(out) == len(found)
    return out


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoded_and_decoded_texts(spark, folder, texts):
    with open(vocabulary(jobs.RANKS), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: known.encode_ordinary(t.decode()) for i, t in texts.items()}
    assert rows(jobs.encode_and_decode(spark, folder)) == {
        i: (len(ids[i]), sha256(packed(ids[i])), sha256(t)) for i, t in texts.items()}


def test_mixed_sources(spark, folder, texts):
    source = {r["doc_id"]: r["source"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    size = {i: len(re.findall(rb"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    total, taken = Counter(), Counter()
    for i, n in size.items():
        total[source[i]] += n
    targets, found = shared_words(total), rows(jobs.mix_document_sources(spark, folder))
    assert found.keys() == texts.keys()
    for i, (n, of_source, target, words) in found.items():
        assert (n, of_source) == (size[i], total[source[i]]) and target == pytest.approx(targets[source[i]])
        assert 0 <= words <= 3 * n
        taken[source[i]] += words
    for name, target in targets.items():
        largest = max(n for i, n in size.items() if source[i] == name)
        assert abs(taken[name] - target) <= largest, name


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    assert rows(jobs.find_exact_duplicates(spark, folder)) == {
        i: (max(groups[t]), len(groups[t]), max(groups[t]) == i, sha256(t)) for i, t in texts.items()}


def test_token_files(spark, folder, texts):
    known, start, expected = Tokenizer.from_file(vocabulary(jobs.TOKENIZER)), 0, {}
    for i, t in sorted(texts.items()):
        ids = [*known.encode(t.decode(), add_special_tokens=False).ids, 0]
        expected[i] = start, len(ids), crc32(packed(ids))
        start += len(ids)
    assert rows(jobs.write_and_read_tokens(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    found, kept = rows(jobs.cut_repeated_passages(spark, folder)), without_repeats(texts)
    assert {i: (r[0], r[1], r[3]) for i, r in found.items()} == {
        i: (len(t), len(t) - len(kept[i]), sha256(kept[i])) for i, t in texts.items()}
    assert all((r[2] > 0) == (r[1] > 0) and 50 * r[2] <= r[1] for r in found.values())


def test_nearest_vectors(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in table if r["embedding"]}
    found = defaultdict(list)
    for r in jobs.search_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
        found[r.query_id].append(r.vec_id)
    assert found.keys() == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        scores = {i: float(vectors[query] @ v) for i, v in vectors.items() if i != query}
        hits += len(set(near) & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.9 * 20 * len(found)


def test_language_model(spark, folder, texts):
    words = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", t.lower()), None] for i, t in texts.items()}
    counts = Counter(w for i, t in words.items() if fold(i, 7) != 2 for w in t)
    n, better = sum(counts.values()), 0.0
    found = rows(jobs.score_with_language_model(spark, folder))
    assert found.keys() == texts.keys()
    for i, (held_out, n_tokens, n_known, train_tokens, base, score) in found.items():
        assert (held_out, n_tokens, train_tokens) == (fold(i, 7) == 2, len(words[i]), n)
        assert n_known == sum(w in counts for w in words[i])
        assert base == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words[i]))
        assert score < 0
        better += (score - base) * held_out
    assert better > 0


def test_near_duplicates(spark, folder, texts):
    assert rows(jobs.find_near_duplicates(spark, folder)) == near_groups(texts)


def test_packed_sequences(spark, folder, texts):
    known, length = Tokenizer.from_file(vocabulary(jobs.TOKENIZER)), 2048
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_document_tokens(spark, folder).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert documents.keys() == texts.keys()
    for i, t in texts.items():
        ids, at = [*known.encode(t.decode(), add_special_tokens=False).ids, 1], 0
        for r in sorted(documents[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(packed(ids[at:at + r.length])))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length


def test_aligned_tokenizers(spark, folder, texts):
    assert rows(jobs.align_tokenizers(spark, folder)) == {
        i: (*r[:4], r[4], r[5], r[6] and sha256(r[6].encode())) for i, r in aligned(texts).items()}


@pytest.mark.parametrize("job", [jobs.score_document_quality, jobs.score_document_toxicity])
def test_scores_do_not_depend_on_held_out_labels(spark, folder, texts, tmp_path, job):
    """Labels outside the training folds may say anything."""
    found = rows(job(spark, folder))
    assert found.keys() == texts.keys()
    limit = 0.7 if job is jobs.score_document_quality else 0.5
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (fold(i, 4) == 2) and 0 <= score <= 1 and predicted == (score >= limit)
    os.symlink(f"{folder}/documents.parquet", tmp_path / "documents.parquet")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    turned = [r | {"quality": 1 - r["quality"], "toxic": 1 - r["toxic"]} if fold(r["doc_id"], 4) == 2 else r
              for r in labels]
    assert turned != labels
    pq.write_table(pa.Table.from_pylist(turned, pq.read_schema(f"{folder}/labels.parquet")), tmp_path / "labels.parquet")
    assert rows(job(spark, str(tmp_path))) == found
