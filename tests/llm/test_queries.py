"""The queries over whole small tables, against plain Python versions of what they return."""

import base64
import hashlib
import html
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelspark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def rows(spark, tables, name):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in rows(spark, tables, "pages")}
    last = defaultdict(int)
    for i, data in pages.items():
        last[data] = max(last[data], i)
    want = {(i, len(d), hashlib.sha1(d).hexdigest(), *(("revisit", last[d]) if len(d) >= 1000 and last[d] != i
                                                       else ("response", None))) for i, d in pages.items()}
    got = [tuple(r) for r in queries.archived_pages(spark, tables).collect()]
    assert len(got) == len(rows(spark, tables, "pages")) and set(got) == want


def test_near_duplicate_documents(spark, tables):
    sets, parent = {}, {}
    for r in rows(spark, tables, "documents"):
        words = WORD.findall(lower(r["text"] or ""))
        sets[r["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        parent[r["doc_id"]] = r["doc_id"]

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    having = defaultdict(list)
    for i, s in sorted(sets.items()):
        shared = Counter(j for x in s for j in having[x])
        for j, n in shared.items():
            if 100 * n >= 85 * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for x in s:
            having[x].append(i)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, tables).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_mixed_documents(spark, tables):
    docs = {r["doc_id"]: (r["source"], len(WORD.findall(r["text"] or ""))) for r in rows(spark, tables, "documents")}
    sizes = Counter()
    for r in rows(spark, tables, "documents"):
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        unit = (total - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and weight[s] * unit > 2 * sizes[s]}
        if not more:
            break
        full |= more
    target = {s: 2 * sizes[s] if s in full else weight[s] * unit for s in order}
    got = queries.mixed_documents(spark, tables).collect()
    assert sorted(got) == sorted(queries.mixed_documents(spark, tables).collect())
    taken = Counter()
    for r in got:
        source, size = docs[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(target[source])
        assert r.taken in (0, size, 2 * size)
        taken[source] += r.taken
    assert sum(taken.values()) == pytest.approx(total, rel=0.05)
    assert all(taken[s] == target[s] for s in full)


def test_tokenized_documents(spark, tables):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = []
    for r in rows(spark, tables, "documents"):
        text = r["text"] or ""
        ids = encoding.encode_ordinary(text)
        want.append((r["doc_id"], len(ids), sha256(",".join(map(str, ids)).encode()), sha256(text.encode())))
    assert sorted(map(tuple, queries.tokenized_documents(spark, tables).collect())) == sorted(want)


def test_nearest_vectors(spark, tables):
    vectors = {}
    for r in sorted(rows(spark, tables, "embeddings"), key=lambda r: str(r["embedding"])):
        v = r["embedding"]
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors.setdefault(r["vec_id"], []).append([int(x) for x in np.floor(256 * np.array(v, np.float64))])
    vectors = {i: min(v) for i, v in vectors.items()}
    want = []
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables).collect())) == sorted(want)


def test_page_texts(spark, tables):
    got = {r.page_id: r for r in queries.page_texts(spark, tables).collect()}
    for r in rows(spark, tables, "pages"):
        article = re.search(r"(?s)<article>(.*?)(</article>|$)", r["html"] or "<article>")[1]
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article.replace("<b>", ""))).split())
        found = got[r["page_id"]]
        assert (found.url, found.text, found.n_chars) == (r["url"], want, len(want))


def test_duplicate_documents(spark, tables):
    docs = rows(spark, tables, "documents")
    groups = defaultdict(list)
    for r in docs:
        groups[lower(r["text"] or "")].append(r["doc_id"])
    want = [(i, max(ids), len(ids), i == max(ids), sha256(text.encode())) for text, ids in groups.items() for i in ids]
    assert sorted(map(tuple, queries.duplicate_documents(spark, tables).collect())) == sorted(want)


def test_judged_urls(spark, tables):
    got = {r.page_id: r for r in queries.judged_urls(spark, tables).collect()}
    for r in rows(spark, tables, "pages"):
        host, path = "", ""
        if "://" in (r["url"] or ""):
            host, path = re.match(r"([^/?#]*)([^?#]*)", r["url"].split("://", 1)[1]).groups()
        host = lower(host)
        fits = [x for x in queries.URL_RULES if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        found = got[r["page_id"]]
        assert (found.host, found.path, found.rule) == (host, path, best and best.host + best.path)
        assert found.verdict == best.verdict if best else found.verdict in ("allow", "block")


def test_scored_documents_hold_out(spark, data_dir):
    """On documents that the model was not fitted on."""
    tables = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in rows(spark, tables, "labels")}
    found = [(r.predicted, labels[r.doc_id]) for r in queries.scored_documents(spark, tables).collect()
             if r.held_out and r.doc_id in labels]
    assert np.mean([p == q for p, q in found]) > 0.97
    assert np.mean([p for p, q in found if q]) > 0.98


def test_unrepeated_documents(spark, tables):
    """No run of 50 words is left in two documents, and only words that an earlier document has are gone."""
    texts = {r["doc_id"]: WORD.findall(lower(r["text"] or "")) for r in rows(spark, tables, "documents")}
    got = {r.doc_id: r for r in queries.unrepeated_documents(spark, tables).collect()}
    assert got.keys() == texts.keys()
    owner = {}
    for i, r in sorted(got.items()):
        words = WORD.findall(lower(r.text or ""))
        assert len(words) + r.removed_words == len(texts[i]) and (r.removed_words > 0) == bool(r.first_ids)
        for run in {tuple(words[k:k + 50]) for k in range(len(words) - 49)}:
            assert owner.setdefault(run, i) == i
