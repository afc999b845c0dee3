"""The text queries against plain Python versions, over the sample tables and a copy with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareway.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r["doc_id"], r["text"], r["source"]) for r in queries.table(spark, folder, "documents").collect()]


def by_key(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_url_verdicts(spark, folder):
    expected = []
    for page in queries.table(spark, folder, "pages").collect():
        scheme, found, rest = (page["url"] or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in queries.URL_RULES if path.startswith(r[r.index("/"):]) and f".{host}".endswith(f".{r[: r.index('/')]}")]
        rule = max(fits, key=len, default=None)
        expected.append((page["page_id"], host, path, rule, queries.URL_RULES.get(rule, "allow")))
    assert by_key(map(tuple, queries.url_verdicts(spark, folder).collect())) == by_key(expected)


def test_piece_token_counts(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=queries.vocabulary("piece_bpe_32k.model"))
    expected = []
    for doc_id, text, _ in texts:
        n = len(model.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), n, n > 4096))
    assert by_key(map(tuple, queries.piece_token_counts(spark, folder).collect())) == by_key(expected)


@pytest.fixture(scope="module")
def token_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch([t or "" for _, t, _ in texts], add_special_tokens=False)
    return [(doc_id, np.array(e.ids, dtype="<u4"), tokenizer.decode(e.ids, skip_special_tokens=False)) for (doc_id, *_), e in zip(texts, encoded)]


def test_encoding_digests(spark, folder, token_ids):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = [(doc_id, len(ids), sha(ids.tobytes()), sha(text.encode())) for doc_id, ids, text in token_ids]
    assert by_key(map(tuple, queries.encoding_digests(spark, folder).collect())) == by_key(expected)


def test_packed_pieces_hold_every_token_once(spark, folder, token_ids):
    pieces = queries.packed_pieces(spark, folder).collect()
    documents = defaultdict(list)
    for doc_id, ids, _ in token_ids:
        documents[doc_id].append(np.append(ids, np.uint32(1)).astype("<u4"))
    covered = Counter()
    for p in pieces:
        crcs = {zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for ids in documents[p["doc_id"]] if len(ids) == p["doc_tokens"]}
        assert p["ids_crc32"] in crcs
        covered[p["doc_id"]] += p["length"]
    assert covered == {doc_id: sum(map(len, copies)) for doc_id, copies in documents.items()}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    lengths = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        lengths.append(end)
    assert max(lengths) <= 2048 and sum(n < 2048 for n in lengths) <= 8  # the last one of each partition


def test_host_verdicts_measures(spark, folder, texts):
    expected = []
    for doc_id, text, _ in texts:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated), failed))
    rows = queries.host_verdicts(spark, folder).collect()
    assert by_key(tuple(r)[:7] for r in rows) == by_key(expected)
    assert all(r["kept"] == (not r["base_failed"] and r["host_rate"] is None) for r in rows)


def test_near_duplicate_groups_equal_all_pairs(spark, folder, texts):
    sets = {}
    for doc_id, text, _ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.setdefault(doc_id, set()).update(zip(words, words[1:]) if len(words) > 1 else [tuple(words)] if words else [])
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ordered = sorted((len(s), d) for d, s in sets.items() if s)
    for i, (n, a) in enumerate(ordered):
        for m, b in ordered[i + 1 :]:
            if 10 * n < 8 * m:
                break
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * (n + m - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    rows = queries.near_duplicate_documents(spark, folder).collect()
    repeated = {doc_id for doc_id, n in Counter(d for d, *_ in texts).items() if n > 1}
    assert len(rows) == len(texts)
    wrong = [r for r in rows if r["doc_id"] not in repeated | {None} and (r["n_shingles"], r["component_id"]) != (len(sets[r["doc_id"]]), root(r["doc_id"]))]
    assert not wrong


def test_archives_return_every_page(spark, folder):
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in queries.table(spark, folder, "pages").collect()]
    largest = {}
    for page_id, html in pages:
        if len(html) >= 1000 and page_id is not None:
            largest[html] = max(page_id, largest.get(html, page_id))
    expected = []
    for page_id, html in pages:
        first = largest.get(html)
        revisit = first is not None and first != page_id and page_id is not None
        expected.append((page_id, len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert by_key(map(tuple, queries.archived_pages(spark, folder).collect())) == by_key(expected)


def test_quality_scores_predict_held_out_labels(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, folder, "labels").collect()}
    assert len(rows) == queries.table(spark, folder, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows if r["doc_id"] is not None)
    tested = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert np.mean([a == b for a, b in tested]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_nearest_vectors_recall(spark, folder):
    rows = [(r["vec_id"], np.array(r["embedding"], dtype=np.float64)) for r in queries.table(spark, folder, "embeddings").collect()
            if r["vec_id"] is not None and r["embedding"] and None not in r["embedding"]]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    true = {}
    for query, q in rows:
        if query % 50 == 0:
            scores = {(-(v * q).sum() / (np.linalg.norm(v) * np.linalg.norm(q)), i) for i, v in rows if i != query}
            true[query] = [i for _, i in sorted(scores)[:5]]
    found = defaultdict(list)
    for r in sorted(queries.nearest_vectors(spark, folder).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append(r["vec_id"])
    assert found.keys() == true.keys() and all(len(v) == 5 for v in found.values())
    assert np.mean([len({*found[q]} & {*true[q]}) / 5 for q in true]) >= 0.9


def personal_values(text):
    """E-mail addresses, card and phone numbers, network addresses and credentials of a text.

    A number of 16 digits without a valid check digit isn't a card number.
    """
    found = re.findall(r"[\w.]+@[\w.]+\w|\b\d{16}\b|\+\d \(\d{3}\) \d{3}-\d{4}|\b\d{1,3}(?:\.\d{1,3}){3}\b|(?i:token = \"|password=)\w+", text or "")
    doubled = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return [v for v in found if not re.fullmatch(r"\d{16}", v) or doubled(v) % 10 == 0]


def test_personal_data_is_gone_and_clean_texts_stay(spark, folder, texts):
    values = {v for _, t, _ in texts for v in personal_values(t)}
    out = queries.documents_without_personal_data(spark, folder).collect()
    assert len(out) == len(texts) and values
    assert Counter((d, t) for d, t, _ in texts if not personal_values(t)) == Counter((r["doc_id"], r["text"]) for r in out if not personal_values(r["text"]))
    after = {v for r in out for v in personal_values(r["text"])}
    assert not after & values and len(after) == len(values)
