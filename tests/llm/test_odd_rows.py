"""Text operators and pipeline stages on empty tables, nulls, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareway.llm import byte_pairs, host_rules, multi_index, near_duplicates, piece_counts, queries, surrogates, url_filter, warc
from fareway.llm.components import component_labels
from fareway.llm.merging import merge_with_heap, merge_with_rank_array
from fareway.session import work_path

# Columns that operators use for themselves; the values are made up.
CLASHING = ("id", "score", "predicted", "ids", "n_tokens", "host", "bad_host", "key", "rows", "kept", "component", "found_personal_data", "found_personal_datanew")
LONG = "word " * 60_000 + "x" * 50_000
TEXTS = [None, "", " \n\t ", "one", LONG, "the same text with quite a few words in it " * 8, "the same text with quite a few words in it " * 8,
         "Mr. John Smith wrote to ann@example.com and Ann wrote to ann@example.com, as Frau Anna Weber did.", "\ud7ff <|endoftext|> \u2581"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i if i % 4 else None, text, None if i % 3 else "src0") for i, text in enumerate(TEXTS)]
    rows += rows[-2:]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit(None).cast("string"))
    return documents.withColumns({name: F.lit(name) for name in CLASHING})


@pytest.mark.parametrize("number", range(5))
@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, odd_documents, number, empty):
    _, stage = corpus_pipeline.STAGES[number]
    docs = odd_documents.where("false") if empty else odd_documents
    out = stage(spark, docs, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = out.collect()
    assert bool(rows) != empty or number == 1
    if number < 4:
        assert out.columns == docs.columns
        assert all(r[name] == name for r in rows for name in CLASHING)


def test_names_keep_gender_and_references(spark, odd_documents):
    out = [r["text"] for r in surrogates.replace_personal_data(odd_documents, "a key made up for this test").collect()]
    changed = next(t for t in out if t and t.startswith("Mr. "))
    words = changed.split()
    assert words[1] in surrogates.GIVEN_NAMES["male", "latin"] and "Frau" in words
    assert words[words.index("Frau") + 1] in surrogates.GIVEN_NAMES["female", "latin"]
    mails = [w.strip(",") for w in words if "@" in w]
    assert len(mails) == 2 and len(set(mails)) == 1 and mails[0] != "ann@example.com"
    assert {t for t in out if t and "@" not in t} == {t for t in TEXTS if t and "@" not in t} and out.count(None) == 1


def test_forms_of_a_name_or_address_refer_to_one_person(spark):
    # Made-up people and addresses.
    texts = ["Mr Smith met Mrs. Smith. Later Smith left; John Smith too, not Smithson.", "Mr. John Smith wrote, and John Smith signed. Smith's pen broke.",
             "Ann.Lee@Example.com or ann.lee@example.com", "господин Иванов и госпожа Иванова; Иванова ушла", "Smith and John stay in a text without a title", "Mr James Smith"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    replaced = surrogates.replace_personal_data(documents, "a key made up for this test")
    out = [r["text"] for r in replaced.orderBy("doc_id").collect()]
    family, given = out[1].split()[2], out[1].split()[1]
    assert out[0] == f"Mr {family} met Mrs. {family}. Later {family} left; John {family} too, not Smithson."
    assert out[1] == f"Mr. {given} {family} wrote, and {given} {family} signed. {family}'s pen broke."
    assert "Smith" not in family and given != "John" and out[4] == texts[4]
    assert out[5].split()[2] == family and out[5].split()[1] not in (given, "James")
    one, other = out[2].split(" or ")
    assert one != other == one.lower() and [c.isupper() for c in one] == [c.isupper() for c in "Ann.Lee@Example.com"]
    man = out[3].split()[1]
    assert man != "Иванов" and out[3] == f"господин {man} и госпожа {man}а; {man}а ушла"
    assert "a key made up" not in replaced._jdf.queryExecution().toString()


def test_national_phone_numbers_and_their_look_alikes(spark):
    # All numbers are made up.
    phones = ["555-123-4567", "555.123.4567", "555 123 4567", "030 12345678", "030/12345678", "0171-1234567", "020 7946 0958", "01 23 45 67 89", "06-12345678"]
    others = ["2024-01-15", "15.01.2024", "05/2024", "01-02-2024", "3.14159265", "978-3-16-148410-0", "1.555.123.4567", "555-123-45678", "0.123 456", "12 345 678", "08:15 2024", "a555-123-4567"]
    documents = spark.createDataFrame([(i, f"Call {number}, or not.") for i, number in enumerate(phones + others)], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(documents, "a key made up for this test").collect()}
    shape = lambda text: "".join("9" if c.isdigit() else c for c in text)
    assert [n for i, n in enumerate(phones) if n in out[i] or shape(out[i]) != shape(f"Call {n}, or not.")] == []
    assert [n for i, n in enumerate(others, len(phones)) if out[i] != f"Call {n}, or not."] == []


def test_more_surnames_than_three_syllables_give(spark):
    letters = "array('a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j')"
    # made-up surnames, one for each number
    names = spark.range(6000).select(F.expr(f"concat('Mr Q', array_join(transform(split(lpad(id, 4, '0'), ''), d -> {letters}[int(d)]), ''))").alias("value"))
    mapping = surrogates.assign_surrogates(names, "a key made up for this test").collect()
    assert len(mapping) == len({r["surrogate"] for r in mapping}) == 6000


def test_column_operators_on_odd_rows(spark, odd_documents):
    vocabulary = queries.vocabulary("byte_bpe_50k.json")
    for docs, n in ((odd_documents, len(TEXTS) + 2), (odd_documents.where("false"), 0)):
        assert piece_counts.count_tokens(docs, queries.vocabulary("piece_bpe_32k.model")).count() == n
        decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary)
        assert decoded.where(F.coalesce("text", F.lit("")) == F.col("decoded")).count() == n
        assert host_rules.judge_documents(docs).count() == n


def test_pages_and_vectors_on_odd_rows(spark):
    pages = spark.createDataFrame([(None, None, None), (1, "no scheme", ""), (2, "HTTP://A.Example.org/en/12?x", "p" * 2000), (3, "://", "p" * 2000)], "page_id long, url string, html string")
    verdicts = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, queries.URL_RULES).collect()}
    assert verdicts == {None: ("", None, "allow"), 1: ("", None, "allow"), 2: ("a.example.org", "example.org/en/1", "block"), 3: ("", None, "allow")}
    assert url_filter.filter_urls(pages, {}).where("verdict = 'allow'").count() == 4
    assert url_filter.filter_urls(pages.where("false"), queries.URL_RULES).count() == 0
    assert {r["id"]: r["refers_to"] for r in warc.with_revisits(pages).collect()} == {None: None, 1: None, 2: 3, 3: None}
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 1.0), (2, 1.0), (7, 0.0)]
    assert multi_index.nearest_neighbours(vectors.where("false"), F.col("vec_id") == 0).count() == 0


def test_many_edited_copies_join_their_original(spark):
    # Made-up texts: each copy is 0.83 like the original, but only about 0.70 like the other copies.
    draw, original = random.Random(5), [f"w{i}" for i in range(200)]
    texts = {1000: " ".join(original)}
    for copy in set(range(2001)) - {1000}:
        edited = set(draw.sample(range(200), 18))
        texts[copy] = " ".join(f"c{copy}x{i}" if i in edited else word for i, word in enumerate(original))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    groups = near_duplicates.near_duplicate_groups(documents, shingle_words=1)
    assert [r["doc_id"] for r in groups.where("component_id != 0").collect()] == []


@pytest.fixture
def crowd(spark, monkeypatch):
    # Made-up texts: two of a pair are 0.81 alike, all others 0.79, so that many share a region.
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 4000)
    common = " ".join(f"w{i}" for i in range(400))
    texts = [(i, " ".join([common, *(f"p{i // 2}x{k}" for k in range(4)), *(f"o{i}x{k}" for k in range(48))])) for i in range(200)]
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(8)


def test_every_pair_is_found_in_a_crowd(crowd):
    groups = near_duplicates.near_duplicate_groups(crowd, shingle_words=1)
    assert [r["doc_id"] for r in groups.collect() if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_pipeline_keeps_one_of_each_pair_in_a_crowd(spark, crowd):
    kept = corpus_pipeline.keep_one_of_each_group(spark, crowd, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 200, 2))


def test_similar_texts_that_share_no_region_are_linked(spark):
    # Made-up texts: two of a pair are 0.8 alike. A forest of 24 trees missed pairs 154, 1584 and 3065.
    pairs = [0, 1, 154, 1584, 3065]
    texts = [(2 * i + j, " ".join([*(f"p{i}x{k}" for k in range(8)), f"o{2 * i + j}"])) for i in pairs for j in range(2)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(documents, shingle_words=1)
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {2 * i + j: 2 * i for i in pairs for j in range(2)}


def test_all_similar_texts_share_a_region(spark):
    # Made-up texts: two of a pair are 0.8 alike.
    texts = [(2 * i + j, " ".join([*(f"p{i}x{k}" for k in range(8)), f"o{2 * i + j}"])) for i in range(4000) for j in range(2)]
    sets = near_duplicates.document_sets(spark.createDataFrame(texts, "id long, text string"), 1)
    found, _ = near_duplicates.regions(sets, near_duplicates.least_depth(80))
    assert found.groupBy("region", F.expr("id div 2").alias("pair")).count().where("count = 2").select("pair").distinct().count() == 4000


def test_common_phrases_leave_few_rows(spark, monkeypatch):
    # Made-up texts of common phrases; only the last text is a near duplicate.
    draw, folders = random.Random(3), []
    phrases = [" ".join(f"w{draw.randrange(500)}" for _ in range(30)) for _ in range(300)]
    texts = [" ".join(draw.sample(phrases, 10)) for _ in range(1000)]
    documents = spark.createDataFrame([*enumerate(texts), (1000, texts[0] + " end")], "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "work_path", lambda *given: folders.append(work_path(*given)) or folders[-1])
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(1000))
    assert sum(spark.read.parquet(str(table)).count() for table in Path(urlparse(folders[0]).path).iterdir()) < 10 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 900L, 901L"))
    labels = {r["node"]: r["component"] for r in component_labels(links).collect()}
    assert labels == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_both_mergers_agree():
    ranks = {b"ab": 0, b"aba": 1, b"bab": 2, b"abab": 3, b"aa": 4, b"ba": 5}
    for word in (b"", b"a", b"abababab", b"aaaaab", b"babab", b"xyz", b"abaabba" * 9):
        parts = [word[i : i + 1] for i in range(len(word))]
        merges = merge_with_heap(parts, ranks)
        left = [p for p in parts if p is not None]
        assert left == merge_with_rank_array(word, ranks) and len(word) - merges == len(left)
