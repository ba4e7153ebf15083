"""Token operators against their libraries, and archive round trips."""

import io
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genosurv.llm import bpe_tree, token_prefixes, warc

# Invented scraps that meet in every order, special token strings among them.
SCRAPS = ["a", "the", " ", "  ", "\n", "'s", "'re", "'", ".", "!!", "é", "中", "1", "23", "\t", "🙂", "́", "\x1c", "\x85", "​", "<|endoftext|>", "<|end"]


def scrap_texts(n):
    pick = random.Random(5)
    return ["".join(pick.choices(SCRAPS, k=pick.randrange(40))) for _ in range(n)]


def test_tree_encoding_equals_whole_encoding():
    ranks = bpe_tree.read_ranks()
    whole, tree = bpe_tree.TreeCodec(ranks), bpe_tree.TreeCodec(ranks, leaf=5, window=1)
    for text in scrap_texts(1500):
        ids = tree.encode(text)
        assert ids == whole.encode(text)
        assert tree.decode(ids) == text.encode()


def test_prefix_counts_equal_encoding_the_prefix():
    spec = token_prefixes.read_tokenizer()
    counter, library = token_prefixes.PrefixCounter(spec), Tokenizer.from_str(spec)
    for text in scrap_texts(400):
        _, chars, tokens = counter.tables([text])
        for end, n in zip(chars, tokens, strict=True):
            assert n == len(library.encode(text[:end], add_special_tokens=False).ids)
        for end in range(0, len(text), 3):
            assert counter.count(text, end) == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_token_columns(documents, texts):
    rows = {r.doc_id: r for r in bpe_tree.token_digests(documents, bpe_tree.read_ranks()).collect()}
    assert rows[40].n_tokens == 0 and rows[41].ids_sha256 == rows[40].ids_sha256 and set(rows) == set(texts)
    counted = token_prefixes.prefix_tables(documents, token_prefixes.read_tokenizer())
    fit = counted.select("doc_id", token_prefixes.fitting_chars("prefix_chars", "prefix_tokens", 5).alias("n"), token_prefixes.total_tokens("prefix_tokens").alias("t"))
    found = {r.doc_id: r for r in fit.collect()}
    assert found[40].n == found[40].t == 0 and 0 < found[20].n < 40 < found[20].t


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/é\r\n", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b", ""), (4, "http://c", None), (5, "http://d", "x\r\n\r\ny" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    streams = warc.write_pages(pages, warc.page_revisits(pages), f"file://{tmp_path}/streams")
    found = {r.page_id: r for r in warc.read_archives(warc.normalise_archives(streams, f"file://{tmp_path}/members")).collect()}
    assert [found[k].refers_to for k in range(1, 6)] == [2, None, 4, None, None]
    assert [found[k].payload_bytes for k in range(1, 6)] == [11, 11, 0, 0, 3000]
    assert found[1].payload_digest == found[2].payload_digest and found[1].record_type == "revisit"


def test_pages_with_several_payloads(spark, tmp_path):
    # Invented pages that were fetched again under the same id.
    rows = [(5, "a"), (5, "bb"), (9, "bb"), (6, "ccc"), (6, "dddd"), (7, "ccc"), (8, "dddd")]
    pages = spark.createDataFrame([(k, None, t) for k, t in rows], "page_id long, url string, html string")
    streams = warc.write_pages(pages, warc.page_revisits(pages), f"file://{tmp_path}/streams")
    found = warc.read_archives(warc.normalise_archives(streams, f"file://{tmp_path}/members")).collect()
    records = sorted((r.page_id, r.payload_bytes, r.refers_to or 0) for r in found)
    assert records == [(5, 1, 0), (5, 2, 9), (6, 3, 7), (6, 4, 8), (7, 3, 0), (8, 4, 0), (9, 2, 0)]


def test_broken_archive_is_reported():
    packed = zlib.compressobj(wbits=31)
    data = packed.compress(warc.record(1, None, b"payload", None)[:-9]) + packed.flush()
    with pytest.raises(EOFError):
        warc.normalise(io.BytesIO(data), io.BytesIO())


def test_pipeline_keeps_clean_documents(spark, documents, texts):
    import corpus_pipeline

    kept = corpus_pipeline.drop_copies(spark, documents, "")
    assert kept.columns == documents.columns
    hidden = corpus_pipeline.hide_secrets(spark, kept, "")
    assert {r.doc_id: r.text for r in hidden.collect()} == {r.doc_id: r.text for r in kept.collect()}
    assert corpus_pipeline.tokenize(spark, hidden, "").where(~F.col("exact")).count() == 0


def test_tokenizing_runs_one_python_worker_in_a_task(spark, documents):
    import corpus_pipeline

    plan = corpus_pipeline.tokenize(spark, documents, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
