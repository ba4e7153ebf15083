import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from genosurv.llm import alignment
from genosurv.llm.csr import Csr

# Invented texts: special strings, bytes without a piece, marks that get lost, long runs.
ODD = {1: "plain words", 2: None, 3: "", 4: "<|endoftext|> </s> <unk> end", 5: "lost ▁ mark", 6: "  spaces \n\n\t x  ", 7: "\x00\x07\U0001f642é", 8: "a" * 3000, 9: " ", 10: "漢字かな " * 50, 11: "plain words"}


def token_bytes(texts):
    """Ids and bytes of each text's tokens, by the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    values = alignment.byte_values()
    for key, text in texts.items():
        text = text or ""
        a = [(i, bytes(values[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, two.id_to_piece(i)) for i in two.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        whole = (" " + text).encode()
        yield key, ([], []) if not text or any(b"".join(t for _, t in x) != whole for x in (a, b)) else (a, b)


def plain(texts):
    """All links by comparing byte ranges, for small inputs."""
    found, documents = {}, Counter()
    for key, sides in token_bytes(texts):
        ends = [np.cumsum([len(t) for _, t in x]).tolist() for x in sides]
        groups = []
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(x, own, strict=True) if (groups[-1][2] if groups else 0) < e <= end] for x, own in zip(sides, ends, strict=True)] + [end])
        links = Counter((i, j) for a, b, _ in groups for i in a for j in b)
        documents.update(links.keys())
        text = ";".join("|".join(",".join(map(str, x)) for x in g[:2]) for g in groups)
        found[key] = [len(sides[0]), len(sides[1]), len(groups), links.total(), links, hashlib.sha256(text.encode()).hexdigest() if text else ""]
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return {k: (*v[:4], sum(n for p, n in v[4].items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in v[4].items()), v[5]) for k, v in found.items()}


@pytest.mark.parametrize("sent", [2_000_000, 0])
def test_alignment_equals_a_plain_comparison(spark, texts, monkeypatch, sent):
    monkeypatch.setattr(alignment, "BROADCAST_ROWS", sent)
    monkeypatch.setattr(alignment, "COMMON", 3)
    every = ODD | {100 + k: t for k, t in texts.items()}
    rows = spark.createDataFrame([(k, t, 1, "clash") for k, t in every.items()], "doc_id long, text string, a long, row string")
    got = {r[0]: tuple(r[1:]) for r in alignment.align_documents(rows, *alignment.read_tokenizers()).collect()}
    assert got == plain(every)


def test_repeated_rows_ids_of_any_type_and_empty_tables(spark):
    spec = alignment.read_tokenizers()
    rows = spark.createDataFrame([("x", "same text"), ("x", "same text"), (None, "same text")], "doc_id string, text string")
    got = alignment.align_documents(rows, *spec).collect()
    assert sorted(str(r.doc_id) for r in got) == ["None", "x", "x"]
    assert {r.count_sum for r in got} == {3 * r.n_links for r in got}
    assert alignment.align_documents(rows.limit(0), *spec).collect() == []


def test_product_of_sparse_matrices():
    random = np.random.default_rng(3)
    x, y = (random.integers(0, 3, size) * (random.random(size) < 0.3) for size in ((7, 11), (11, 5)))
    sparse = [Csr.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (x, y)]
    product = sparse[0] @ sparse[1]
    dense = np.zeros((7, 5), int)
    dense[product.rows, product.columns] = product.values
    assert (dense == x @ y).all()
    assert (sparse[0].transposed().starts == np.concatenate([[0], np.cumsum((x != 0).sum(0))])).all()


def test_overlaps_count_shared_bytes():
    own = alignment.aligner(*alignment.read_tokenizers())
    a, _, b, _ = own.encode(pa.array(["unbelievable overlaps"]))
    shared = own.overlaps(a, b)
    assert shared.values.sum() == len(" unbelievable overlaps")
    assert (np.bincount(shared.rows, shared.values) == own.a.sizes[a]).all()
