import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelvec.llm import token_files as TF
from reelvec.llm.bpe import load_merges

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: white space of all kinds, a special token, broken characters and long runs.
ODD = ["", " ", "a", "The cat  sat\n\n on\tit's mat. ", " x", "    b ", "é è\n", "<|endoftext|> a<|endoftext|>b",
       "日本語 テキスト", "zz" * 3000, "a\x1c \x1db", "don't  'stop", "🙂🙂 🙂", "ends with space ", "\r\n\r\n", "tab\t\tx  y   z"]


@pytest.mark.parametrize("vocabulary", [2, 200, 50257, 1 << 17, 1 << 32])
def test_files_give_back_documents(vocabulary):
    random = np.random.default_rng(vocabulary)
    docs = [random.integers(0, vocabulary, n, np.uint64).astype(np.uint32) for n in (0, 1, 7, 30_000, 0, 8192, 3)]
    out = io.BytesIO()
    writer = TF.TokenWriter(out, vocabulary)
    for low, high in ((0, 3), (3, 3), (3, 7)):
        some = docs[low:high]
        writer.add(np.arange(low, high) - 2, np.array([len(d) for d in some], np.int64),
                   np.concatenate([np.zeros(0, np.uint32), *some]))
    writer.close()
    assert len(out.getvalue()) < sum(map(len, docs)) * writer.bits / 8 + 250
    file = TF.TokenFile(out)
    assert file.keys.tolist() == [-2, -1, 0, 1, 2, 3, 4]
    for n in (3, 0, 6, 5, 1, 2, 4):
        assert np.array_equal(file.document(n), docs[n])
    for most in (1, 100, 1 << 20):
        found = [ids[a - at[0]:b - at[0]] for _, at, ids in file.documents(most) for a, b in zip(at, at[1:])]
        assert all(map(np.array_equal, found, docs)) and len(found) == len(docs)


def test_ids_beyond_the_vocabulary_are_refused():
    with pytest.raises(ValueError, match="more than 4 bits"):
        TF.TokenWriter(io.BytesIO(), 10).add(np.array([1]), np.array([1]), np.array([16], np.uint32))


def test_words_encode_like_whole_texts():
    with open(FILE, encoding="utf-8") as f:
        source = f.read()
    plain, encoder = Tokenizer.from_str(source), TF.WordEncoder(source, remembered=20)
    random = np.random.default_rng(3)
    for _ in range(30):
        texts = ["".join(random.choice(ODD, random.integers(0, 6))) for _ in range(10)] + [None, *ODD]
        sizes, ids = encoder.encode(pa.array(texts, pa.string()))
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_corpus_is_written_in_order_and_read_back(spark, documents):
    plain, tokenizer = Tokenizer.from_file(FILE), load_merges(spark, FILE)
    texts = {7 * n % 101 - 20: ODD[n % len(ODD)] * (n % 3) or None for n in range(101)}
    corpus = TF.write_tokens(documents(list(texts.items())), "doc_id", "text", tokenizer, end=2)
    found = corpus.read().orderBy("key").collect()
    assert [r.key for r in found] == sorted(texts)
    start = 0
    for r in found:
        ids = [*plain.encode(texts[r.key] or "", add_special_tokens=False).ids, 2]
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    assert corpus.files.selectExpr("sum(documents)", "sum(ids)").first() == (101, start)
    assert TF.write_tokens(documents([]), "doc_id", "text", tokenizer, end=2).read().count() == 0


def test_repeated_and_missing_keys(spark, documents):
    tokenizer = load_merges(spark, FILE)
    rows = [(1, "b"), (1, "a"), (1, "a"), (None, "lost"), (0, None)]
    found = TF.write_tokens(documents(rows), "doc_id", "text", tokenizer, end=2).read().orderBy("start").collect()
    a, b = (zlib.crc32(np.array([Tokenizer.from_file(FILE).encode(t).ids[0], 2], "<u4").tobytes()) for t in "ab")
    assert [r.key for r in found] == [0, 1, 1, 1]
    assert [zlib.crc32(r.ids) for r in found][1:] == [a, a, b]
