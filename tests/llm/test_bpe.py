import os
import random
from itertools import chain

import pytest
from tokenizers import Tokenizer

from reelvec.llm.bpe import MergeList, Transducer, byte_tokens, decode_ids, encode_text, load_merges
from reelvec.llm.piece_counts import LongestMatch, piece_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    parts = ["a", "b", "the", " ", "  ", "\n", "'s", "'", "é", "日本", "1", "23", "!!", "\t", "<|endoftext|>", "\x00",
             "😀", "ing", "A"]
    return ["".join(random.choice(parts) for _ in range(random.randrange(80))) for _ in range(500)] + [
        "", "a" * 5000, "the" * 3000, " " * 4000, "ab" * 900 + " x", "ha" * 2000 + "hahaha"]


def test_stream_equals_the_tokenizers_library(path, texts):
    library = Tokenizer.from_file(path)
    coder = Transducer(MergeList.from_json(open(path, encoding="utf-8").read()), remembered=50)
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        for chunk in (1 << 16, 50):
            assert list(chain.from_iterable(coder.encode(text, chunk))) == want
        assert "".join(coder.decode([i] for i in want)) == text


def test_decoder_replaces_bytes_that_form_no_character(path):
    library = Tokenizer.from_file(path)
    coder = Transducer(MergeList.from_json(open(path, encoding="utf-8").read()))
    random.seed(4)
    for _ in range(200):
        ids = [random.randrange(50257) for _ in range(30)]
        assert "".join(coder.decode([i] for i in ids)) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_suffices_for_any_merge_list():
    random.seed(5)
    for _ in range(200):
        tokens, merges = {i: bytes([97 + i]) for i in range(3)}, []
        for _ in range(random.randrange(1, 9)):
            a, b = random.choice(list(tokens)), random.choice(list(tokens))
            if tokens[a] + tokens[b] not in tokens.values():
                tokens[len(tokens)] = tokens[a] + tokens[b]
                merges.append((a, b, len(tokens) - 1))
        merge_list = MergeList(tokens, merges)
        for _ in range(30):
            piece = bytes(random.choice(b"abc") for _ in range(random.randrange(60)))
            stream = Transducer(merge_list).stable(piece[i:i + 1] for i in range(len(piece)))
            assert tuple(chain.from_iterable(stream)) == merge_list.merge(piece)


def test_longest_match_counts_equal_built_pieces():
    random.seed(6)
    for _ in range(300):
        vocabulary = {bytes(random.choice(b"abc") for _ in range(random.randrange(1, 6))) for _ in range(8)}
        counter = LongestMatch(vocabulary)
        for _ in range(30):
            word = bytes(random.choice(b"abc") for _ in range(random.randrange(12)))
            at = pieces = 0
            while at < len(word):
                size = max((n for n in range(1, 6) if word[at:at + n] in vocabulary), default=0)
                size = min(size, len(word) - at)
                if not size:
                    pieces = 1  # unknown word
                    break
                at, pieces = at + size, pieces + 1
            assert counter.count(word) == pieces


def test_columns(spark, documents, path):
    merges = load_merges(spark, path)
    rows = [(1, None), (2, ""), (3, "One two, three!"), (3, "One two, three!"), (None, "é" * 50_000)]
    coded = documents(rows).select("text", encode_text("text", merges).alias("coded"), piece_counts("text", merges).alias("n"))
    found = coded.withColumn("again", decode_ids("coded.ids", merges)).collect()
    assert all(r.coded.lossless for r in found)
    assert [r.again for r in found] == [t or "" for _, t in rows]
    assert [(r.n.n_words, r.n.n_pieces) for r in found[:3]] == [(0, 0), (0, 0), (5, 5)]
    assert documents([]).select(encode_text("text", merges), piece_counts("text", merges)).count() == 0
    assert len(byte_tokens(merges.value)) == 50256
