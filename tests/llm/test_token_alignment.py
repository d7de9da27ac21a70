"""Token alignment against a plain comparison of all token ends."""

import hashlib
import os
from collections import Counter

import pytest

from quayside.llm.token_alignment import (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE, ByteTokenizer, PieceTokenizer,
                                          align_tokenizers)

TEXTS = ["The quick brown fox.", "The quick brown fox.", "", None, "  two  spaces\n\nand lines ", "naïve déjà vu, 東京 🙂!", "x", " ",
         "<|endoftext|> and </s> are plain text", "a\x00b\tc", "word " * 3000, "unbroken" * 2000]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE)]


def ends(tokens, ids):
    at, out = 0, []
    for i in ids:
        at += len(tokens[i])
        out.append(at)
    return out


def expected(texts, files):
    left, right = ByteTokenizer(files[0]), PieceTokenizer(files[1])
    found, counts = [], Counter()
    for text in texts:
        a, b = left.encode([text or ""])[0], right.encode([text or ""])[0]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(side.tokens[i] for i in ids) != whole for side, ids in ((left, a), (right, b))):
            found.append(([], [], [], ""))
            continue
        at_a, at_b = ends(left.tokens, a), ends(right.tokens, b)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(at_a) & set(at_b)):
            k, m = at_a.index(end) + 1, at_b.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        found.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(i, len(a), len(b), len(links), len(links), sum(counts[link] == highest[link[1]] for link in links),
             sum(counts[link] for link in links), digest) for i, (a, b, links, digest) in enumerate(found)]


def test_alignment_of_odd_texts(spark, files):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    found = sorted(tuple(r) for r in align_tokenizers(docs, *files).collect())
    assert found == expected(TEXTS, files)
    assert found[2][1:] == (0, 0, 0, 0, 0, 0, "") == found[3][1:]
    assert align_tokenizers(docs.limit(0), *files).count() == 0


def test_byte_tokenizer_equals_the_full_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    full = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    own = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE))
    for text in filter(None, TEXTS):
        assert own.encode([text])[0] == full.encode(" " + text, add_special_tokens=False).ids
