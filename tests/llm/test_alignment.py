"""Tokens of two tokenizers aligned over whole texts in plain Python, on small texts made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from paymart.llm import alignment

TEXTS = [
    None,
    "",
    " ",
    "plain words, and it's more words",
    "two  spaces   three\n\n  lines \n\tindented\r\n;\r x",
    "<|endoftext|> <s> </s> <0x41>",
    "has the ▁ mark",
    "no\xa0break\xa0 　wide line \x1c control\x85 next",
    "Grüße, 北京 हिन्दी 👩‍👩‍👧 don't 12345",
    "a" * 3000,
    "plain words, and it's more words",
]


def by_hand(texts):
    """What ``token_alignment`` returns, from whole texts and byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    raw = alignment._byte_level(first)
    documents, held = [], Counter()
    for text in texts:
        if not text:
            documents.append(([], [], "", 0))
            continue
        a = first.encode(f" {text}", add_special_tokens=False).ids
        b = second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if b"".join(raw[i] for i in a) != f" {text}".encode() or b"".join(parts) != f" {text}".encode():
            documents.append(([], [], "", 0))
            continue
        ends = [[sum(map(len, own[: i + 1])) for i in range(len(own))] for own in ([raw[i] for i in a], parts)]
        links = [
            (a[i], b[j])
            for i in range(len(a))
            for j in range(len(b))
            if max(ends[0][i] - len(raw[a[i]]), ends[1][j] - len(parts[j])) < min(ends[0][i], ends[1][j])
        ]
        groups, common = defaultdict(lambda: ([], [])), sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for end, token in zip(ends[side], ids, strict=True):
                groups[min(c for c in common if c >= end)][side].append(str(token))
        text = ";".join(f"{','.join(x)}|{','.join(y)}" for _, (x, y) in sorted(groups.items()))
        documents.append(((a, b), links, hashlib.sha256(text.encode()).hexdigest(), len(groups)))
        held.update(set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [
        (
            *(map(len, ids) if ids else (0, 0)), groups, len(links),
            sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links), digest,
        )
        for ids, links, digest, groups in documents
    ]


@pytest.mark.parametrize("chunk", [2000, 3])
def test_alignment_equals_ranges_of_whole_texts(spark, chunk):
    rng = random.Random(3)
    pieces = ["the", " ", "  ", "\n", "Über", "tion", "'s", ".", "42", "\t", "\r", "日本", "é", "\xa0", "-", "<s>"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id bigint, text string, chunk int").repartition(2)
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = {row["doc_id"]: tuple(row)[1:] for row in alignment.token_alignment(docs, *paths, chunk_documents=chunk, runs_at_once=max(2, chunk // 30)).collect()}
    assert [found[i] for i in range(len(texts))] == by_hand(texts)
    assert alignment.token_alignment(docs.limit(0), *paths).count() == 0


def test_words_are_encoded_together_and_each_keeps_its_tokens():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        aligner = alignment._aligner(first.read(), second.read())
    words = [*aligner.words(" plain words, and\n\nit's more \xa0wide  "), *aligner.words("  other words \n")]
    joined = aligner._joined(words)
    assert len(joined) < len(words)
    assert [word for text in joined for word in aligner.words(text)] == words
    numbers, links, groups = aligner.align(words)
    single = [aligner.align([word]) for word in words]
    assert numbers.tolist() == [one[0][0].tolist() for one in single]
    assert links.tolist() == [link for one in single for link in one[1].tolist()]
    assert groups == [one[2][0] for one in single]
