"""Token alignment against one token at a time, on texts made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np

from retail_analytics.llm.token_alignment import last_tokens, token_alignment

# Letters in place of bytes in the byte-level vocabulary: printable ones stand for themselves.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(OTHERS)}

TEXTS = [
    None, "", "a", " ", "  two  spaces ", "\ttab\r\nline\n", "the cat sat on the mat", "the cat sat on the mat",
    "<|endoftext|> <s> </s> <unk>", "naïve 東京 привет 🙂", "one ▁ sign", "x" * 5000, "word " * 3000, "\x00nul", "'s 's don't",
]


def tokens(text):
    """Ids and lengths in bytes of both sides, or None if one of them does not spell the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    ids = a.encode(f" {text}", add_special_tokens=False).ids
    a_side = [(i, bytes(BYTES[c] for c in a.id_to_token(i))) for i in ids]
    b_side = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    if not text or {b"".join(t for _, t in side) for side in (a_side, b_side)} != {f" {text}".encode()}:
        return None
    return [[(i, len(t)) for i, t in side] for side in (a_side, b_side)]


def plain(text):
    """Numbers of tokens and groups, links by pair, and the groups as text."""
    sides = tokens(text) if text else None
    if sides is None:
        return 0, 0, 0, Counter(), None
    (a, b), links, groups = sides, Counter(), [([], [])]
    i = j = a_end = b_end = 0
    while i < len(a) or j < len(b):
        if a_end == b_end:
            a_end, b_end = a_end + a[i][1], b_end + b[j][1]
            groups[-1][0].append(a[i][0])
            groups[-1][1].append(b[j][0])
            i, j = i + 1, j + 1
        elif a_end < b_end:
            a_end += a[i][1]
            groups[-1][0].append(a[i][0])
            i += 1
        else:
            b_end += b[j][1]
            groups[-1][1].append(b[j][0])
            j += 1
        links[a[i - 1][0], b[j - 1][0]] += 1
        if a_end == b_end:
            groups.append(([], []))
    groups.pop()
    written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()


def test_alignment_equals_token_by_token(spark, tmp_path):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", 1), (3, " ", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int")
    df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = [plain(text) for _, text, _, _ in rows]
    documents = Counter(pair for f in found for pair in f[3])
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = Counter()
    for (doc_id, *_), (n_a, n_b, n_groups, links, digest) in zip(rows, found):
        n_best = sum(n for pair, n in links.items() if documents[pair] == most[pair[0]])
        count_sum = sum(n * documents[pair] for pair, n in links.items())
        want[doc_id, n_a, n_b, n_groups, links.total(), n_best, count_sum, digest or ""] += 1
    assert sum(1 for f in found if f[0]) == len(rows) - 3
    assert Counter(tuple(r) for r in token_alignment(spark, str(tmp_path)).collect()) == want


def test_alignment_without_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment(spark, str(tmp_path)).collect() == []


def test_long_groups_converge():
    a_ends = np.append(np.arange(2, 2000, 2), 2001)  # tokens overlap like bricks until both end
    b_ends = np.append(np.arange(1, 2000, 2), 2001)
    a_last, b_last = last_tokens(a_ends, b_ends)
    assert set(a_last) == {len(b_ends) - 1} and set(b_last) == {len(b_ends) - 1}
