"""Token counts, links between tokenizers, and record files, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillflow.llm.token_alignment import align_tokens, rate_links
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.token_ids import byte_characters, token_pieces
from tillflow.llm.token_records import crc32c, read_token_records, write_token_records
from tillflow.session import work_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = [
    None, "", " ", "  ", "a", "a ", " a", "a  ", "▁", "a▁b", "▁ ", "<s> </s> <|endoftext|>", "<0x0A>", "\n", "a\n b \t c",
    "日本語 テスト", "naïve café", "\x00 \x7f", "🙂 ok🙂", "don't  stop", "1234567 89", "　wide", "x" * 5_000,
]


def texts(seed: int, number: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["the", "of", "Tokens", "are", "ß", "▁", " ", "  ", "\n", "é", "日", "12", "ing", ",", "."]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(number)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own") for i, t in enumerate([*ODD, *texts(1, 300)])]
    return spark.createDataFrame(rows + rows[4:6], "doc_id long, text string, links string").repartition(3)


def test_token_counts_are_the_library_s(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want = sorted((r.doc_id, len(model.encode(r.text or ""))) for r in docs.collect())
    for frequent in (0, 1_000):
        found = count_tokens(docs.select("doc_id", "text"), PIECES, frequent_words=frequent)
        assert sorted(map(tuple, found.collect())) == want
        assert "hashpartitioning(word" not in found._jdf.queryExecution().toString()


def linked_by_hand(rows) -> dict:
    """Walk through both token lists of each text side by side."""
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters, links, found = byte_characters(), {}, {}
    for row in rows:
        text = " " + (row.text or "")
        one = first.encode(text, add_special_tokens=False) if row.text else None
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(one.ids, one.tokens)] if one else []
        b = []
        for i in second.encode(row.text or ""):
            piece = second.id_to_piece(i)
            byte = re.fullmatch("<0x(..)>", piece)
            b.append((i, bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()))
        groups, own, used = [], [], [0, 0]
        if b"".join(t for _, t in a) == b"".join(t for _, t in b) == text.encode():
            for i in range(len(a)):
                for j in range(used[1], len(b)):
                    if sum(len(t) for _, t in a[: i + 1]) == sum(len(t) for _, t in b[: j + 1]):
                        sides = (a[used[0] : i + 1], b[used[1] : j + 1])
                        groups.append("|".join(",".join(str(n) for n, _ in side) for side in sides))
                        own.append((a[i][0], b[j][0]))
                        used = [i + 1, j + 1]
                        break
        else:
            a = b = []
        links[row.doc_id] = own
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found[row.doc_id] = [len(a), len(b), len(groups), digest]
    counts = Counter(link for row in rows for link in links[row.doc_id])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for id, own in links.items():
        found[id] += [len(own), sum(counts[k] == best[k[1]] for k in own), sum(counts[k] for k in own)]
    return found


def test_links_between_tokenizers(docs):
    kept = docs.filter("doc_id != 22")  # its 5,000 letters take long by hand
    aligned = align_tokens(kept, BYTES, PIECES, keep_groups=True)
    columns = ["n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    rows = rate_links(aligned).collect()
    assert len(rows) == kept.count()
    want = linked_by_hand(kept.collect())
    assert {r.doc_id: [r[c] for c in columns] for r in rows} == want
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in rows if r.groups)
    assert rate_links(align_tokens(docs.limit(0), BYTES, PIECES)).count() == 0
    long = docs.filter("doc_id = 22").select("doc_id", "text")
    assert align_tokens(long, BYTES, PIECES).head().n_groups > 0


def test_checks_of_record_files():
    known = {b"123456789": 0xE3069283, bytes(32): 0x8A9136AA, b"\xff" * 32: 0x62A8AB43, bytes(range(32)): 0x46DD794E, b"": 0}
    content = np.frombuffer(b"".join(known), np.uint8)
    assert crc32c(content, np.cumsum([0, *map(len, known)])).tolist() == list(known.values())


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_record_files_give_back_every_sequence(spark, docs, id_bytes):
    ordered = docs.select("doc_id", "text").repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    folder = f"{work_dir(spark, 'records')}/own"
    write_token_records(token_pieces(ordered, BYTES, 1 << 40, 2).select("doc_id", "ids"), folder, id_bytes=id_bytes)

    whole = Tokenizer.from_file(BYTES)
    want, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 2]
        want.append((row.doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = [(r.doc_id, r.start, bytes(r.ids)) for r in read_token_records(spark, folder).collect()]
    assert found == want
    shuffled = [(r.doc_id, r.start, bytes(r.ids)) for r in read_token_records(spark, folder, seed=5).collect()]
    assert shuffled != want and sorted(shuffled) == want


def test_record_files_that_are_damaged_or_empty(spark):
    rows = spark.createDataFrame([(1, bytes(8)), (2, None), (3, b"\x01\x00\x01\x00")], "id int, ids binary").coalesce(1)
    folder = f"{work_dir(spark, 'records')}/own"
    write_token_records(rows, folder)
    assert [(r.id, r.n_tokens, r.start) for r in read_token_records(spark, folder).collect()] == [(1, 2, 0), (2, 0, 2), (3, 1, 2)]
    (name,) = os.listdir(f"{folder}/data")
    with open(f"{folder}/data/{name}", "r+b") as file:
        file.seek(13)
        file.write(b"\x07")
    with pytest.raises(Exception, match="damaged"):
        read_token_records(spark, folder).collect()
    with pytest.raises(Exception, match="does not fit"):
        write_token_records(rows, f"{folder}-small", id_bytes=2)
    write_token_records(rows.limit(0), f"{folder}-none")
    assert read_token_records(spark, f"{folder}-none").count() == 0
