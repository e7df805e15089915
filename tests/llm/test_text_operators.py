"""Tokens, packing, fingerprints, chats and classifiers on small rows made for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallyframe.llm import bpe, chat, packing, quality, rare_features, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, token_ids string"
TEXTS = ["", None, "Hello  world's 42 ½ ²!\n\n  end ", "don't STOP'LL\x1c\x85x　y", "中文 テスト 🙂🙂", "a" * 3000,
         "<|endoftext|> é", "word " * 4000, "Hello  world's 42 ½ ²!\n\n  end "]


def test_encoding_equals_the_library_and_decodes(spark):
    ranks = bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "unused") for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].token_ids == known.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).count() == 0


def test_every_character_is_split_as_the_library_does():
    ranks = bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    known, own = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={}), bpe.Encoder(ranks)
    for plane in (0, 1, 2, 3, 14):
        for at in range(plane << 16, (plane + 1) << 16, 4096):
            text = "".join(f"a{chr(c)}1{chr(c)}. {chr(c)}" for c in range(at, at + 4096) if not 0xD800 <= c < 0xE000)
            assert own(text).tolist() == known.encode_ordinary(text), hex(at)


def test_perfect_hash_finds_tokens_only():
    ranks = {str(i).encode(): i for i in range(500)}
    table = bpe.PerfectHash(ranks)
    assert all(table.get(k) == v for k, v in ranks.items()) and table.get(b"500") is None
    assert sorted(table.ids) == list(range(500))


def test_packing_is_whole_gapless_and_certified(spark):
    docs = spark.createDataFrame([(i, t, "unused") for i, t in enumerate(TEXTS * 3)], SCHEMA)
    rows = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken").collect()
    known = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    known.encode_special_tokens = True
    for i, text in enumerate(TEXTS * 3):
        ids = np.array(known.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 1024 for r in pieces[1:])
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024 and len(sequences) == -(-sum(r.length for r in rows) // 1024)


def test_partitions_exchange_pieces(spark, monkeypatch):
    rng = random.Random(4)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    pieces = spark.createDataFrame([(x, "a", 1) for x in lengths], "length long, part string, offset int")
    got = packing.pack(pieces, 100, partition_pieces=90)
    assert sorted(r.length for r in got.collect()) == sorted(lengths)
    ends = {}
    for r in got.orderBy("sequence_id", "offset").collect():
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    used = len(ends)
    assert max(ends.values()) <= 100
    monkeypatch.setattr(packing, "IDLE_EXCHANGES", 0)
    assert used < packing.pack(pieces, 100, partition_pieces=90).select("sequence_id").distinct().count()
    counts = {x: lengths.count(x) for x in set(lengths)}
    assert packing.lower_bound(counts, 100) <= used <= packing.lower_bound(counts, 100) * 1.03
    assert packing.lower_bound({51: 10}, 100) == 10 and packing.lower_bound({34: 9}, 100) == 5


def test_certified_partitions_keep_all_but_their_emptiest_sequence():
    def opened(*lengths):
        lengths = np.array(lengths)
        return packing.open_sequences(lengths, np.array(packing.best_fit_decreasing(lengths, 100)[2]), 100).tolist()

    assert opened(60, 50, 40, 30) == [False, True]
    assert opened(100, 60, 40) == [False, False]
    assert opened(60, 55, 30) == [False, True] and opened(60, 60, 60) == [True, False, False]
    # Best fit needs three sequences here, though two would do.
    assert opened(44, 34, 33, 33, 28, 28) == [True, True, True]


def test_window_entropy_and_likeness():
    data = np.frombuffer("the cat sat on the mät aaaaaaaaaaaa".encode() * 9, np.uint8)
    for window in (8, 32):
        plain = [-sum(p * np.log2(p) for p in np.unique(data[i:i + window], return_counts=True)[1] / window)
                 for i in range(len(data) - window + 1)]
        assert np.allclose(rare_features.window_entropy(data, window), plain, atol=1e-4)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(300)) for _ in range(9)]
    made = rare_features.digests(texts + texts[:1] + ["", None, "a" * 5000])
    assert made[0] == made[9] and made[10] == made[11] == "" and made[12]
    assert rare_features.digests(texts[3:4]) == made[3:4]  # neighbours don't matter
    edited = rare_features.digests([text[:1400] + texts[0][:700] for text in texts[1:]])
    for k, one in enumerate(edited, 1):
        assert rare_features.likeness(one, made[k]) > 0.4 > 0.2 > rare_features.likeness(made[k], made[k - 1])


def test_near_copies_are_alike_at_any_length():
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(300))
    other = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(300))
    for short, long in [(250, 260), (200, 300), (250, 1000), (1020, 1030), (260, 1100)]:
        one, near, far = rare_features.digests([text[:short], text[:long], other[:long]])
        assert rare_features.likeness(one, near) > 0.7 > 0.2 > rare_features.likeness(one, far)


def test_chats_read_back(spark):
    # Made-up turns; some imitate the template's marks.
    said = [(1, 0, "user", "a <|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "&lt;| &amp; <|im_sep|>"), (1, 2, "assistant", ""),
            (1, 3, "assistant", "last\n"), (2, None, None, None), (2, 5, "odd\nrole", "é🙂"), (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    rows = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()}
    for key in (1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in said if c == key]
        learned = "".join(t for r, t in turns if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (rows[key].n_turns, rows[key].turns_sha256, rows[key].loss_chars) == (len(turns), digest, len(learned))
        assert rows[key].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    return [" ".join(rng.choices(words, k=rng.randint(20, 150))) for _ in range(900)]


def test_toxic_words_are_found_in_new_texts(spark, prose):
    # Made-up insults share a stem; the last third of the texts is not seen in training.
    rng = random.Random(9)
    rows = []
    for k, text in enumerate(prose):
        words = text.split()
        if k % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "zoquit" + rng.choice(["a", "en", "os", "ly"]))
        rows.append((" ".join(words), int(k % 3 == 0)))
    model = toxicity.train(rows[:600])
    docs = [(k, text, "unused") for k, (text, _) in enumerate(rows[600:] + [("", 0), (None, 0)])]
    got = {r.doc_id: r for r in toxicity.tag(spark.createDataFrame(docs, SCHEMA), model).collect()}
    right = sum((got[k].score >= 0.5) == bool(label) for k, (_, label) in enumerate(rows[600:]))
    assert right >= 0.98 * 300 and got[300].score == got[301].score < 0.5
    assert all("zoquit" in docs[0][1][s.start:s.end] for s in got[0].spans) and got[0].spans


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    scores, step = rng.normal(size=7), rng.normal(size=(2, 2))
    total, ones = np.zeros(2), np.zeros(7)
    for part, (start, size) in enumerate([(0, 5), (5, 2)]):
        for code in range(1 << size):
            tags = [code >> k & 1 for k in range(size)]
            weight = np.exp(sum(s * t for s, t in zip(scores[start:], tags)) + sum(step[a, b] for a, b in zip(tags, tags[1:])))
            total[part] += weight
            ones[start:start + size] += weight * np.array(tags)
    found, _ = toxicity.marginals(scores, np.array([5, 2]), step)
    assert np.allclose(found, ones / np.repeat(total, [5, 2]))


def test_quality_of_new_texts(prose):
    spoil = [str.upper, lambda t: t.replace(" ", "*** "), lambda t: " ".join(w + " " + w for w in t.split())]
    rows = [(text, 1) if k % 2 else (spoil[k // 2 % 3](text), 0) for k, text in enumerate(prose)]
    model = quality.train(rows[:600])
    scores = model.score([text for text, _ in rows[600:]] + [""])
    assert np.mean((scores[:-1] >= 0.7) == [label == 1 for _, label in rows[600:]]) > 0.98 and 0 <= scores[-1] <= 1


def test_votes_equal_those_of_a_plain_search(spark, prose):
    rows = [(text if k % 3 else text.upper(), int(k % 3 > 0)) for k, text in enumerate(prose[:120])]
    rows += [(rows[0][0], k % 2) for k in range(40)]  # copies with either label, more than may vote
    model, texts = quality.train(rows), [text for text, _ in rows[::7]] + prose[200:220] + ["", None, "?!" * 4000]
    known = [model.place([text])[0] for text, _ in rows]
    docs = spark.createDataFrame([(k, text, "unused") for k, text in enumerate(texts)], SCHEMA)
    got = dict(docs.select("doc_id", quality.quality(model)("text")).collect())
    for k, text in enumerate(texts):
        cosines = [float(model.place([text or ""])[0] @ other) for other in known]
        least = sorted(cosines, reverse=True)[quality.NEIGHBOURS - 1] - 1e-9
        votes = [(cosine, label) for cosine, (_, label) in zip(cosines, rows) if cosine >= least and cosine > 0]
        want = sum(c * y for c, y in votes) / sum(c for c, _ in votes) if votes else sum(y for _, y in rows) / len(rows)
        assert got[k] == pytest.approx(want, abs=1e-6)
