"""Text operators against brute-force versions, exact round trips and held-out accuracy on small rows."""

import functools
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from repoflow.llm import (byte_bpe, language_id, packing, repeated_bytes, simhash, toxicity)

SCHEMA = "doc_id bigint, text string, Score double"  # a column that clashes with a result's name


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], schema)


# Made-up words, so that the texts mean nothing.
rng = random.Random(4)
WORDS = ["".join(rng.choice(["ba", "ko", "ri", "tu", "ne", "sol", "é", "-"]) for _ in range(3)) for _ in range(300)]
ODD = [None, "", " \n\t ", "a", "Ä ß 漢字 😀\x1c\x1f x", "one two", "same same same same", "same same same same",
       "x" * 5000, " ".join(rng.choices(WORDS, k=6000))]


def test_byte_bpe_matches_tiktoken_and_decodes(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    signs = ["a", "B", "é", "'s", "'ll", " ", "  ", "\n", "\t", "1", "½", "!", "$", "\x1c", "\x85", "　", "дом", "漢", "́"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(500)]
    encoded = byte_bpe.decode(byte_bpe.encode(table(spark, texts), ranks), ranks)
    digests = {r.doc_id: r for r in byte_bpe.digests(table(spark, texts), ranks).collect()}
    for r in encoded.collect():
        want = own.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
        d = digests[r.doc_id]
        assert (d.n_tokens, d.ids_sha256) == (len(want), hashlib.sha256(",".join(map(str, want)).encode()).hexdigest())
        assert d.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = packing.packed(table(spark, ODD), keep_ids=True).collect()
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == ids
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, np.uint32).tobytes()) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= packing.LENGTH


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = sorted((rng.randint(1, 100) for _ in range(400)), reverse=True)
    rooms, want = [], []
    for n in lengths:
        fits = [room for room in rooms if room >= n]
        rooms.remove(min(fits)) if fits else None
        room = min(fits) if fits else 100
        want.append(100 - room)
        if room > n:
            rooms.append(room - n)
    assert packing.best_fit_decreasing(lengths, 100)[1] == want


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    base = rng.choices(WORDS, k=400)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(40)]
    texts = ODD + near + [" ".join(base).upper()]
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert sorted((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows) == [
        (i, p, root[i]) for i, p in enumerate(prints)]


def test_bit_sliced_distances():
    prints = np.unique(np.array([rng.getrandbits(64) & ~7 | rng.getrandbits(3) for _ in range(5)] * 1 +
                                [(1 << i) | (1 << j) for i in range(20) for j in range(i)], np.uint64))
    want = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    np.fill_diagonal(want, False)
    assert (simhash.within_radius(prints) == want).all()


def test_repeated_bytes_match_brute_force(spark):
    passage = " ".join(rng.choices(WORDS, k=60))
    texts = ODD + [f"{i} {passage[i:]} end {i}" for i in range(12)] + ["ab" * 400, passage + passage]
    seen = {}
    for t in texts:
        data = (t or "").encode()
        for i in range(len(data) - 99):
            seen[data[i:i + 100]] = seen.get(data[i:i + 100], 0) + 1
    rows = {r.doc_id: r for r in repeated_bytes.removal_report(table(spark, texts), length=100).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if seen[data[p:p + 100]] > 1:
                gone[p:p + 100] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())


def plain_tree_score(training: list[bytes], text: bytes, depth: int = 7) -> float:
    """log10 probability of ``text`` by walking down from the root for every decision, with counts in dictionaries."""
    def decisions(data):
        padded = b" " * depth + data
        for i, byte in enumerate(data):
            bits = f"{byte:08b}"
            for b in range(8):
                yield padded[i:i + depth], bits[:b], int(bits[b])

    counts, longer = {}, {}
    for context, before, bit in (d for t in training for d in decisions(t)):
        for n in range(depth + 1):
            own = context[depth - n:]
            counts.setdefault((own, before), [0, 0])[bit] += 1
            if n:
                longer.setdefault((own[1:], before), set()).add(own)

    def block(zeros, ones):
        estimate = 1.0
        for i in range(zeros):
            estimate *= (i + 0.5) / (i + 1)
        for i in range(ones):
            estimate *= (i + 0.5) / (zeros + i + 1)
        return estimate / 2 + ((zeros == 0) + (ones == 0)) / 4

    @functools.cache
    def coded(own, before):
        alone = block(*counts[own, before])
        if len(own) == depth:
            return alone
        return (alone + math.prod(coded(c, before) for c in longer[own, before])) / 2

    def chance(context, before, bit, n=0):
        own = context[depth - n:]
        seen = counts.get((own, before), [0, 0])
        if n and not sum(seen):
            return None
        estimate = block(seen[0] + 1 - bit, seen[1] + bit) / block(*seen)
        below = chance(context, before, bit, n + 1) if n < depth else None
        if below is None:
            return estimate
        share = block(*seen) / 2 / coded(own, before)
        return share * estimate + (1 - share) * below

    return sum(math.log10(chance(*d)) for d in decisions(text))


def test_language_of_unseen_texts(spark):
    # made-up syllables stand in for three languages, two of them in one family
    kinds = {"en": ["the", "ing", "wh", "and"], "de": ["sch", "ung", "ei", "und"], "fr": ["eau", "oi", "que", "les"]}
    made = [(i, " ".join("".join(rng.choices(s, k=2)) for _ in range(30)), lang)
            for i, (lang, s) in enumerate(list(kinds.items()) * 40)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 60"))
    rows = language_id.predict(docs, model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)
    blank = language_id.predict(table(spark, [None, "", "12 !", "😀😀 🎉", "12–34 €", "。、「」"]), model).collect()
    assert {(r.lang_pred, r.score) for r in blank} == {("und", 0.0)}


def test_gibberish_and_unknown_languages_are_no_known_language(spark):
    # made-up syllables stand in for languages; nothing is marked as "fi", and the last kind is random letters
    kinds = {"en": ["the", "ing", "wh", "and"], "de": ["sch", "ung", "ei", "und"], "fr": ["eau", "oi", "que", "les"],
             "fi": ["kka", "nen", "yy", "ssa"], "": "abcdefghijklmnopqrstuvwxyz"}
    made = [(i, " ".join("".join(rng.choices(s, k=2 if lang else 7)) for _ in range(30)), lang if lang in ("en", "de", "fr") else None)
            for i, (lang, s) in enumerate(list(kinds.items()) * 20)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    kept = language_id.known_language(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {i for i, _, lang in made if lang}


def test_toxicity_of_unseen_inflections():
    # "zargol" is a made-up insult that only appears with new endings in the test
    def text(i, bad):
        words = rng.choices(WORDS, k=150)
        return " ".join(words[:70] + [f"zargol{rng.choice(WORDS)[:3]}"] * bad + words[70:]).encode()

    toxic = np.arange(400) % 2
    model = toxicity.fit([text(i, t) for i, t in enumerate(toxic)], toxic)
    texts = [text(i, i % 2) for i in range(100)]
    ends = np.cumsum([0] + [len(t) for t in texts])
    odds = toxicity.window_scores(model, np.frombuffer(b"".join(texts), np.uint8), ends)
    assert ((odds > np.log(0.3 / 0.7)) == (np.arange(100) % 2 == 1)).mean() >= 0.97


def test_toxicity_is_the_same_beside_any_text():
    # "zargol" is a made-up insult
    toxic = np.arange(200) % 2
    model = toxicity.fit([" ".join(rng.choices(WORDS, k=20) + ["zargol"] * bad).encode() for bad in toxic], toxic)
    for size in range(1, 60):
        text = " ".join(rng.choices(WORDS, k=30)).encode()[:size]
        odds = [toxicity.window_scores(model, np.frombuffer(text + after, np.uint8), np.array([0, size, size + len(after)]))[0]
                for after in (b"", b"zargol zargol", b"argol")]
        odds.append(toxicity.window_scores(model, np.frombuffer(text, np.uint8), np.array([0, 0, size]))[1])
        assert odds == pytest.approx([odds[0]] * 4, abs=1e-6)
