"""The text operators against plain Python versions, on small rows that include odd ones."""

import collections
import hashlib
import os
import re
import string
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundtrace.llm import decontamination, fingerprints, jaccard, mixing, personal_data, quality, repeated_text, token_counts, token_files
from tests.llm.rows import documents, edited, odd_documents, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows).cache()


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, []).select("*")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tuples(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_token_counts(docs, none, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = rows + [(70, "<|endoftext|>It's <|startoftext|>a 'S!'s, x.Y", "s0")]
    got = tuples(token_counts.token_counts(documents(docs.sparkSession, rows), TOKENIZER))
    assert got == sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert token_counts.token_counts(none, TOKENIZER).count() == 0


def test_token_files_round_trip(spark, docs, none, rows, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, end_id=2, block_ids=1000)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for i, t, _ in rows}
    assert [r["id"] for r in got] == sorted(i for i, _, _ in rows)
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (start, len(ids[r["id"]]) // 4, zlib.crc32(ids[r["id"]]), ids[r["id"]])
        start += r["n_tokens"]
    token_files.write_token_files(none, str(tmp_path / "none"), TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def link_components(rows):
    sets = []
    for _, text, _ in rows:
        w = words((text or "").translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and (100 * common >= 75 * len(sets[a] | sets[b]) or rows[a][0] == rows[b][0]):
                parent[top(a)] = top(b)
    least = {}
    for k, (i, _, _) in enumerate(rows):
        least[top(k)] = min(i, least.get(top(k), i))
    return sorted((i, len(sets[k]), least[top(k)]) for k, (i, _, _) in enumerate(rows))


def test_jaccard_components(docs, none, rows):
    assert tuples(jaccard.jaccard_components(docs)) == link_components(rows)
    assert jaccard.jaccard_components(none).count() == 0


def test_one_document_of_each_group_stays(docs, rows):
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert [r[0] for r in tuples(kept, "doc_id")] == sorted({i for i, _, c in link_components(rows) if i == c})


def test_rows_without_an_id_or_with_a_shared_one_stay_if_their_texts_differ(spark):
    text = [prose(i, 80) for i in range(8)]
    rows = [(None, text[0]), (None, text[1]), (None, edited(text[1], 1, 1)), (None, None), (None, None), (None, edited(text[2], 2, 1))]
    rows += [(1, text[2]), (1, text[2]), (1, text[3]), (2, text[4]), (3, text[3]), (4, text[5]), (4, edited(text[5], 3, 1))]
    got = [(r["doc_id"], r["text"]) for r in jaccard.one_of_each_group(documents(spark, [(*r, "s") for r in rows])).collect()]
    count = collections.Counter((i, next((k for k, t in enumerate(text) if w and t[:20] == w[:20]), None)) for i, w in got)
    assert count == {(None, 0): 1, (None, 1): 1, (None, None): 2, (1, 2): 1, (1, 3): 1, (2, 4): 1, (4, 5): 1}


def test_mix_reaches_the_targets(docs, none, rows):
    sized = lambda df: df.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    got = mixing.mix_sources(sized(docs), block_words=64).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, len(words(t))) for i, t, _ in rows)
    held, taken = collections.Counter(), collections.Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        held[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    weight = dict(zip([*sorted(s for s in held if s is not None), None], (5, 2, 1, 5, 2, 1)))
    capped = set()
    while True:  # share anew what the capped sources leave over
        left = 1.5 * sum(held.values()) - sum(2 * held[s] for s in capped)
        open_ = sum(weight[s] for s in held if s not in capped)
        target = {s: 2 * held[s] if s in capped else weight[s] * left / open_ for s in held}
        over = {s for s in held if s not in capped and target[s] > 2 * held[s]}
        if not over:
            break
        capped |= over
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 1 for s in held)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(sized(docs), block_words=64).collect()), key=str)
    assert mixing.mix_sources(sized(none)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_sources_keep_their_shares_along_the_mix(spark):
    rows = [(i, prose(i, 40 + i % 50), "abc"[i % 3]) for i in range(600)]
    docs = documents(spark, rows)
    got = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), block_words=64).collect()
    turns = {slot: r["source"] for r in got for slot in r["slots"]}
    order, total = [turns[slot] for slot in sorted(turns)], collections.Counter(turns.values())
    seen = collections.Counter()
    for k, source in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[s] - k * total[s] / len(order)) <= 6 for s in total)
    assert len(order) > 500


@pytest.mark.parametrize("short", [[], ["One", "is three short ha"]])
def test_contamination(spark, docs, none, rows, short):
    greek = " ".join(f"ΛΈΞΗ{k}" for k in range(7)) + " ΟΔΟΣ.Α ΣΑΣ'Σ ΣΟΦΟΣ-ς"
    docs, rows = documents(spark, greek_rows := [*rows, (80, greek, "s0"), (81, f"x {greek.swapcase()}", "s0")]), greek_rows
    items = [("g", greek), ("b", rows[5][1][:300]), ("a", prose(2, 60).upper()), ("c", None), ("d", "..."), ("e", prose(77, 30)), *((f"s{k}", t) for k, t in enumerate(short))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    want = []
    for i, text, _ in rows:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        want.append((i, len(w), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id string, text string")
    assert tuples(decontamination.contamination(docs, table), "doc_id", "n_words", "n_hit", "items") == sorted(want)
    kept = decontamination.without_benchmark(docs, table)
    assert kept.columns == docs.columns and kept.count() == sum(not w[2] for w in want)
    assert decontamination.contamination(none, table).count() == 0


def test_repeated_strings(docs, none, rows):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    starts = collections.Counter(b[k : k + 200] for _, b in texts for k in range(len(b) - 199))
    want = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if starts[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    assert tuples(repeated_text.without_repeats(docs).withColumn("kept", F.sha2("kept", 256))) == sorted(want)
    assert repeated_text.without_repeats(none).count() == 0


def test_fingerprints(docs, none, rows):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert got[20]["fingerprint"] == got[21]["fingerprint"] != got[0]["fingerprint"]
    assert got[20]["near_next"] == 1.0 and got[0]["near_next"] < 0.1 and got[51]["near_next"] == 1.0
    text = {i: t or "" for i, t, _ in rows}
    cut = text[0][: len(text[0]) - len(text[0]) // 2] + text[1][: len(text[0]) // 2]
    assert got[0]["edited_sha256"] == hashlib.sha256(cut.encode()).hexdigest() and got[0]["n_chars"] == len(text[0])
    assert got[63]["edited_sha256"] == hashlib.sha256((text[63][:1200] + text[0][:1200]).encode()).hexdigest()
    for i in range(31, 36):
        w = lambda t: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)}
        true = len(w(text[i]) & w(text[i + 1])) / len(w(text[i]) | w(text[i + 1]))
        assert abs(got[i]["near_next"] - true) < 0.2
    assert fingerprints.fingerprint_edits(none).count() == 0


def hash64(values, seed=42):
    """Spark's xxhash64 of several values: each one's hash is the seed of the next."""
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else (v % 2**64).to_bytes(8, "little"), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_bins(text):
    hashes = [hash64([w]) for w in re.findall(r"[^\x20\x09-\x0D]+", text.lower())]
    least = {}
    for h in {hash64(hashes[k : k + 5]) for k in range(max(1, len(hashes) - 4))} if hashes else ():
        least[h >> 57] = min(h, least.get(h >> 57, h))
    return [least.get(b, least[min(least, key=lambda m: (hash64([b, m]), least[m]))]) & 255 for b in range(-64, 64)] if least else []


def test_fingerprints_of_widely_spread_ids(spark):
    ids = [-(2**63), -5, *range(40), *range(2**40, 2**40 + 40), 2**62, 2**63 - 1]
    rows = [(i, prose(k, 3 * k % 50) if k % 9 else None, "s0") for k, i in enumerate(ids)]
    plain = fingerprints.fingerprint_edits(documents(spark, rows))
    few, fingerprints.BUCKET_ROWS = fingerprints.BUCKET_ROWS, 1
    try:
        dealt = fingerprints.fingerprint_edits(documents(spark, rows)).collect()
    finally:
        fingerprints.BUCKET_ROWS = few
    assert sorted(dealt) == sorted(plain.collect())

    def alike(a, b):
        same = sum(x == y for x, y in zip(a, b)) / 128
        return max(0.0, (same - 1 / 256) / (1 - 1 / 256)) if a and b else float(a == b)

    for got, (k, (i, text, _)) in zip(sorted(dealt), enumerate(rows), strict=True):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        bins, edited_bins, next_bins = (plain_bins(t) for t in (text, edited, following))
        assert tuple(got)[:5] == (i, len(text), hashlib.sha256(edited.encode()).hexdigest(), bytes(bins).hex(), bytes(edited_bins).hex())
        assert tuple(got)[5:] == pytest.approx((alike(bins, edited_bins), alike(bins, next_bins)))


def test_personal_data(spark, none):
    # Addresses and numbers are made up for the test.
    texts = {
        1: ("é a.b@c.de_x@y.zz, 1.2.3.004 256.1.1.1", "email:2:10,email:10:17,ip:19:28"),
        2: ("4111 1111 1111 1111 +1 (555) 010-0199.", "card:0:19,phone:20:37"),
        3: ("4111 1111 1111 1112 and +12", ""),
        4: ("a" * 50_000 + "@", ""),
        5: (None, ""),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()] * 2, "doc_id int, text string")
    got = tuples(personal_data.personal_data(docs).select("doc_id", personal_data.listed(F.col("base"))))
    assert got == sorted((i, spans) for i, (_, spans) in texts.items() for _ in range(2))
    assert personal_data.personal_data(none).count() == 0


def test_other_forms_of_personal_data_are_found_in_a_small_table(spark):
    # Addresses and numbers are made up for the test.
    texts = {
        1: ("Please call (555) 010-0199 today", "phone:12:26"),
        2: ("write to jane.doe [at] example [dot] com for more", "email:9:40"),
        3: ("the host, 2001:db8:85a3::7334, is down", "ip:10:29"),
        4: ("It was 12:30:45 on 2019-10-11, look at page.html", ""),
        5: ("card 4111.1111.1111.1111 was used", "card:5:24"),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id int, text string")
    got = dict(tuples(personal_data.personal_data(docs).select("doc_id", personal_data.listed(F.col("spans")))))
    assert got == {i: spans for i, (_, spans) in texts.items()}


def test_quality_on_held_out_documents(spark, none):
    good = [(i, prose(i, 60 + i % 90), 1) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in prose(i, 50).split()), 0) for i in range(150)] + [(2000 + i, (prose(i, 1) + " ") * 90, 0) for i in range(150)]
    docs = spark.createDataFrame([r[:2] for r in good + junk] + [(5000, None), (5000, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in good + junk], "doc_id bigint, quality int")
    got = quality.quality_scores(docs, labels)
    held = got.where("held_out").join(labels, "doc_id")
    assert held.count() > 80 and held.where("predicted = quality").count() >= 0.97 * held.count()
    assert got.count() == 602 and got.where("score between 0 and 1").count() == 602
    assert quality.quality_scores(docs, labels.where("quality = 1")).select("score").distinct().count() == 1
    assert quality.quality_scores(none, labels).count() == 0


def test_near_copies_link_through_each_other(spark):
    text = prose(5, 200)
    chain = [text]
    for k in range(12):
        chain.append(edited(chain[-1], k, 3))
    rows = [(i, t, "s") for i, t in enumerate(chain)]
    assert tuples(jaccard.jaccard_components(documents(spark, rows))) == link_components(rows)


def test_block_pairs_are_those_that_sizes_and_positions_allow():
    pick = np.random.default_rng(3)
    n = 900
    size = pick.integers(20, 60, n)
    rows = np.stack([pick.integers(-2, 3, n), size, (pick.random(n) * size / 4).astype(int), pick.choice([1, 1, 1, 2, 5, 7, 8, 9], n), pick.choice([-1, 1], n)], axis=1)
    rows[:, 4] *= rows[:, 0] > 0  # lists that are not divided
    rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
    want = set()
    for i, (of, s, p, c, part) in enumerate(rows.tolist()):
        for j, (of_j, t, q, d, other) in enumerate(rows[:i].tolist()):
            if of == of_j and c != d and (part != other or part == 0) and 175 * min(s - p, t - q) >= 75 * (s + t):
                want.add((j, i))
    got = [(min(a, b), max(a, b)) for first, second in jaccard.block_pairs(*rows.T) for a, b in zip(first.tolist(), second.tolist())]
    assert len(got) == len(set(got)) and set(got) == want and want


@pytest.mark.parametrize("list_rows", [jaccard.LIST_ROWS, 3])
def test_groups_of_near_copies_link_through_members_of_other_groups(spark, monkeypatch, list_rows):
    monkeypatch.setattr(jaccard, "LIST_ROWS", list_rows)
    rows = []
    for group in range(6):
        # Each text replaces further words of the last, so that only neighbours link across a group.
        text = prose(40 + group, 160).split(" ")
        for step in range(12):
            text[12 * step : 12 * step + 4] = prose(900 + 20 * group + step, 4).split(" ")
            rows += [(1000 * step + 10 * group + copy, edited(" ".join(text), copy, copy // 2), "s") for copy in range(4)]
    assert tuples(jaccard.jaccard_components(documents(spark, rows))) == link_components(rows)
