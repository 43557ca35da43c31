"""Text operators against plain versions, on small made-up texts with odd rows among them."""

import collections
import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import encoding, jaccard_join, mixing, packing, quality, repeat_removal, token_counts, token_files, toxicity

WORDS = "river stone cloud paper green lamp table winter seven quiet market garden silver window bread".split()


def made_up_texts():
    random.seed(5)
    prose = lambda n: " ".join(random.choice(WORDS) for _ in range(n)) + "."
    base = prose(120)
    passage = prose(15)
    return [
        None,
        "",
        " \n\t ",
        "one two",
        "One  two",
        base,
        base,
        base.replace("stone", "rock", 1),
        prose(80) + "\n" + passage + "\n" + prose(70),
        prose(90) + "\n" + passage,
        "é" * 60 + " " + passage,
        "a b " * 200,
        prose(6000),
        prose(60) + "\nHome | News | Sport | Contact\nHome | News | Sport | Contact",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", 1) for i, t in enumerate(made_up_texts())]
    # Extra columns carry the names of results; one row is there twice.
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, source string, kept string, size int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_quality_figures_equal_a_plain_count(docs, nothing):
    for r in quality.judge(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.judge(nothing).count() == 0


def test_quality_removes_failing_lines_only(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, prose), (2, prose + "\nHome | News | Sport | Contact"), (3, prose.upper()), (4, prose.replace(" ", "$$$ "))]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id > 0").collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[2].clean_text == prose


def test_repeat_removal_equals_a_scan_of_all_strings(docs, nothing):
    got = {r.doc_id: r for r in repeat_removal.removal_digests(docs).collect()}
    first = {}
    for i, text in enumerate(made_up_texts()):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at : at + 50], i) < i:
                gone[at : at + 50] = [True] * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (len(raw), sum(gone), runs) == (got[i].n_bytes, got[i].n_removed, got[i].n_spans)
        assert hashlib.sha256(kept).hexdigest() == got[i].kept_sha256
    assert repeat_removal.removal_digests(nothing).count() == 0
    assert repeat_removal.without_repeats(docs).columns == docs.columns


def plain_components(texts):
    """Shingle sets of all texts, and the component of each by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = component[i], component[j]
                component = [min(old, new) if c in (old, new) else c for c in component]
    return sets, component


@pytest.mark.parametrize("small_group, block", [(2, 2), (2, 5000), (12, 5000)])
def test_jaccard_components_equal_all_pairs(spark, docs, nothing, small_group, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", block)
    sets, component = plain_components(made_up_texts())
    got = {r.doc_id: r for r in jaccard_join.link_documents(docs).collect()}
    assert [got[i].component_id for i in range(len(sets))] == component
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert jaccard_join.link_documents(nothing).count() == 0


@pytest.mark.parametrize("grow", [True, False])
def test_large_groups_are_decided_within_their_blocks(spark, grow, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 15)
    if not grow:
        itself = lambda table: pa.table({"a": table.column("id"), "b": table.column("id")})
        monkeypatch.setattr(jaccard_join, "_likeliest", itself)
    random.seed(9)
    base, texts = [random.choice(WORDS) + str(i) for i in range(120)], []
    for _ in range(90):
        # Copies with up to six changed words each: some link with each other, some only through others.
        words = list(base)
        for at in random.sample(range(120), random.randrange(7)):
            words[at] = "changed" + str(random.randrange(3))
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(frame).collect()}
    assert [got[i] for i in range(len(texts))] == plain_components(texts)[1]


def encoded(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in made_up_texts()]


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_together_and_as_in_their_text(name):
    encoder = encoding.WordEncoder(encoding.tokenizer_path(name))
    library, asked = encoder.tokenizer, []

    class Counting:
        encode = library.encode

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    # Made up for the test: white space of all widths, marks that combine, special tokens, control characters.
    parts = ["a", "The", "don't", "'s", "é", "中文", " ", " ", "  ", "\n", "\t", "\xa0", "\u3000", ".", ",", "“", "<", "\u0338", "\x01", "İ", "7", "<|endoftext|>"]
    draw = random.Random(5)
    odd = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    plain = [" ".join("".join(draw.choices("aeinrst", k=6)) for _ in range(50)) for _ in range(100)]
    for texts in (odd, plain):
        asked.clear()
        found = [ids.tolist() for ids in encoder.encode(texts)]
        assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    # The last texts hold thousands of new words, which a few calls encode.
    assert 0 < len(asked) < 100


def test_token_files_round_trip(spark, docs, scratch):
    once = docs.dropDuplicates(["doc_id"])
    token_files.write_token_files(once, f"{scratch}/ids")
    rows = token_files.token_digests(token_files.read_token_files(spark, f"{scratch}/ids")).orderBy("doc_id").collect()
    start = 0
    for r, ids in zip(rows, encoded("byte_bpe_50k.json"), strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packing_is_whole_gapless_and_tight(docs, nothing):
    got = packing.pack(docs.dropDuplicates(["doc_id"])).orderBy("doc_id", "piece").collect()
    want = [
        (i, n, at, len(ids[at : at + 2048]), crc(ids[at : at + 2048]))
        for i, ids in enumerate(encoded("word_bpe_49k.json"))
        for n, at in enumerate(range(0, len(ids), 2048))
    ]
    assert [tuple(r)[:5] for r in got] == want
    ends = collections.defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(r.length for r in got) // 2048) + 1
    assert packing.pack(nothing).count() == 0


@pytest.mark.parametrize("counts", [{100: 10_000}, {n: 50 + n for n in range(20, 300, 7)}, {1: 5000}, {30: 9, 1500: 4}])
def test_short_pieces_fill_sequences(counts):
    plan = packing.packing_plan(counts, 2048)
    used = collections.Counter()
    for pattern, n in plan:
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += n
    assert used == counts
    least = max(-(-sum(k * n for k, n in counts.items()) // 2048), sum(n for k, n in counts.items() if k > 1024))
    assert sum(n for _, n in plan) <= 1.03 * least + 1


def test_longest_match_counts_equal_greedy_splitting(docs):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    entries = set(vocabulary)
    for r in token_counts.count_tokens(docs).collect():
        n = 0
        for word in (made_up_texts()[r.doc_id] or "").encode().split():
            rest = b" " + word
            while rest:
                rest = rest[next(k for k in range(len(rest), 0, -1) if rest[:k] in entries) :]
                n += 1
        assert r.n_tokens == n
    counter = token_counts.LongestMatchCounter([b"ab", b"abcd", b"c"])
    assert [counter.count(w) for w in (b"", b"abc", b"abcd", b"abcab", b"x", b"a")] == [0, 2, 1, 3, 1, 1]


def test_mix_targets_and_reruns(spark, nothing):
    assert mixing.targets({"a": 100, "b": 100, None: 100}, (5, 2, 1), 1.5, 2) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})
    rows = [(i, "w " * (1 + i % 50), "ab"[i % 2]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert sorted(got) == sorted(mixing.mix(docs.repartition(5)).collect())
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert all(r.taken <= 2 * r.size for r in own)
    assert mixing.mix(nothing).count() == 0


def test_toxicity_finds_misspelt_insults_in_unseen_texts(spark, docs):
    # Made-up insult, so that nothing depends on real ones.
    random.seed(2)
    text = lambda bad: " ".join([random.choice(WORDS) for _ in range(60)] + [bad] * bool(bad) + [random.choice(WORDS) for _ in range(9)])
    bad = lambda: "grumblesnout" + random.choice(["", "s", "ed", "y", "ing"])
    model = toxicity.train([text(bad() if i % 2 else "") for i in range(200)], [i % 2 for i in range(200)])
    rows = [(i, text("grumblesnoutish" if i % 2 else "")) for i in range(40)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 38
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
