"""The corpus operators against plain Python versions, on small made-up tables.

All texts, credentials and URLs here are invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe, language, line_dedup, minhash, mixing, quality, secret_scan, token_store, url_rules, vectors
from caseflow.llm.graph import UnionFind

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, size string, kept string"


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, copies, near copies, and odd cases."""
    rng = random.Random(3)
    out: dict[int, str | None] = {i: sentence(rng, 80) for i in range(40)}
    for i in range(40, 80):
        words = out[i % 8].split()
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
        out[i] = " ".join(words)
    odd = [None, "", " \n\t", "one", "One", "a b", "ends here\n", "é ü ñ 😀", "7" * 300, "long " * 30_000]
    return out | dict(enumerate(odd, 80))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def components(nodes, linked) -> dict:
    root = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_differences_from_a_centre_lose_no_link(spark):
    """Edited copies of two sets, most of them close to the limit of 0.8, and sets that share little."""
    draw = random.Random(5)
    sets = {}
    for node in range(120):
        base = set(range(100)) if node % 3 else set(range(50, 170))
        for _ in range(draw.choice((0, 3, 7, 9, 11, 14, 60))):
            base.discard(draw.choice(sorted(base)))
            base.add(draw.choice((draw.randrange(1000, 1040), draw.randrange(10**6))))
        sets[node] = base
    table = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "node bigint, items array<bigint>")
    members = table.select(F.lit(1).cast("bigint").alias("group"), "node", F.size("items").alias("n"),
                           F.when(F.col("node").isin(1, 2), 1).otherwise(F.col("node")).cast("bigint").alias("component"))
    wanted, found = UnionFind(), UnionFind()
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    pairs = {tuple(sorted(r)) for r in minhash._pairs_by_differences(members, table, 80).collect()}
    for a, b in linked:
        wanted.join(a, b)
    for a, b in pairs & linked:
        found.join(a, b)
    for groups in (wanted, found):
        groups.join(1, 2)
    assert [found.find(x) for x in sets] == [wanted.find(x) for x in sets]
    assert len({wanted.find(x) for x in sets}) > 10
    assert len(pairs) < len(sets) * (len(sets) - 1) / 4


def test_near_duplicates_equal_all_pairs(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}

    sets = {i: shingles(t) for i, t in texts.items()}
    expected = components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = minhash.near_duplicates(docs, 2, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 2**63, 1300).astype(np.uint64)
    a, b = minhash.super_minhash([items[:1000], items[300:]], 240)
    assert abs((a == b).mean() - 700 / 1300) < 0.12
    assert (minhash.super_minhash([items[:0]], 8) == np.iinfo(np.uint64).max).all()


def test_shared_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(5)
    passage = "\n".join(sentence(rng, 30) for _ in range(2))
    own = [sentence(rng, 12) for _ in range(6)]
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\nshort line"), (3, f"short line\n{own[3]}"),
            (4, f"{passage}\n{own[4]}\n{passage}"), (5, None), (6, ""), (7, passage), (None, passage), (3, f"short line\n{own[3]}")]
    out = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    text = {r.doc_id: r.text for r in out if r.doc_id}
    assert text == {1: rows[0][1], 2: f"{own[2]}\nshort line", 3: rows[2][1], 4: own[4], 5: None, 6: "", 7: ""}
    assert [r.text for r in out if r.doc_id is None] == [passage] and len(out) == len(rows)


def test_passages_inside_lines_are_removed_to_their_ends(spark):
    rng = random.Random(8)
    passage, long, own = sentence(rng, 50, 10**6), sentence(rng, 3000, 10**6), [sentence(rng, 20, 10**6) for _ in range(9)]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}  {passage}\t{own[3]}\n{own[4]}"),
            (3, f"{own[5]} {passage.replace(' ', chr(10), 20)}\r\n{own[6]}"), (4, f"{own[7]} {' '.join(passage.split()[1:])} {own[8]}"),
            (5, long), (6, f"own {long} words"), (2, f"{own[0]} other text")]
    out = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == sorted([
        rows[0], (2, f"{own[2]}  {own[3]}\n{own[4]}"), (3, f"{own[5]}\n{own[6]}"), rows[3], rows[4], (6, "own words"), rows[6]])


def test_blocks_of_short_lines_equal_all_common_blocks(spark):
    rng = random.Random(6)
    lines = ["}", "", "a b", "c d e", "f", "g h i j", "k l", "m n o p q r s t u"]
    made = {i: rng.choices(lines, k=rng.randrange(1, 14)) for i in range(60)}
    expected = {}
    for i, own in made.items():
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                block = own[a:b]
                if len(" ".join(block).split()) >= 8 and any(
                        made[k][j:j + b - a] == block for k in range(i) for j in range(len(made[k]))):
                    gone.update(range(a, b))
        expected[i] = [x for j, x in enumerate(own) if j not in gone and x]
    table = spark.createDataFrame([(i, "\n".join(x)) for i, x in made.items()], "doc_id bigint, text string")
    found = {r.doc_id: [x for x in r.text.split("\n") if x] for r in line_dedup.remove_shared_passages(table).collect()}
    assert found == expected
    assert sum(len(x) for x in expected.values()) + 100 < sum(x != "" for own in made.values() for x in own)


def test_patience_alignment_keeps_order():
    assert line_dedup.patience_pairs([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert line_dedup.patience_pairs([], [1]) == []


def sainte_lague(shares: dict, seats: int) -> dict:
    won = dict.fromkeys(shares, 0)
    for _ in range(seats):
        best = max(sorted(shares), key=lambda k: shares[k] / (2 * won[k] + 1))
        won[best] += 1
    return won


@pytest.mark.parametrize("seats", [1, 5, 40, 333])
def test_apportionment_equals_highest_quotients(spark, seats):
    rng = random.Random(seats)
    shares = {f"k{i:02}": rng.randrange(1, 5000) + rng.random() for i in range(25)}
    rows = spark.createDataFrame([(k, v, seats) for k, v in shares.items()], "key string, share double, seats bigint")
    found = {r.key: r.quota for r in mixing.apportion(rows, [], "key", "share", "seats").collect()}
    assert {k: found.get(k, 0) for k in shares} == sainte_lague(shares, seats)


def test_mix_reaches_targets(docs, texts):
    out = mixing.mix_sources(docs, mixing.word_count("text")).toPandas()
    assert dict(zip(out.doc_id, out["size"], strict=True)) == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert (out.taken <= 3 * out["size"]).all()
    taken = out.assign(source=docs.toPandas().set_index("doc_id").source.reindex(out.doc_id).values).groupby("source", dropna=False)
    for _, rows in taken:
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= mixing.BLOCK_WORDS
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.select(F.sum(mixing.word_count("text"))).first()[0] == out.taken.sum()


def test_byte_bpe_joins_like_one_run(texts):
    ranks = byte_bpe.read_ranks()
    whole, halved = byte_bpe.ByteBpe(ranks, leaf=1 << 30), byte_bpe.ByteBpe(ranks, leaf=16)
    rng = random.Random(9)
    cases = [t[:3000] for t in texts.values() if t] + ["", "it's  we'll\n\n  x1y2 ", "ab" * 400, " " * 200 + "a", "!?" * 99]
    cases += ["".join(rng.choices("ab 1'\n é.s", k=300)) for _ in range(60)]
    for text in cases:
        assert halved.encode(text) == whole.encode(text)
        assert halved.decode(halved.encode(text)) == text.encode()


def test_encoded_documents_decode_to_their_texts(docs, texts):
    for row in byte_bpe.encode_documents(docs, byte_bpe.read_ranks()).collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_languages_of_held_out_texts(spark):
    words = {"aa": "kala mana lisa tuna", "bb": "stro grim brok welt"}
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(words[lang].split(), k=20)), lang) for lang in words for _ in range(20)] + [(None, "aa"), ("x", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("Mana lisa!",), ("welt stro",), ("12 !",), ("",), (None,)], "text string")
    found = [r.x for r in asked.coalesce(1).select(language.predicted_language("text", profiles).alias("x")).collect()]
    assert [x.lang for x in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= x.score <= 1 for x in found)


def test_known_secrets_and_random_strings(spark):
    digest = hashlib.sha256(b"test").hexdigest()
    rows = [(1, f"é api_key = '{'Ab3' * 5}' then {digest}"), (2, "AKIA" + "Q7" * 8 + " token: short"), (3, None), (4, ""),
            (5, f"see {digest.upper()} and thingsThatLookLikeNames")]
    rng = random.Random(4)
    corpus = spark.createDataFrame([(i, sentence(rng, 50).replace("w", "name")
                                     + " ordinary words that people write in their things and names") for i in range(30)],
                                   "doc_id bigint, text string")
    model = secret_scan.learn_models(secret_scan.labelled_samples(corpus))
    out = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    spans = {r.doc_id: [(s.kind, rows[r.doc_id - 1][1][s.start:s.end]) for s in [*r.known, *r.random]] for r in out}
    assert spans[1] == [("assign", f"api_key = '{'Ab3' * 5}"), ("hex", digest)]
    assert spans[2] == [("access", "AKIA" + "Q7" * 8)]
    assert spans[3] == spans[4] == []
    assert spans[5] == [("random", digest.upper())]


def test_random_strings_are_found_behind_names(spark):
    """The secrets are drawn at random for this test; none is real."""
    rng = random.Random(12)
    corpus = spark.createDataFrame([(i, "the database connection of this production service and its credentials "
                                     "are ordinary words that people write in their settings") for i in range(30)],
                                   "doc_id bigint, text string")
    model = secret_scan.learn_models(secret_scan.labelled_samples(corpus))
    names = ["", "DATABASE_CONNECTION=", "aws_credentials_production=", "production-service/settings="]
    made = ["".join(rng.choices(secret_scan.ALPHABET[:62], k=24)) for _ in range(80)]
    texts = [f"é {names[i % 4]}{x}{'_production_service_settings' * (i % 3)} end" for i, x in enumerate(made)]
    texts += [f"{made[0]}_{'production_service_' * 4}{made[1]}", *made]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.random] for r in secret_scan.find_secrets(table, model).collect()}
    alone = [found[81 + i] for i in range(80)]
    assert [found[i] for i in range(80)] == alone
    assert sum(x == [y] for x, y in zip(alone, made, strict=True)) >= 76
    assert found[80] == made[:2]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 12))
    points = np.concatenate([points, points[:20] + rng.normal(size=(20, 12)) * 0.3, points[:5]])
    rows = [(i, i % 2, p.tolist()) for i, p in enumerate(points)]
    rows += [(90, 0, None), (91, 0, [0.0] * 12), (92, 0, [float("nan")] * 12), (93, None, rows[0][2]), (94, 0, rows[0][2][:5]), (95, 0, [])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = lambda a, b: a < 85 and b < 85 and a % 2 == b % 2 and a != b and unit[a] @ unit[b] >= 0.93
    nodes = [r[0] for r in rows]
    expected = components(nodes, near)
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    found = vectors.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {a: (sum(near(a, b) for b in nodes), expected[a]) for a in nodes}
    assert vectors.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0


def test_vector_links_across_parts_of_a_label(spark, monkeypatch):
    """Made-up vectors in so many lists and parts that most links cross them."""
    monkeypatch.setattr(vectors, "LIST_SIZE", 10)
    monkeypatch.setattr(vectors, "BLOCK", 40)
    monkeypatch.setattr(vectors, "PART_BYTES", 1)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(90, 12))
    points = np.concatenate([points, points[:70] + rng.normal(size=(70, 12)) * 0.3]).astype(np.float32)
    unit = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    expected = components(range(160), lambda a, b: near[a, b])
    table = spark.createDataFrame([(i, 1, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, label int, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {a: (near[a].sum() - 1, expected[a]) for a in range(160)}


def test_vectors_are_sent_once_however_many_lists_they_open(spark, monkeypatch):
    def count(index, least, width):
        return lambda block: pa.table({"node": block["node"], "links": pa.array([1] * len(block), pa.int64()), "root": block["node"]})

    monkeypatch.setattr(vectors, "LIST_SIZE", 10)
    monkeypatch.setattr(vectors, "_compare", count)
    points = np.random.default_rng(4).normal(size=(200, 12))
    table = spark.createDataFrame([(i, 1, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, label int, embedding array<double>")
    assert {r.n_links for r in vectors.near_duplicate_vectors(table).collect()} == {1}


def test_quality_findings_equal_plain_counts(spark, docs, texts):
    good = spark.createDataFrame([(i,) for i in range(20)], "doc_id bigint")
    for row in quality.judge(docs, good).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        again = {w for w in set(windows) if len(windows) < 5000 and windows.count(w) > 1} or (set(windows) if len(windows) > 5000 else set())
        covered = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.kept <= (not row.base_failed)


def test_wavelet_matrix_reads_counts_and_finds():
    values = np.random.default_rng(7).integers(0, 700, 5000).astype(np.int32)
    matrix = token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.of(values).to_bytes())
    assert (matrix.unpack() == values).all() and (matrix.read(40, 99) == values[40:99]).all()
    for value in (0, 5, 699, 5000):
        assert matrix.positions(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, 1234) == (values[:1234] == value).sum()
    assert token_store.WaveletMatrix.of(values[:0]).unpack().tolist() == []


def test_stored_tokens_equal_the_tokenizer(spark, docs, texts, tmp_path):
    import zlib

    from tokenizers import Tokenizer

    definition = token_store.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    token_store.write_shards(docs, str(tmp_path / "shards"), definition)
    start = 0
    for row in sorted(token_store.read_documents(spark, str(tmp_path / "shards")).collect()):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_url_rules_pick_the_longest_site(spark):
    rules = [url_rules.site_rule("net/", "block"), url_rules.site_rule("example.net/en/", "allow"), url_rules.word_rule("casino")]
    urls = {"http://A.Example.NET/en/x?y": "example.net/en/", "http://example.net/fr/": "net/", "http://badexample.net/en/": "net/",
            "http://example.net": None, "https://my-casino.org/#a": "casino", "https://casinos.org/": None, "no address": None, None: None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    assert (found[0].host, found[0].path, found[6].host) == ("a.example.net", "/en/x", "")


def test_pipeline_handles_odd_and_empty_tables(spark, docs):
    import corpus_pipeline

    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = corpus_pipeline.written(stage(spark, table, ""), "stage")
            assert out.columns == docs.columns
            table = out
        corpus_pipeline.encode_tokens(spark, table, "").collect()


def test_stored_ids_equal_the_library_on_random_words():
    """Words of many scripts, marks and signs, often before a full stop or comma."""
    from tokenizers import Tokenizer

    definition = token_store.read_definition()
    library = Tokenizer.from_str(definition)
    rng = random.Random(8)
    signs = [*"aAzZ09.,;'-_<|>\"()", *"éÉßıİŞğÇñŉǅªº³½µŒ", *"ΑΩςдЖאبकி漢字カ한", "\u0301", "\u0307", "\u0328", "\u200d", "\xa0", "\xad", "😀", "ﬁ", "İ", "İ"]
    texts = []
    for _ in range(4000):
        words = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 7))) + rng.choice(["", ".", ",", ".,"]) for _ in range(4)]
        texts.append(" ".join(words))
    coded = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, coded)])
    ids, lengths = token_store.WordTokenizer(definition).encode(np.frombuffer(b"".join(coded), np.uint8), offsets, token_store.END_ID)
    ends = np.cumsum(lengths)
    for text, start, end in zip(texts, ends - lengths, ends, strict=True):
        assert [*library.encode(text, add_special_tokens=False).ids, token_store.END_ID] == ids[start:end].tolist(), text


def test_known_words_do_not_go_to_the_tokenizer_again():
    """Neither in capitals nor before a comma or full stop."""
    tokenizer = token_store.WordTokenizer(token_store.read_definition())

    def ids(text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return tokenizer.encode(data, np.array([0, len(data)]), token_store.END_ID)[0].tolist()

    first = ids("One café , more . one")
    tokenizer._tokenizer = tokenizer._letters = None
    assert ids("ONE café, More. oNE") == first
