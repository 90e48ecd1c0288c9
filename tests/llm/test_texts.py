"""Operators that learn from texts, write files or read pages."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from leadflow.llm.fingerprints import _leaves, compare_versions, edited_leaves, fingerprint, likeness
from leadflow.llm.language_id import fit_languages, identify_languages
from leadflow.llm.main_text import Page, extract_main_text, fit_trees
from leadflow.llm.token_files import read_frames, tokenized, write_token_files
from leadflow.llm.toxicity import fit_toxicity, score_toxicity
from leadflow.llm.warc import normalise_archives, normalised_records, payload, record, split_members
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_languages_of_unseen_texts(spark, docs):
    model = fit_languages(docs)
    rng = random.Random(99)
    new = [(i, sentence(rng, ("aa", "bb")[i % 2], 12)) for i in range(40)]
    new += [(90, None), (91, "12 !"), (92, "Совсем другое письмо")]
    got = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] and not got[i].rejected for i in range(40))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (90, 91)) and got[92].rejected
    empty = identify_languages(docs, fit_languages(docs.limit(0))).collect()
    assert {r.lang_pred for r in empty} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(3)
    # Made-up insult for the test.
    make = lambda i: sentence(rng, "aa", 20) + (" zorgle " if i % 4 == 0 else " ") + sentence(rng, "aa", 20)
    rows = [(i, make(i)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(900, None)],
                                   "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert sum(got[i].predicted == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert got[900].score == got[901].score and got[900].predicted == 0
    assert {r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0}


def test_fingerprints_tell_and_locate_edits(spark):
    text = "\n".join(sentence(random.Random(i), "aa", 30) for i in range(40))
    edited = text[:-300] + "and now something else"
    a, b = fingerprint(text), fingerprint(edited)
    assert a == fingerprint(str(text)) and a.split(";")[0] != b.split(";")[0]
    assert 0.7 < likeness(a, b) < 1 and likeness(a, fingerprint("other")) == 0
    changed = edited_leaves(a, b)
    assert changed and min(changed) > 0.8 * max(changed) and edited_leaves(a, a) == []
    rows = spark.createDataFrame([(1, "x y", "x y"), (2, None, ""), (3, "x", None)], "id int, t string, u string")
    got = {r.id: r for r in compare_versions(rows, "t", ["u"]).collect()}
    assert [got[i].u_likeness for i in (1, 2, 3)] == [1, 1, 0]


def test_edits_are_located_in_texts_without_blanks():
    rng = random.Random(4)
    # Made-up Chinese characters in one paragraph.
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1200))
    a, b = fingerprint(text), fingerprint(text[:300] + "改" + text[301:])
    changed = edited_leaves(a, b)
    assert 0.8 < likeness(a, b) < 1 and 1 <= len(changed) <= 3
    assert all(part.decode() for part in _leaves(text.encode()))


def test_token_files_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, *_ in sorted(documents(), key=lambda r: (r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        want.append((doc_id, start, len(ids), zlib.crc32(raw)))
        start += len(ids)
    assert sorted(map(tuple, tokenized(docs, path, 2).collect()), key=lambda r: r[1]) == want
    folder = f"file://{tmp_path}/tokens"
    files = [r.file for r in write_token_files(docs, folder, path, 2).collect()]
    with open(tmp_path / "tokens" / files[0], "rb") as file:
        one = next(read_frames(file))
        assert list(read_frames(file, [one[0]]))[0] == one
    with pytest.raises(ValueError):
        next(read_frames(io.BytesIO(b"no token file")))
    assert tokenized(docs.limit(0), path, 2).count() == 0


def test_archives_get_a_member_per_record(spark, tmp_path):
    # Made-up records: a response, an empty one and a revisit.
    bodies = [b"HTTP/1.1 200 OK\r\n\r\n<p>one\r\n\r\ntwo</p>", b"", b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 3_000_000]
    whole = gzip.compress(b"".join(record({"WARC-Type": "response", "WARC-Record-ID": f"<{i}>", "X": None}, b)
                                   for i, b in enumerate(bodies)))
    (tmp_path / "a.warc.gz").write_bytes(whole)
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    paths = spark.createDataFrame([(f"file://{tmp_path}/{n}",) for n in ("a.warc.gz", "empty.warc.gz")], "path string")
    got = {r.record_id: (r.read_bytes, r.read_digest) for r in normalised_records(paths).collect()}
    payloads = [b.partition(b"\r\n\r\n")[2] for b in bodies]
    assert got == {f"<{i}>": (len(p), hashlib.sha256(p).hexdigest()) for i, p in enumerate(payloads)}
    # Any record can be read alone by its line in the file beside the archive.
    out = io.BytesIO()
    entries = list(split_members(io.BytesIO(whole), out))
    folder = tmp_path / "out"
    normalise_archives(paths, f"file://{folder}").count()
    lines = [(f, json.loads(line)) for f in folder.glob("*.idx") for line in f.read_text().splitlines()]
    assert [entry for _, entry in lines] == entries
    name, last = lines[-1]
    with open(str(name).removesuffix(".idx"), "rb") as archive:
        archive.seek(last["offset"])
        assert payload(archive.read(last["length"])) == payloads[-1]
    with pytest.raises((ValueError, EOFError)):
        list(split_members(io.BytesIO(whole[:len(whole) // 2]), io.BytesIO()))


def test_main_text_of_pages(spark):
    rng = random.Random(8)
    # Made-up pages with a menu, an advert and a footer around the article.
    page = lambda body: ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>"
                         "Home</a></li><li><a href=y>News</a></li></ul></nav><div class='ad'>Buy now</div>"
                         f"<article>{body}</article><footer>&copy; us</footer></body></html>")
    rows = []
    for i in range(60):
        parts = [sentence(rng, "aa", rng.randint(1, 60)) for _ in range(5)]
        rows.append((i, "u", page(f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p} &amp; <b>x</b>\n y<br>z" for p in parts[1:])),
                     "\n\n".join([parts[0], *(f"{p} & x y z" for p in parts[1:])])))
    rows += [(60, None, None, ""), (61, "u", "", "")]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_trees(pages)).collect()}
    assert got == {r[0]: r[3] for r in rows}
    # Made-up comments and an advert inside the article, and pages that mark no article.
    trees, good = fit_trees(pages), "A long first line, with words. And more of them, as in any article."
    for before, after in (("<article>", "</article>"), ("<div class=post>", "</div>")):
        for inner in ("<section class=comments><h3>Comments</h3><div><p>Nice one, thanks. I agree, fully.</p></div></section>",
                      "<ul id=comment-list><li><p>First! So true, all of it.</p></li></ul>", "<div class=promo><p>Buy, now.</p></div>"):
            odd = [(0, "u", page(f"<h1>Title</h1><p>{good}</p><p>{good}</p>{inner}").replace("<article>", before)
                    .replace("</article>", after))]
            found = extract_main_text(spark.createDataFrame(odd, pages.schema), trees).first().text
            assert found == f"Title\n\n{good}\n\n{good}", (before, inner)
    assert extract_main_text(pages.limit(0), fit_trees(pages.limit(0))).count() == 0
    assert len(Page("<p>a<p>b").nodes) == 3


def test_all_siblings_are_counted():
    rows = Page("<ul>" + "<li>x" * 70 + "</ul>" + "<div>y</div>" * 60 + "<p>z" * 3).features()
    assert rows[-1][2:4].tolist() == [64, 3] and rows[2][2:4].tolist() == [70, 70]


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>some text</p></body></html>",
    "<head><title>t</title><noscript><img src=x></noscript><link href=y><p>some text",
    "<head><title>t</title>\nsome text",
])
def test_a_head_ends_where_the_body_begins(html):
    assert "".join(data for _, _, data in Page(html).texts).strip() == "some text"
