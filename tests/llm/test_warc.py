import base64
import gzip
import hashlib

from oplabel.llm.warc import read_captures, write_archives

SCHEMA = "page_id long, url string, html string, digest string, type string"


def test_archives_read_back_exactly(spark, tmp_path):
    shared, tricky = "é" * 500, "<p>WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n</p>🙂\r\n"
    rows = [
        (1, "http://a/", shared), (2, "http://b/", shared), (9, None, shared), (3, "http://c/\r\nX: y", tricky),
        (4, "http://d/", "small"), (5, "http://e/", "small"), (6, "http://f/", None), (7, "http://g/", ""),
        (8, "http://h/", "z" * 999), (10, "http://i/", "z" * 999), (None, "http://j/", shared), (11, "http://k/", "q" * 2_000_000),
        (12, "http://l/", "twice"), (12, "http://l/", "twice"),
    ]
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), path)
    captures = read_captures(spark, path).collect()
    assert len(captures) == len(rows)
    got = {c.capture_id.split(":")[2]: c for c in captures}
    for page_id, url, html in rows:
        c, payload = got["" if page_id is None else str(page_id)], (html or "").encode()
        assert c.response.payload_digest == hashlib.sha1(payload).hexdigest()
        assert c.metadata.payload_bytes == len(payload)
        assert c.request.concurrent_to == c.metadata.concurrent_to == c.response.record_id == c.capture_id
        if page_id in (1, 2):
            assert c.response.type == "revisit" and c.response.refers_to == got["9"].capture_id
        else:
            assert c.response.type == "response" and c.response.refers_to is None
            assert c.response.content == (html or "")
    assert got["9"].response.target_uri is None


def test_equal_rows_keep_captures_of_their_own(spark, tmp_path):
    long = "w" * 2000
    rows = [(None, "http://a/", ""), (None, "http://b/", None), (1, "http://c/", "x"), (1, "http://c/", "x"),
            (2, "http://d/", long), (3, "http://e/", long), (3, "http://e/", long)]
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), path)
    captures = read_captures(spark, path).collect()
    assert sorted(c.request.target_uri for c in captures) == sorted(url for _, url, _ in rows)
    assert all(c.request and c.response and c.metadata for c in captures)
    ids = {c.capture_id for c in captures}
    assert [c.response.refers_to in ids for c in captures if c.response.type == "revisit"] == [True]


def test_no_pages_give_no_captures(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_captures(spark, path).collect() == []


def test_archives_of_other_tools(spark, tmp_path):
    # Made-up records: base32, missing, unknown and wrong digests, a chain of references, and a record about the file.
    def record(kind, name, block, **headers):
        lines = [f"WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}"]
        return "\r\n".join([*lines, *[f"{k.replace('_', '-')}: {v}" for k, v in headers.items()], "", block, "", ""]).encode()

    http = "HTTP/1.1 200 OK\r\n\r\nbody"
    sha1 = hashlib.sha1(b"body")
    digests = {
        "a": "sha1:" + base64.b32encode(sha1.digest()).decode(), "b": "sha256:" + hashlib.sha256(b"body").hexdigest(), "c": None,
        "d": "other:xyz", "e": "sha1:" + "0" * 40,
    }
    responses = [record("response", n, http, **({"WARC_Payload_Digest": d} if d else {})) for n, d in digests.items()]
    others = [
        record("warcinfo", "i", "software: x"), record("request", "r", "GET / HTTP/1.1", WARC_Concurrent_To="<a>"),
        record("metadata", "m", "fetchTimeMs: 5", WARC_Concurrent_To="<r>"), record("metadata", "alone", "x: y", WARC_Concurrent_To="<gone>"),
    ]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in others + responses))
    got = {c.capture_id: c for c in read_captures(spark, str(tmp_path)).collect()}
    assert got.keys() == {"<a>", "<b>", "<c>", "<d>", "<e>", "<gone>"}
    assert got["<a>"].response.payload_digest == sha1.hexdigest()
    assert (got["<a>"].request.record_id, got["<a>"].metadata.record_id) == ("<r>", "<m>")
    assert [got[f"<{n}>"].response.intact for n in digests] == [True, True, None, None, False]
