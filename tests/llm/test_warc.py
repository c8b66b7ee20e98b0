import base64
import hashlib

from daybatch.llm import warc

#: Made up: a payload that holds what looks like a whole record.
FAKE = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def test_round_trip(spark, tmp_path):
    pages = [(5, "u", "same"), (3, "u\r\nv", "same"), (9, None, "same"), (1, "u", None), (2, "u", ""), (None, "u", "é\n"), (7, "u", FAKE)]
    pages += [(i, "u", f"page {i}" + "é" * i) for i in range(20, 90)] + [(8, "u", FAKE + FAKE)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{tmp_path}/archives"
    warc.write_archives(table.coalesce(2), path, "2025-01-01T00:00:00Z", records=30)
    rows = warc.read_archives(spark, path).collect()
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str)
    refers = {5: 3, 9: 3, 2: 1}
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "revisit" if i in refers else "response", refers.get(i)))
    assert got == sorted(want, key=str)


def test_small_payloads_are_not_revisited_and_no_pages_give_no_records(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(table, f"{tmp_path}/a", "2025-01-01T00:00:00Z", revisit_from=3)
    found = {r.page_id: r.refers_to for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}
    warc.write_archives(table.limit(0), f"{tmp_path}/b", "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0
