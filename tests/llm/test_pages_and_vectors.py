"""Web archives and vector search against plain versions of their rules, on made-up rows."""

import base64
import hashlib

import numpy as np

from quire.llm import vector_search, web_archive
from quire.sources.storage import run_folder


def test_archives_hold_each_payload_once(spark):
    pages = [(1, "http://a", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (3, "http://b\r\nX: y", None),
             (4, "http://c", ""), (5, "http://d", "x" * 100_000), (9, "http://e", "<p>é</p>\r\n\r\nWARC/1.1\r\n")]
    folder = f"{run_folder(spark, 'test')}/archives"
    web_archive.write_archives(spark.createDataFrame([(*x, 1) for x in pages], "page_id long, url string, html string, digest int"), folder)
    found = web_archive.read_archives(spark, folder).drop("url").collect()
    last = {html or "": page_id for page_id, _, html in pages}
    wanted = []
    for page_id, _, html in pages:
        data, response = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        wanted.append((page_id, len(data), digest, *(("response", None) if page_id == response else ("revisit", response))))
    assert sorted(map(tuple, found)) == wanted


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    data = [(i, [float(x) for x in np.float32(rng.standard_normal(24))]) for i in range(400)]
    data += [(1000 + i, data[7][1]) for i in range(8)]      # ties
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, data[0][1]),
           (2004, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*x, 1) for x in data + odd], "vec_id long, embedding array<float>, fit int")
    index = vector_search.build_index(vectors)
    found = vector_search.search(index, index.filter("vec_id % 50 = 0"), 5).collect()
    exact = np.array([x for _, x in data])
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    ids = np.array([i for i, _ in data])
    wanted = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = (exact @ exact[i]).round(12)
        scores[i] = -2
        wanted |= {(ids[i], rank + 1): ids[j] for rank, j in enumerate(np.lexsort((ids, -scores))[:5])}
    assert {(x.query_id, x["rank"]): x.vec_id for x in found} == wanted
