"""Copying a store page by page, with stops and failures, through an injected transport."""

import collections
import datetime
import json

import pytest

from metafold.plans.store_copy import copy_pages, read_copy, with_session_day
from metafold.runtime import fresh_dir
from tests.stores import MemoryStore

# Made-up records: sessions cross pages, and session 3 has no time.
RECORDS = [(2 * i + i % 2, i % 9, "time" if i % 9 != 3 and i % 5 == 0 else "k", str(1772323200 + 86400 * (i % 4)) if i % 5 == 0 else f"v{i}") for i in range(120)]


@pytest.mark.parametrize(("page_size", "ranges"), [(7, 5), (1000, 1), (1, 40)])
def test_every_record_is_copied_once(spark, tmp_path, page_size, ranges):
    folder, log = fresh_dir(spark, "test_copy"), tmp_path / "calls"
    store = MemoryStore(RECORDS, str(log))
    options = {"page_size": page_size, "ranges": ranges, "partitions": 2}
    first = copy_pages(spark, "http://store", folder, store, max_waves=1, **options).count()
    pages = copy_pages(spark, "http://store", folder, store, **options).collect()
    assert len(pages) > first or page_size == 1000
    assert sorted(tuple(r) for r in read_copy(spark, folder).collect()) == sorted((i, i, s, k, v) for i, s, k, v in RECORDS)
    starts = collections.Counter(p["id1"] for p in map(json.loads, log.read_text().splitlines()) if int(p["size"]) == page_size != 1)
    assert not starts or max(starts.values()) == 1  # no page is asked for twice, also after the stop
    for p in pages:
        assert p.records == 0 or p.first_id <= p.last_id
    calls = len(log.read_text().splitlines())
    copy_pages(spark, "http://store", folder, store, **options)
    assert len(log.read_text().splitlines()) == calls  # a finished copy asks for nothing


def test_failed_pages_are_asked_for_again(spark, tmp_path):
    folder, store, flag = fresh_dir(spark, "test_copy_failures"), MemoryStore(RECORDS), tmp_path / "works"

    def sometimes(verb, url, params, timeout):
        if params["size"] != "1" and int(params["id1"]) > 100 and not flag.exists():
            flag.touch()
            return 200, "{oops"
        return store(verb, url, params, timeout)

    pages = copy_pages(spark, "http://store", folder, sometimes, page_size=50, ranges=2, partitions=1)
    assert [p.error for p in pages.where("error is not null").collect()] == ["unreadable body"]
    assert read_copy(spark, folder).count() == len(RECORDS)
    down = lambda verb, url, params, timeout: store(verb, url, params, timeout) if params["size"] == "1" else (503, "")
    with pytest.raises(OSError):
        copy_pages(spark, "http://store", fresh_dir(spark, "test_copy_down"), down, retries=0)


def test_an_empty_store_has_no_pages(spark):
    folder = fresh_dir(spark, "test_copy_empty")
    assert copy_pages(spark, "http://store", folder, MemoryStore([])).count() == 0
    assert read_copy(spark, folder).count() == 0


def test_all_records_of_a_session_have_its_day(spark):
    table = spark.createDataFrame([(i, i, s, k, v) for i, s, k, v in RECORDS], "id1 long, id2 long, session_id long, key string, value string")
    first = {}
    for _, s, k, v in RECORDS:
        if k == "time":
            first[s] = min(first.get(s, int(v)), int(v))
    day = lambda s: datetime.datetime.fromtimestamp(first[s], datetime.timezone.utc).date() if s in first else None
    found = with_session_day(table).collect()
    assert len(found) == len(RECORDS) and all(r.day == day(r.session_id) for r in found)


def test_a_larger_store_is_read_in_more_parts_not_in_more_waves(spark):
    first = 2 * 10**15  # made-up ids: they begin far from zero
    store = MemoryStore([(first + i, i % 9, "k", f"v{i}") for i in range(400)])
    folder = fresh_dir(spark, "test_copy_parts")
    pages = copy_pages(spark, "http://store", folder, store, page_size=5, ranges=2, partitions=2)
    assert pages.select("wave").distinct().count() <= 10
    assert read_copy(spark, folder).count() == 400
