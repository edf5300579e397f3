"""Letters that decide whether a text has a language, and tasks that grow with the archives."""

from __future__ import annotations

from meshlake.llm import warc
from meshlake.llm.language import has_letter
from meshlake.plans.storage import scratch_path


def test_numbers_are_no_letters():
    assert [has_letter(t) for t in (None, "", "½ 12 _ ²", "½ é", "日", "٣")] == [False, False, False, True, True, False]


def test_every_archive_is_read_by_a_task(spark):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 500) as html").coalesce(1)
    folder = scratch_path(spark, "test-archives")
    archives = warc.write_archives(warc.mark_revisits(pages), folder, b"", archive_bytes=1_000)
    rows = warc.read_archives(archives, folder)
    assert archives.count() > 8 and rows.count() == 40
    assert rows.selectExpr("spark_partition_id() as task").distinct().count() > archives.count() / 3
