"""The command line runs a report and a merge against small tables."""

from __future__ import annotations

import os

from tests.builders import T0, response, trending, video
from trendstate.__main__ import main


def test_report_and_merge_from_the_command_line(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "spans.parquet")
    assert main(["report", "video_trending_spans", "--root", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0

    wh = os.path.join(scratch_dir, "wh")
    trending(spark, [("US", T0, response([video("a"), video("b")]))]).write.parquet(os.path.join(wh, "trending_responses.parquet"))
    assert main(["merge", "--feed", "trending", "--warehouse", wh]) == 0
    assert main(["merge", "--feed", "trending", "--warehouse", wh]) == 0
