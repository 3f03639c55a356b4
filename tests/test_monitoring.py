"""Monitoring reports against SQL over the same tables."""

from __future__ import annotations

import pytest

from loadsmith.plans import monitoring as m

from .conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (m.feed_file_quality, m.FEED_FILE_QUALITY_SQL),
    (m.unresolved_counterparty_codes, m.UNRESOLVED_COUNTERPARTY_CODES_SQL),
    (m.counterparty_segment_exposure, m.COUNTERPARTY_SEGMENT_EXPOSURE_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)
