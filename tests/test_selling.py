"""Rankings, products bought together and gaps of the order table."""

import os
import tempfile

import pytest

from martflow.plans import selling as P
from martflow.streaming import sales_jobs as SJ
from tests.oracle import assert_same
from tests.test_streams import split_table


@pytest.mark.parametrize("name", ["bestseller_stream", "sku_bought_together", "order_wide_gap_by_day"])
def test_matches_sql(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, f"{name.upper()}_SQL"))


def test_late_lines_correct_the_ranking(spark, small_dir):
    work = tempfile.mkdtemp(prefix="martflow-sales-test-")
    parts = split_table(os.path.join(small_dir, "maxwell_log.parquet"), f"{work}/in", 4, "msg_offset")
    for i, path in enumerate(parts):  # the newest part arrives first
        os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    for _ in range(2):
        SJ.run_bestsellers(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    assert_same(SJ.read_bestsellers(spark, f"{work}/out"), small_dir, P.BESTSELLER_STREAM_SQL)
